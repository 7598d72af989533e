"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlens.session import fresh_dir


def components(edges: DataFrame) -> DataFrame:
    """Assign every node of ``edges`` (columns a, b) the smallest node it reaches.

    Alternates two steps until nothing changes: link a node's larger neighbours to its
    smallest one, then link all its smaller neighbours to the smallest. The number of
    rounds grows with the logarithm of the graph's size, no step gathers a node's
    neighbours in one place, and each round is written to shared storage. Returns node
    and component, for nodes that have an edge.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")

    def stored(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        frame.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(
            f"{folder}/{name}"
        )
        frame = spark.read.parquet(f"{folder}/{name}")
        return frame, frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    links, before = stored(edges, "start")
    step = 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large, _ = stored(large, f"large-{step}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, after = stored(small.union(least), f"small-{step}")
        if after == before:
            break
        before, step = after, step + 1
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
