"""Training shards that all have the mixture of the whole corpus.

Rows are shuffled by a seeded hash and ranked within their source. A row's
fractional rank (its rank over the size of its source) spreads every source evenly
over [0, 1]; all rows are sorted by it and cut into equal runs. Each shard then
holds every source in proportion, give or take one row per source, and shard sizes
differ by one row at most.

Ranks come from range-partitioned sorts with partition offsets, so a source that
holds most rows is spread over all tasks. NULL is a source of its own. Copies of a row
get different places, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.operators.maintenance import consecutive_ids


def interleave(docs: DataFrame, shards: int, seed: int = 0, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (0, 1, ... within the shard).

    ``docs`` should be narrow: its rows are sorted twice. Columns named shard or slot
    are replaced.
    """
    rows = docs.drop("shard", "slot").withColumns(
        {"_source": F.col(source), "_key": F.xxhash64(F.lit(seed), F.col(doc_id))}
    )
    ranked = consecutive_ids(rows, ["_source", "_key", doc_id], "_rank")
    sizes = ranked.groupBy("_source").agg(F.min("_rank").alias("_first"), F.count("*").alias("_size"))
    sizes = sizes.withColumnRenamed("_source", "_stratum")
    placed = ranked.join(sizes, F.col("_source").eqNullSafe(F.col("_stratum"))).withColumn(
        "_share", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_size")
    )
    placed = consecutive_ids(placed, ["_share", "_key", doc_id, "_rank"], "_place", start=-1)
    total = F.lit(ranked.count())
    shard = F.floor(F.col("_place") * shards / total)
    return placed.withColumns(
        {"shard": shard.cast("int"), "slot": F.col("_place") - F.ceil(shard * total / shards)}
    ).select(*rows.drop("_source", "_key").columns, "shard", "slot")


def mixture_shards(spark: SparkSession, location: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every stored document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{location}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
