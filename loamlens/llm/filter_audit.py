"""How document filters interact: what each one removes, in every order of applying them.

With n filters there are n! orders but only 2^n sets of filters that may have run before a
given one. These sets form a lattice; its edges add one filter each, and an order is a path
from the empty set to the full one. A document is gone after the first filter it fails, so
what an edge removes depends on its sets alone. Counting the paths that reach an edge and
those that leave it gives its weight among all orders, and with it each filter's Shapley
share. The steps of single orders are read from the same edges.

Documents are reduced to a count per part and set of failed filters before anything else, so
the work after one pass over the corpus does not grow with it.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.session import fresh_dir


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """(filters before, filter added, orders through this edge) of the lattice of n filters.

    Sets are bit masks. ``reaching`` counts the paths from the empty set, ``leaving`` those
    to the full set.
    """
    states, full = range(1 << n), (1 << n) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in states[1:]:
        reaching[state] = sum(reaching[state ^ (1 << i)] for i in range(n) if state >> i & 1)
    for state in reversed(states[:-1]):
        leaving[state] = sum(leaving[state | (1 << i)] for i in range(n) if not state >> i & 1)
    return [(s, i, reaching[s] * leaving[s | (1 << i)]) for s in states for i in range(n) if not s >> i & 1]


def _literal(rows: Sequence[tuple], names: Sequence[str]) -> Column:
    """A constant array of structs; callers pass tables that depend on the filters alone."""
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(names, row)]) for row in rows])


def audit(failures: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """Audit filters over documents whose boolean columns ``filters`` say which ones they fail.

    Returns one row per value of ``part``, order of the filters and step: part, filter_order
    (the filters' names joined), step (from 1), kept (documents left after it), removed,
    redundant (fail the filter but were gone before), unique_fails (fail no other filter),
    ``<mark>_lost`` for each boolean column in ``marks`` (removed documents that have it) and
    shapley (removed by this filter, summed over all orders).

    NULL in a filter or mark counts as false, and a NULL part is a part of its own. Meant for
    up to six filters: the result has n * n! rows per part.
    """
    n = len(filters)
    failed = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    sums = [F.count("*").alias("_all"), *[F.count_if(F.coalesce(F.col(m), F.lit(False))).alias(m) for m in marks]]
    counts = failures.groupBy(F.col(part).alias("_part"), failed.alias("_failed")).agg(*sums)
    # At most 2^n counts per part.
    parts = counts.groupBy("_part").agg(F.collect_list(F.struct("_failed", "_all", *marks)).alias("_counts"))

    def total(which, of: str = "_all") -> Column:
        some = F.filter("_counts", lambda c: which(c["_failed"]))
        return F.aggregate(some, F.lit(0).cast("bigint"), lambda acc, c: acc + c[of])

    edges = parts.select("_part", "_counts", F.inline(_literal(lattice_edges(n), ["before", "added", "orders"])))
    before, own = F.col("before"), F.expr("shiftleft(1, added)")
    first = lambda c: (c.bitwiseAND(before) == 0) & (c.bitwiseAND(own) != 0)
    edges = edges.select(
        "_part",
        "before",
        "added",
        "orders",
        total(lambda c: c.bitwiseAND(before.bitwiseOR(own)) == 0).alias("kept"),
        total(first).alias("removed"),
        total(lambda c: (c.bitwiseAND(before) != 0) & (c.bitwiseAND(own) != 0)).alias("redundant"),
        total(lambda c: c == own).alias("unique_fails"),
        *[total(first, m).alias(f"{m}_lost") for m in marks],
    )
    shares = edges.groupBy("_part", "added").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))

    steps = [
        ("".join(filters[i] for i in order), k + 1, sum(1 << i for i in order[:k]), order[k])
        for order in itertools.permutations(range(n))
        for k in range(n)
    ]
    steps = edges.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, added int")
    shares = shares.select(F.col("_part").alias("_of"), F.col("added").alias("_own"), "shapley")
    return (
        edges.join(shares, F.col("_part").eqNullSafe(F.col("_of")) & (F.col("added") == F.col("_own")))
        .join(F.broadcast(steps), ["before", "added"])  # one row per order and step
        .select(
            F.col("_part").alias(part), "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
            *[f"{m}_lost" for m in marks], "shapley",
        )
    )


def text_failures(text: Column) -> Mapping[str, Column]:
    """Four filters on the text alone: A fails under 200 words, B when fewer than half of the
    words are distinct, C when more than 3 % of the characters are capitals, D when a
    symbol typical of markup or code occurs."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": n_words < 200,
        "B": distinct * 100 < n_words * 50,
        "C": capitals * 100 > F.length(text) * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """Five filters over all stored documents, per language: the four on texts, and E, which
    fails when a document with a smaller id has the same text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{location}/documents.parquet").select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *[failed.alias(name) for name, failed in text_failures(text).items()],
    )
    folder = fresh_dir(spark, "filter-failures")
    docs.write.parquet(folder)
    docs = spark.read.parquet(folder)

    # The first document of each text, found again by id and text, so that copies stay spread.
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = spark.read.parquet(f"{location}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    docs = docs.join(first, ["doc_id", "digest"], "left").join(labels, "doc_id", "left")
    docs = docs.withColumn("E", F.col("doc_id").isNotNull() & F.col("first").isNull())
    return audit(docs, "ABCDE", "part", ["good", "toxic"])
