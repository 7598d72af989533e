"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A batch
is reduced to one row per digest, sort-merge joined with the index (whose side
needs neither shuffle nor sort), and its new digests are appended. Only digests
and ids are shuffled, never texts.

Texts are equal when they agree after each run of white space is replaced by one
space; NULL counts as an empty text. The row with the smallest id stays, unless the
index already holds the text from an earlier batch: then that earlier row stays.
Rows that repeat both id and text stand or fall together. A row without an id stays
only if no row of its group has one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.session import fresh_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space replaced by one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """Digests of all texts kept so far, stored under ``folder``.

    ``buckets`` is fixed for the life of an index; choose it so that a bucket
    holds a few million digests. An append is all or nothing and a repeated batch
    adds nothing, so a stopped batch is simply run again.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the batch ``docs`` to ``index`` and say which of its rows stay.

    Returns one row per row of ``docs``: doc_id, digest, keep_id (the row that
    stays), group_size (rows of this batch with the same text) and kept.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "text-digests")
    docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest")).write.parquet(folder)
    digests = spark.read.parquet(folder)

    batch = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
    index.append(
        batch.withColumnRenamed("first_id", "keep_id").join(index.read().hint("merge"), "digest", "left_anti")
    )
    groups = batch.join(index.read().hint("merge"), "digest").select("digest", "keep_id", "group_size")
    return digests.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Which row stays for the text of each stored document, from an empty index."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    found = deduplicate(docs, DigestIndex(spark, fresh_dir(spark, "digest-index")))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
