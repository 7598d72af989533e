"""From raw documents to training tokens, one stored table per stage.

Each stage takes (spark, docs, location) and returns a DataFrame. ``docs`` is what the
stage before kept; ``location`` holds the tables that go with it, such as labels and the
benchmark. All stages but the last return the columns of the documents table.

Stages decide about rows, not ids: documents without an id, or several texts under one
id, are judged one by one. An empty table passes through as an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.llm.decontamination import contaminated
from loamlens.llm.exact_dedup import DigestIndex, deduplicate
from loamlens.llm.near_dedup import near_duplicates
from loamlens.llm.pieces import default_model, tokenized
from loamlens.llm.toxicity import held_out, learn_lexicon, toxicity
from loamlens.session import fresh_dir


ROW = "_corpus_row"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``ROW``, a value that no two rows share: the doc_id, or the number of the row in
    a stored copy where some doc_id is NULL or repeated."""
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    path = fresh_dir(spark, "numbered-documents")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered documents whose row is not among the doc_id values of ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias("_dropped")), F.col(ROW) == F.col("_dropped"), "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Learn from four fifths of the labels and keep what is more likely harmless."""
    labels = spark.read.parquet(f"{location}/labels.parquet").where(~held_out("doc_id", 5, 0))
    return docs.where(toxicity("text", learn_lexicon(docs, labels)) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each text."""
    docs = numbered(spark, docs)
    found = deduplicate(docs, DigestIndex(spark, fresh_dir(spark, "digest-index")), ROW)
    return without(docs, found.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    docs = numbered(spark, docs)
    return without(docs, near_duplicates(docs, ROW).where("group_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    docs = numbered(spark, docs)
    return without(docs, contaminated(docs, spark.read.parquet(f"{location}/benchmark.parquet"), ROW))


def tokenize(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Encode what is left, and decode it again for a checksum."""
    return tokenized(docs, default_model())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
