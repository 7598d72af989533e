"""Stored tables that are replaced as a whole."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loamlens.operators.store import BatchLog


class VersionedTable:
    """A table under ``root`` whose every replacement is a new folder.

    A version counts once it is logged, after all of its rows are written. Readers therefore
    see the whole old or the whole new table, also when a writer stops halfway, and a job may
    read the version that it replaces.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, f"{self.root}/versions")

    def read(self) -> DataFrame | None:
        """The newest whole version, or None when there is none yet."""
        last = self.log.last()
        return None if last is None else self.spark.read.parquet(f"{self.root}/{last}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the new version and return it."""
        version = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{version}")
        self.log.add(version, len(self.log.ids()))
        return self.spark.read.parquet(f"{self.root}/{version}")
