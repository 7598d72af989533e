"""Soil tests kept so that a few of them are found without reading the rest.

Rows lie in folders by page, a range of their key (test ids or farm ids). Looking up the keys
of a small batch reads the pages they fall into, however old some of them are. Each batch
adds a folder of its own, and every few batches their folders are folded into a larger one
with only the newest version of each test, so a lookup meets few folders after any number of
batches. Nothing is changed in place: folders that were folded are only no longer read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.operators.curation import latest_versions
from loamlens.operators.store import BatchLog


class PagedTests:
    """Versions of soil tests under ``root``, in pages of ``width`` neighbouring keys.

    ``fold`` batches make one larger folder, ``fold`` of those the next larger, and so on.
    Batches are numbered upwards; adding one again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, width: int = 1_000_000, fold: int = 8):
        self.spark, self.root, self.key, self.width, self.fold = spark, root.rstrip("/"), key, width, fold
        self.identity = list(dict.fromkeys([key, "test_id"]))
        self.log = BatchLog(spark, f"{self.root}/folders")

    def page(self) -> Column:
        return F.floor(F.col(self.key) / self.width).alias("page")

    def folders(self) -> list[str]:
        """The folders that hold all batches once: the largest that begins at each."""
        known = sorted((tuple(map(int, re.findall(r"\d+", name))) for name in self.log.ids()), key=lambda x: (x[0], -x[1]))
        covered, found = 0, []
        for first, end in known:
            if first >= covered:
                found.append(f"batches={first}_{end}")
                covered = end
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        rows = self.spark.read.option("basePath", self.root).parquet(*[f"{self.root}/{name}" for name in folders])
        return rows.drop("batches")

    def near(self, keys: DataFrame) -> DataFrame | None:
        """All rows of the pages that ``keys`` fall into, None if nothing is stored."""
        folders = self.folders()
        if not folders:
            return None
        # At most one number per page of the table.
        pages = [r["page"] for r in keys.select(self.page()).distinct().collect() if r["page"] is not None]
        return self._read(folders).where(F.col("page").isin(pages))

    def find(self, keys: DataFrame) -> DataFrame | None:
        """The newest versions of the tests that have one of ``keys``."""
        rows = self.near(keys)
        if rows is None:
            return None
        return latest_versions(rows.drop("page").join(keys.select(self.key).distinct(), self.key, "left_semi"), self.identity)

    def _write(self, rows: DataFrame, first: int, end: int) -> None:
        name = f"batches={first}_{end}"
        # Ranges of page and test, so that a page with most rows is written by several tasks.
        paged = rows.withColumn("page", self.page()).repartitionByRange("page", "test_id")
        paged.write.mode("overwrite").partitionBy("page").parquet(f"{self.root}/{name}")
        self.log.add(name, end)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of one batch, and fold folders when it completes a set of them."""
        if not self.log.has(f"batches={batch}_{batch + 1}"):
            self._write(rows, batch, batch + 1)
        size, end = self.fold, batch + 1
        while end % size == 0:
            parts = [f for f in self.folders() if int(re.findall(r"\d+", f)[0]) >= end - size]
            if len(parts) > 1:
                self._write(latest_versions(self._read(parts).drop("page"), self.identity), end - size, end)
            size *= self.fold
