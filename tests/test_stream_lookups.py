"""Lookups of stored tests during a stream: few rows are read, and folding changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loamlens.session import fresh_dir
from loamlens.streaming.pages import PagedTests

TESTS = "test_id bigint, farm_id bigint, value int, recorded_at timestamp"


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(day)


def test_one_late_test_reads_one_page_of_the_history(spark):
    stored = PagedTests(spark, fresh_dir(spark, "pages"), "test_id", width=100, fold=3)
    assert stored.find(spark.createDataFrame([], TESTS)) is None
    for batch in range(7):
        rows = [(i, i % 50, batch, at(batch)) for i in range(batch * 1000, batch * 1000 + 1000)]
        # One correction of an old test comes with every batch.
        stored.add(spark.createDataFrame([*rows, (5, 1, batch, at(batch))] if batch else rows, TESTS), batch)
    late = spark.createDataFrame([(5, 1, 99, at(99)), (6999, 1, 99, at(99)), (70_000, 1, 99, at(99))], TESTS)
    near = stored.near(late)
    assert near.count() <= 210
    assert "PartitionFilters: [page" in near._jdf.queryExecution().toString()
    assert {(r.test_id, r.value) for r in stored.find(late).collect()} == {(5, 6), (6999, 6)}


def test_folded_folders_hold_every_batch_once(spark):
    stored = PagedTests(spark, fresh_dir(spark, "pages"), "farm_id", width=10, fold=2)
    for batch in range(5):
        rows = spark.createDataFrame([(batch, 3, batch, at(batch)), (100, 3, batch, at(batch))], TESTS)
        stored.add(rows, batch)
        stored.add(rows, batch)
    assert stored.folders() == ["batches=0_4", "batches=4_5"]
    found = stored.find(spark.range(3, 4).select(F.col("id").alias("farm_id")))
    assert sorted((r.test_id, r.value) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (100, 4)]
