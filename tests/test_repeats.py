"""Jobs that are run again, stopped midway, or given unusual files.

All records and boundaries here are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from loamlens.operators.readings import gap_doses
from loamlens.operators.store import TestStore
from loamlens.plans import io, maintenance
from loamlens.plans._inputs import Inputs
from loamlens.session import fresh_dir
from loamlens.sources.catalog import REFERENCE_TABLES, load_reference_tables


def _count(spark, path):
    return spark.read.parquet(path).count()


def test_second_ingest_adds_what_arrived_since(spark, sf0001):
    target, half = fresh_dir(spark, "store"), fresh_dir(spark, "half")
    tests = Inputs(spark, sf0001).soil_tests
    tests.where("test_id % 2 = 0").write.parquet(f"{half}/soil_tests.parquet")
    spark.read.parquet(f"{sf0001}/farms.parquet").write.parquet(f"{half}/farms.parquet")
    io.ingest_soil_tests(spark, half, target)
    both = io.ingest_soil_tests(spark, sf0001, target)
    fresh = io.ingest_soil_tests(spark, sf0001)
    assert both.count() == fresh.count() and both.exceptAll(fresh).count() == 0


def test_a_batch_leaves_other_tests_alone(spark, sf0001):
    t = Inputs(spark, sf0001)
    store = TestStore(spark, fresh_dir(spark, "store"))
    store.apply(t.soil_tests, t.farms, "all")
    before = store.curated().count()
    store.apply(t.soil_tests.limit(1), t.farms.limit(1), "one")
    assert store.curated().count() >= before - 1
    assert store.compact(fresh_dir(spark, "compact")).curated().exceptAll(store.curated()).count() == 0


def test_second_runs_add_nothing(spark, sf0001):
    target = fresh_dir(spark, "twice")
    first = maintenance.insert_missing(spark, sf0001, f"{target}/a").where("username is not null").count()
    assert maintenance.insert_missing(spark, sf0001, f"{target}/a").where("username is not null").count() == first
    for _ in range(2):
        maintenance.register_farmers(spark, sf0001, f"{target}/b")
        maintenance.audit_farmer_updates(spark, sf0001, f"{target}/c")
    farmers, farms = (spark.read.parquet(f"{target}/b/{x}") for x in ("farmers", "farms"))
    assert farmers.count() == farmers.select("farmer_id").distinct().count() > 0
    assert farms.where("area_hectares = 1").count() == farms.count()
    log = spark.read.parquet(f"{target}/c/audit_logs")
    assert log.count() == log.select("update_id").distinct().count()


def test_invalid_requests_are_written_with_messages(spark, sf0001):
    target = fresh_dir(spark, "invalid")
    checked = maintenance.validate_requests(spark, sf0001, target)
    rows = spark.read.parquet(target)
    assert rows.count() == checked.where("not valid").count() > 0
    assert rows.where("size(errors) = 0").count() == 0


def test_stopped_reference_load_is_completed(spark, sf0001):
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in REFERENCE_TABLES}
    target = fresh_dir(spark, "reference")
    broken = {**tables, "crops": tables["crops"].withColumn("crop_id", F.raise_error(F.lit("stopped")))}
    try:
        load_reference_tables(spark, broken, target)
        raise AssertionError("the load must stop")
    except Exception as err:
        assert "stopped" in str(err)
    rows = load_reference_tables(spark, tables, target).collect()
    assert {r.action for r in rows} == {"loaded"} and all(r.row_count for r in rows)


def test_gap_doses_use_the_given_factor(spark):
    tests = spark.createDataFrame([(1, Decimal("0.00"))], "test_id long, nitrogen_val decimal(10,2)")
    assert gap_doses(tests, Decimal("280"), Decimal("2.17345")).first().gap == Decimal("608.57")
