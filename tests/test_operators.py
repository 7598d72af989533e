"""Operator edge cases on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loamlens import schemas
from loamlens.functions import advisory_status, map_status, oc_status, ph_status
from loamlens.operators import maintenance as M
from loamlens.operators import regional as R
from loamlens.operators.curation import latest_versions, valid_tests
from loamlens.operators.readings import gap_doses


def _col(spark, values, typ="double"):
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], f"i int, v {typ}")


def _statuses(spark, fn, values, typ="double"):
    df = _col(spark, values, typ)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_status_scales(spark):
    assert _statuses(spark, lambda c: advisory_status(c, "nitrogen"), [0, 279.99, 280, 560, 560.01, -5, None]) == [
        "Low", "Low", "Medium", "Medium", "High", "Low", None]
    assert _statuses(spark, lambda c: map_status(c, "nitrogen"), [None, 0, 279.99, 280, 559.99, 560]) == [
        "Unknown", "Unknown", "Low", "Medium", "Medium", "High"]
    assert _statuses(spark, oc_status, [None, 0.50, 0.51, 0.75, 0.76]) == ["Low", "Low", "Medium", "Medium", "High"]
    assert _statuses(spark, ph_status, [None, 6.49, 6.50, 7.50, 7.51, 65.0]) == [
        "Acidic", "Acidic", "Neutral", "Neutral", "Alkaline", "Alkaline"]


def test_gap_doses_exact(spark):
    df = spark.createDataFrame(
        [(1, Decimal("190")), (2, Decimal("280")), (3, None), (4, Decimal("279.99"))],
        "test_id bigint, nitrogen_val decimal(10,2)",
    )
    got = {r[0]: r[1] for r in gap_doses(df).collect()}
    assert got[1] == Decimal("195.30") and got[2] == Decimal("0.00") and got[3] is None
    half = {r[0]: r[1] for r in gap_doses(df, Decimal("280"), Decimal("0.5")).collect()}
    assert half[4] == Decimal("0.01")
    none_factor = {r[0]: r[1] for r in gap_doses(df, Decimal("280"), None).collect()}
    assert none_factor[2] == Decimal("0.00") and none_factor[1] is None


def _tests(spark, rows):
    return spark.createDataFrame(rows, schemas.SOIL_TESTS)


def _t(test_id, farm, day, n, p=20, k=150, ph=7, oc=None, rec=1):
    def d(x):
        return None if x is None else Decimal(str(x))

    return (test_id, farm, dt.date(2024, 1, day), d(n), d(p), d(k), d(ph), d(oc), dt.datetime(2024, 2, rec))


def test_latest_versions_and_validity(spark):
    rows = [
        _t(1, 10, 1, 100, rec=1),
        _t(1, 10, 1, 300, rec=2),  # correction of test 1
        _t(2, 10, 5, -1),  # invalid N
        _t(3, 10, 5, 200, ph=15),  # pH out of range
        _t(4, 11, 2, 50, rec=1),
        _t(4, 11, 2, 50, rec=1),  # identical repeat
        _t(5, 11, 2, 60, p=None),  # P missing
    ]
    df = _tests(spark, rows)
    assert latest_versions(df).count() == 5
    got = {r["test_id"]: r["nitrogen_val"] for r in valid_tests(df).collect()}
    assert got == {1: Decimal("300.00"), 4: Decimal("50.00")}


def test_samples_count_farms_without_tests_and_exact_rounding(spark):
    districts = spark.createDataFrame([(1, 1, "A", None), (2, 1, "B", None)], schemas.DISTRICTS)
    farms = spark.createDataFrame(
        [(1, 1, 1, "110001", None), (2, 1, 1, "110002", None)], schemas.FARMS
    )
    tests = _tests(spark, [_t(1, 1, 1, 100), _t(2, 1, 2, 200), _t(3, 1, 3, 300)])
    stats = {r["district_name"]: r for r in R.district_stats(districts, farms, tests).collect()}
    assert stats["A"]["total_farms"] == 4 and stats["B"]["total_farms"] == 0
    assert stats["B"]["avg_n"] is None
    # 10,000 readings of 0.01 and 10,001 of 0: the exact mean 0.004999... rounds to 0.00.
    many = spark.range(20001).select(
        F.col("id").alias("test_id"), F.lit(1).cast("bigint").alias("farm_id"), F.lit(dt.date(2024, 1, 1)).alias("test_date"),
        F.when(F.col("id") < 10000, F.lit(Decimal("0.01"))).otherwise(F.lit(Decimal("0"))).cast("decimal(10,2)").alias("nitrogen_val"),
        F.lit(Decimal("1")).cast("decimal(10,2)").alias("phosphorus_val"), F.lit(Decimal("1")).cast("decimal(10,2)").alias("potassium_val"),
        F.lit(Decimal("7")).cast("decimal(4,2)").alias("ph_val"), F.lit(None).cast("decimal(5,2)").alias("organic_carbon"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("recorded_at"),
    )
    one = R.district_stats(districts, farms, many).where("district_name = 'A'").first()
    assert one["avg_n"] == Decimal("0.00")


def test_consecutive_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("seq"))
    a = {r[0]: r[1] for r in M.consecutive_ids(df, ["seq"], "rid", 100, partitions=3).collect()}
    b = {r[0]: r[1] for r in M.consecutive_ids(df.repartition(11), ["seq"], "rid", 100, partitions=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))
    assert all(a[s] == 101 + s for s in a)


def test_register_farmers_sequence(spark):
    # Sign-ups made up for this test.
    farmers = spark.createDataFrame([(5, "taken", "T", None, None, None, True)], schemas.FARMERS)
    farms = spark.createDataFrame([(9, 5, 1, "110001", None)], schemas.FARMS)
    districts = spark.createDataFrame([(1, 1, "D", None)], schemas.DISTRICTS)
    batch = spark.createDataFrame(
        [
            (1, "taken", "Name", None, "110001", "S", 1),
            (2, "newbie", "Name", None, "110001", "S", 99),  # unknown district: ERROR
            (3, "newbie", "Name", None, "110001", "S", 1),  # first passing row: SUCCESS
            (4, "newbie", "Name", None, "110001", "S", 1),  # after a success: DUPLICATE
            (5, "ab", "Name", None, "110001", "S", 1),  # too short: INVALID
            (6, "other", "Name", "", "110001", "S", 1),  # empty phone: INVALID
            (7, "Taken", "Name", "9876543210", "110001", "S", 1),  # case differs: SUCCESS
            (8, "zed", "Name", None, "110001\n", "S", 1),  # trailing newline: INVALID
        ],
        schemas.SIGNUPS,
    )
    statuses, new_farmers, new_farms = M.register_farmers(batch, farmers, farms, districts)
    got = {r["seq"]: (r["status"], r["farmer_id"], r["farm_id"]) for r in statuses.collect()}
    assert got == {
        1: ("DUPLICATE", None, None),
        2: ("ERROR", None, None),
        3: ("SUCCESS", 6, 10),
        4: ("DUPLICATE", None, None),
        5: ("INVALID", None, None),
        6: ("INVALID", None, None),
        7: ("SUCCESS", 7, 11),
        8: ("INVALID", None, None),
    }
    assert new_farmers.count() == 2 and new_farms.count() == 2


def test_insert_missing_is_idempotent_except_null_keys(spark):
    target = spark.createDataFrame([("a",)], "username string")
    batch = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "b"), (4, None), (5, "B")], "seq bigint, username string"
    )
    added = M.insert_missing(target, batch, "username", "seq")
    assert sorted(r["seq"] for r in added.collect()) == [2, 4, 5]
    merged = target.unionByName(added.select("username"))
    again = M.insert_missing(merged, batch, "username", "seq")
    assert [r["seq"] for r in again.collect()] == [4]


def test_crop_season_rule(spark):
    from loamlens.operators.quality import check_constraints

    crops = spark.createDataFrame([(1, "Wheat", "Rabi"), (2, "Odd", "Summer"), (3, "Any", None)], schemas.CROPS)
    got = {r["crop_id"]: r["failed"] for r in check_constraints(crops, "crops").collect()}
    assert got == {1: [], 2: ["season_value"], 3: []}


def test_apply_updates_newest_non_null_wins(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, name string, phone string")
    changes = spark.createDataFrame(
        [(1, 10, 1, "a1", None), (1, 10, 2, "a2", "p2"), (1, 5, 3, "old", "old"), (2, 7, 1, None, "q"), (9, 1, 1, "z", "z")],
        "id bigint, at int, seq int, name string, phone string",
    )
    got = {r["id"]: (r["name"], r["phone"]) for r in M.apply_updates(target, changes, "id", ["at", "seq"], {"name": "name", "phone": "phone"}).collect()}
    assert got == {1: ("a2", "p2"), 2: ("b", "q")}
