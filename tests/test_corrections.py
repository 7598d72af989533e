"""Corrected fertilizer plans, deletion of regions and crops, and key ranges, on small invented rows."""

from __future__ import annotations

import os

import pytest

from loamlens.operators import maintenance as M
from loamlens.operators import regional as R
from loamlens.plans import maintenance as jobs
from loamlens.sources.tables import key_range, read_table

MEANS = "district_name string, d_n double, d_p double, d_k double"
STATES = "state_name string, s_n double, s_p double, s_k double"


def plans(spark, requests, **options):
    columns = "request_id long, state string, district string, crop string, nitrogen double, phosphorus double, potassium double, "
    requests = spark.createDataFrame([(*r, None, None, None) for r in requests], columns + "ph double, organic_carbon double, ec double")
    names = spark.createDataFrame([("Tested", 300.0, 20.0, 200.0), ("Bare", None, None, None)], MEANS)
    states = spark.createDataFrame([("North", 100.0, 10.0, 90.0), ("Empty", None, None, None)], STATES)
    return requests, names, states


REQUESTS = [
    (1, "North", "Bare", "wheat", None, None, None),
    (2, "Empty", "Bare", "wheat", None, 5.0, 5.0),
    (3, "North", "Tested", " Wheat\t", None, None, None),
    (4, "Nowhere", "Nowhere", "wheat", None, None, None),
    (5, "North", "Tested", "wheat", None, None, None),
    (6, "North", "Bare", "wheat", 1.0, 2.0, 3.0),
    (7, "North", "Bare", " ", None, None, None),
    (8, None, "Bare", "wheat", None, None, None),
]


def test_farms_block_the_deletion_of_regions(spark):
    def rows(schema, *values):
        return spark.createDataFrame(list(values), schema)

    tables = {
        "states": rows("state_id long", (1,), (2,), (3,)),
        "districts": rows("district_id long, state_id long", (10, 1), (11, 1), (20, 2), (21, 2)),
        "farms": rows("farm_id long, district_id long", (100, 10), (101, 10)),
        "district_surveys": rows("id long, district_id long", (5, 10), (6, 11), (7, 20), (8, None)),
        "crops": rows("crop_id long", (1,), (2,)),
        "fertilizer_recommendations": rows("rec_id long, crop_id long", (50, 1), (51, 2)),
    }
    found = M.delete_regions_and_crops(tables, [1, 2, 2, 3, 99, None], [10, 11], [2, None])
    assert sorted(map(tuple, found.collect())) == [
        ("crops", 2, "deleted"),
        ("district_surveys", 6, "deleted"), ("district_surveys", 7, "deleted"),
        ("districts", 10, "blocked"), ("districts", 11, "deleted"), ("districts", 20, "deleted"), ("districts", 21, "deleted"),
        ("fertilizer_recommendations", 51, "deleted"),
        ("states", 1, "blocked"), ("states", 2, "deleted"), ("states", 3, "deleted"),
    ]
    assert M.delete_regions_and_crops(tables, [], [], []).count() == 0


def test_deleted_regions_are_absent_from_the_written_tables(spark, sf001, tmp_path):
    target = os.path.join(tmp_path, "kept")
    outcomes = jobs.delete_regions_and_crops(spark, sf001, target=target)
    gone = {(r.table_name, r.key_id) for r in outcomes.where("outcome = 'deleted'").collect()}
    for name, key in (("states", "state_id"), ("districts", "district_id"), ("crops", "crop_id")):
        before = {r[0] for r in read_table(spark, sf001, name).select(key).collect()}
        after = {r[0] for r in spark.read.parquet(f"{target}/{name}").select(key).collect()}
        assert after == before - {k for t, k in gone if t == name}


def test_key_range_covers_all_keys(spark):
    assert key_range(spark.createDataFrame([(7, 900)], "low long, high long")) == (7, 901)
    assert key_range(spark.createDataFrame([(None, None)], "low long, high long")) == (0, 1)


@pytest.mark.parametrize("name", ["coverage_growth", "survey_rollup", "district_year_trends", "approx_reach_counts"])
def test_tests_are_summed_per_farm_before_the_join(spark, sf001, name):
    states, districts, farms, tests = (read_table(spark, sf001, t) for t in ("states", "districts", "farms", "soil_tests"))
    plan = getattr(R, name)(states, districts, farms, tests)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [farm_id" in plan
