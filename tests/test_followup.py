"""Follow-up jobs against independently written SQL, and what happens when they run again."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from sql_rows import assert_matches_sql, duck_for

from loamlens.operators import followup as FU
from loamlens.plans import followup
from loamlens.plans import followup_sql as S
from loamlens.session import fresh_dir

CASES = [
    (followup.screen_soil_tests, S.SCREEN_SOIL_TESTS_SQL),
    (followup.advice_outcomes, S.ADVICE_OUTCOMES_SQL),
    (followup.persistent_deficiencies, S.PERSISTENT_DEFICIENCIES_SQL),
    (followup.resolve_plan_requests, S.RESOLVE_PLAN_REQUESTS_SQL),
    (followup.recompute_recommendations, S.RECOMPUTE_RECOMMENDATIONS_SQL),
    (followup.backfill_seasonal_surveys, S.BACKFILL_SEASONAL_SURVEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    location = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, location), duck_for(location), sql)


def test_medians_of_skewed_groups(spark):
    rng = random.Random(1)
    groups = {"one": [7], "two": [3, 10**9], "far": [rng.randrange(10**9) for _ in range(501)]}
    groups["many"] = [rng.choice([99_999, 100_000, 100_001, 5]) for _ in range(4000)]
    rows = [(g, v) for g, values in groups.items() for v in values]
    counts = spark.createDataFrame(rows, "g string, value bigint").groupBy("g", "value").agg(F.count("*").alias("n"))
    got = {r.g: r.middle_sum / 2 for r in FU.exact_medians(counts, ["g"]).collect()}
    assert got == {g: statistics.median(values) for g, values in groups.items()}


def test_next_test_after_a_date(spark):
    day = dt.date(2020, 1, 1)
    on = lambda n: day + dt.timedelta(n)
    tests = [(1, 1, on(0)), (2, 1, on(5)), (3, 1, on(5)), (4, 1, on(9)), (5, 2, on(3))]
    one = Decimal(1)
    valid = spark.createDataFrame(
        [(*t, one, one, one) for t in tests],
        "test_id bigint, farm_id bigint, test_date date, nitrogen_val decimal(10,2), phosphorus_val decimal(10,2), potassium_val decimal(10,2)",
    )
    asked = [(1, on(-1)), (1, on(0)), (1, on(4)), (1, on(5)), (1, on(9)), (2, on(0)), (2, on(3)), (3, on(0))]
    found = FU.next_tests(valid, spark.createDataFrame(asked * 2, "farm_id bigint, after date")).collect()
    want = {(1, on(-1)): 1, (1, on(0)): 3, (1, on(4)): 3, (1, on(5)): 4, (2, on(0)): 5}
    assert len(found) == len(want) and {(r.farm_id, r.after): r.next.test_id for r in found} == want


def test_second_runs_change_nothing(spark, sf0001):
    folder = fresh_dir(spark, "recommendations")
    first = followup.recompute_recommendations(spark, sf0001, folder)
    assert first.where("status = 'corrected'").count() > 0
    again = followup.recompute_recommendations(spark, sf0001, folder)
    assert again.where("status = 'corrected'").count() == 0
    assert again.drop("status").exceptAll(first.drop("status")).count() == 0 == first.count() - again.count()

    folder = fresh_dir(spark, "surveys")
    assert followup.backfill_seasonal_surveys(spark, sf0001, folder).count() > 0
    assert followup.backfill_seasonal_surveys(spark, sf0001, folder).count() == 0
    surveys = spark.read.parquet(folder)
    assert surveys.select("id").distinct().count() == surveys.count()


def test_a_larger_factor_finds_no_more(spark, odd):
    ids = lambda factor: {(r.test_id, r.nutrient) for r in followup.screen_soil_tests(spark, odd, factor).collect()}
    assert ids(20) <= ids(3) != set()
