"""Jobs that check readings, advice and names after the event, and mend what was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamlens.operators import followup as FU
from loamlens.operators import maintenance as M
from loamlens.operators import planning as PL
from loamlens.operators import regional as R
from loamlens.operators.names import resolve_requests
from loamlens.operators.versions import VersionedTable
from loamlens.plans._inputs import Inputs, output_folder, read_if_exists
from loamlens.session import work_dir

# How far a reading lies from its district's median to be suspect, and how many low tests in
# a row make a lasting deficit, when nothing else is asked for.
DEFAULT_FACTOR = 10
DEFAULT_MIN_TESTS = 3
# Percent by which a survey's mean may differ from that of the tests.
DEFAULT_SURVEY_TOLERANCE = 25.0


def screen_soil_tests(spark: SparkSession, location: str, factor: int = DEFAULT_FACTOR, target: str | None = None) -> DataFrame:
    """Readings that the laboratory should look at again, written to ``target`` (a new run
    folder when not given) and read back."""
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "suspect-readings")
    FU.suspect_readings(t.farms, t.valid_tests, factor).write.parquet(folder)
    return spark.read.parquet(folder)


def advice_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Per crop, how soil changed after fertilizer advice."""
    t = Inputs(spark, location)
    return FU.advice_outcomes(t.fertilizer_recommendations, t.valid_tests, t.crops)


def persistent_deficiencies(spark: SparkSession, location: str, min_tests: int = DEFAULT_MIN_TESTS) -> DataFrame:
    """Farms to visit because a nutrient stays low."""
    t = Inputs(spark, location)
    return FU.persistent_deficiencies(t.farms, t.valid_tests, min_tests)


def resolve_plan_requests(spark: SparkSession, location: str) -> DataFrame:
    """Catalogue ids of the names in plan requests."""
    t = Inputs(spark, location)
    return resolve_requests(t.plan_requests, t.states, t.districts, t.crops)


def recompute_recommendations(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The recommendation table with computed doses, and what became of each row.

    The corrected table replaces the one under ``target`` (a new run folder when not given) as
    a whole; a later run into the same folder starts from it. Recommendations that can't be
    computed have the status unresolved.
    """
    t = Inputs(spark, location)
    table = VersionedTable(spark, output_folder(spark, target, "recommendations"))
    stored = table.read()
    if stored is None:
        stored = t.fertilizer_recommendations
    return table.replace(PL.corrected_recommendations(stored.drop("status"), t.valid_tests, t.crops))


def backfill_seasonal_surveys(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Surveys computed for districts, years and seasons that were tested but not surveyed.

    They are appended with new ids to ``target`` (a new run folder when not given). Surveys
    already there count as stored, so a second run into the same folder adds nothing.
    """
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "seasonal-surveys")
    stored, before = t.district_surveys, read_if_exists(spark, folder)
    if before is not None:
        stored = stored.unionByName(before, allowMissingColumns=True)
    period = ["district_id", "measurement_year", "season"]
    rows = R.survey_rollup(t.states, t.districts, t.farms, t.valid_tests, seasonal=True)
    work_dir(spark)
    rows = rows.join(stored.select(*period), period, "left_anti").checkpoint(eager=True)
    M.consecutive_ids(rows, period, "id", M.max_id(stored, "id")).write.mode("append").parquet(folder)
    return rows


def reconcile_surveys(spark: SparkSession, location: str, max_pct: float = DEFAULT_SURVEY_TOLERANCE) -> DataFrame:
    """Survey figures whose status is wrong or whose mean the soil tests don't confirm."""
    t = Inputs(spark, location)
    rollup = R.survey_rollup(t.states, t.districts, t.farms, t.valid_tests, seasonal=True)
    return R.survey_deviations(t.district_surveys, rollup, max_pct)
