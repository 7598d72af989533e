"""Regional statistics jobs: district, state and dashboard figures.

Each job takes a Spark session and the location of the stored tables and
returns a lazy DataFrame. Jobs on soil tests remove repeated and invalid ones first;
``curated`` tests, such as those of a ``TestStore``, are used as they are instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from loamlens.operators import regional as R
from loamlens.plans._inputs import Inputs, output_folder

# Year and state used by the monthly trend job when none is given.
DEFAULT_TREND_YEAR = 2024
# Reference date of the retest job when none is given.
DEFAULT_RETEST_AS_OF = _dt.date(2026, 12, 31)


def district_stats(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Per district name, over all history: samples and rounded mean readings."""
    t = Inputs(spark, location, curated)
    return R.district_stats(t.districts, t.farms, t.valid_tests)


def district_stats_by_id(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Per district id: samples, farm and test counts and rounded mean readings."""
    t = Inputs(spark, location, curated)
    return R.district_stats_by_id(t.districts, t.farms, t.valid_tests)


def key_metrics(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """The dashboard's headline figures."""
    t = Inputs(spark, location, curated)
    return R.key_metrics(t.districts, t.farms, t.valid_tests)


def state_distribution(
    spark: SparkSession, location: str, keep_nulls: bool = False, curated: DataFrame | None = None
) -> DataFrame:
    """The dashboard's state table."""
    t = Inputs(spark, location, curated)
    return R.state_distribution(t.states, t.districts, t.farms, t.valid_tests, keep_nulls)


def district_summary(
    spark: SparkSession, location: str, keep_nulls: bool = False, curated: DataFrame | None = None
) -> DataFrame:
    """The dashboard's district table."""
    t = Inputs(spark, location, curated)
    return R.district_summary(t.states, t.districts, t.farms, t.valid_tests, keep_nulls)


def publish_state_stats(
    spark: SparkSession,
    location: str,
    state: str | None = None,
    keep_nulls: bool = False,
    curated: DataFrame | None = None,
) -> DataFrame:
    """Per-state statistics for the map overlay."""
    t = Inputs(spark, location, curated)
    return R.publish_state_stats(t.states, t.districts, t.farms, t.valid_tests, state, keep_nulls)


def state_npk_bands(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Per state and nutrient: districts in each band."""
    t = Inputs(spark, location, curated)
    return R.state_npk_bands(t.states, t.districts, t.farms, t.valid_tests)


def regional_tests(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """State-district-farm-test combinations."""
    t = Inputs(spark, location, curated)
    return R.regional_tests(t.states, t.districts, t.farms, t.valid_tests)


def monthly_npk_trends(
    spark: SparkSession,
    location: str,
    year: int = DEFAULT_TREND_YEAR,
    state: str | None = None,
    curated: DataFrame | None = None,
) -> DataFrame:
    """Monthly mean N, P, K of one year."""
    t = Inputs(spark, location, curated)
    return R.monthly_npk_trends(t.states, t.districts, t.farms, t.valid_tests, year, state)


def status_shares(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Share of samples in each advisory class."""
    t = Inputs(spark, location, curated)
    return R.status_shares(t.valid_tests)


def coverage_growth(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Yearly coverage and growth."""
    t = Inputs(spark, location, curated)
    return R.coverage_growth(t.states, t.districts, t.farms, t.valid_tests)


def approx_district_quantiles(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Approximate nitrogen percentiles per district."""
    t = Inputs(spark, location, curated)
    return R.approx_district_quantiles(t.districts, t.farms, t.valid_tests)


def approx_reach_counts(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Approximate distinct farms and farmers reached, per state and overall."""
    t = Inputs(spark, location, curated)
    return R.approx_reach_counts(t.states, t.districts, t.farms, t.valid_tests)


def farms_due_for_retest(
    spark: SparkSession, location: str, as_of: _dt.date = DEFAULT_RETEST_AS_OF, curated: DataFrame | None = None
) -> DataFrame:
    """Farms with no valid test or only one older than three years."""
    t = Inputs(spark, location, curated)
    return R.farms_due_for_retest(t.farms, t.valid_tests, as_of)


def filter_state(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    """Districts of one state, or all districts with a state."""
    t = Inputs(spark, location)
    return R.filter_state(t.districts, t.states, state)


def refresh_district_surveys(
    spark: SparkSession, location: str, target: str | None = None, curated: DataFrame | None = None
) -> DataFrame:
    """Survey rows per district and year rolled up from the soil tests, written
    to ``target`` (a new run folder when not given) partitioned by
    measurement_year, replacing only the years present, and read back."""
    t = Inputs(spark, location, curated)
    folder = output_folder(spark, target, "district-surveys")
    rows = R.survey_rollup(t.states, t.districts, t.farms, t.valid_tests)
    write_surveys(rows, folder)
    return spark.read.parquet(folder).select(*rows.columns)


def write_surveys(rows: DataFrame, target: str) -> None:
    """Write survey rows partitioned by measurement_year, replacing only the
    years present in ``rows``."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("measurement_year")
        .parquet(target)
    )


def district_year_trends(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Yearly mean N, P, K per district with the change from the previous tested year."""
    t = Inputs(spark, location, curated)
    return R.district_year_trends(t.states, t.districts, t.farms, t.valid_tests)


def district_trend_breaks(spark: SparkSession, location: str, curated: DataFrame | None = None) -> DataFrame:
    """Years in which a district's mean nitrogen changes its advisory class."""
    t = Inputs(spark, location, curated)
    return R.district_trend_breaks(t.districts, t.farms, t.valid_tests)
