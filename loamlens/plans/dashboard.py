"""The dashboard report: headline figures, state and district tables and
monthly trends in one nested row."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.operators import regional as R
from loamlens.session import work_dir
from loamlens.plans._inputs import Inputs

DEFAULT_AS_OF = _dt.date(2026, 12, 31)


def dashboard_report(
    states: DataFrame,
    districts: DataFrame,
    farms: DataFrame,
    valid: DataFrame,
    year: int,
    state: str | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """One row: key_metrics (struct), states and districts (arrays ordered by
    position) and trends (twelve months), for ``year`` and optionally one state.
    ``keep_nulls`` shows states and districts without tests as unknown instead of 0.

    The state and district tables each hold at most one entry per state or
    district, so gathering them into one row is bounded by the geography.
    """
    # One district roll-up (a row per district) feeds the three tables.
    work_dir(states.sparkSession)
    rollup = R.district_rollup(districts, farms, valid).checkpoint()
    metrics = R.key_metrics_from(rollup).select(F.struct("*").alias("key_metrics"))
    per_state = R.state_distribution_from(states, rollup, keep_nulls)
    per_district = R.district_summary_from(states, rollup, keep_nulls)
    if state is not None and state != "":
        per_district = per_district.where(F.col("state_name") == F.lit(state))
    trends = R.monthly_npk_trends(states, districts, farms, valid, year, state)

    def gathered(df: DataFrame, order: str) -> F.Column:
        first = df.columns.index(order)
        cols = [order] + [c for i, c in enumerate(df.columns) if i != first]
        return df.agg(F.array_sort(F.collect_list(F.struct(*cols)))).scalar()

    spark = states.sparkSession
    return spark.range(1).select(
        F.lit(year).alias("year"),
        F.lit(state).cast("string").alias("state"),
        metrics.scalar().alias("key_metrics"),
        gathered(per_state, "position").alias("states"),
        gathered(per_district, "position").alias("districts"),
        gathered(trends, "month").alias("trends"),
    )


def build_dashboard_report(
    spark: SparkSession,
    location: str,
    year: int | None = None,
    state: str | None = None,
    as_of: _dt.date = DEFAULT_AS_OF,
    keep_nulls: bool = False,
    curated: DataFrame | None = None,
) -> DataFrame:
    """The dashboard report; with no year, the year of ``as_of``."""
    t = Inputs(spark, location, curated)
    return dashboard_report(t.states, t.districts, t.farms, t.valid_tests, year or as_of.year, state, keep_nulls)
