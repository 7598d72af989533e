"""Regional roll-ups of soil tests: per farm, district, district name and state.

All statistics start from one per-farm reduction of the valid tests (exact
integer sums of hundredths and counts). That reduction runs as a partial and a
final hash aggregation, so a farm holding a large share of all tests collapses
on the map side before any shuffle. Districts and states are then small
frames keyed by their ids.

"samples" (also called total_farms) counts district-farm-test combinations:
each farm adds the number of its valid tests, or 1 when it has none, and a
district without farms adds 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlens import params
from loamlens.functions import (
    advisory_status,
    exact_avg,
    hundredths,
    map_status,
    mean_2dp,
    mean_double,
    oc_status,
    ph_status,
    summary_nitrogen_status,
)

# Exact per-group sums kept through every roll-up level.
SUM_COLUMNS = ("n_sum", "p_sum", "k_sum", "ph_sum", "oc_sum")
COUNT_COLUMNS = ("samples", "farm_count", "test_count", "oc_count")

# Reading columns of a soil test and the short names of their sums.
_READINGS = (
    ("nitrogen_val", "n_sum"),
    ("phosphorus_val", "p_sum"),
    ("potassium_val", "k_sum"),
    ("ph_val", "ph_sum"),
    ("organic_carbon", "oc_sum"),
)


def farm_test_sums(valid: DataFrame) -> DataFrame:
    """Per farm_id: number of valid tests, exact sums of hundredths of each
    reading, and the number of tests with organic carbon."""
    aggs = [F.count(F.lit(1)).alias("tests")]
    aggs += [F.sum(hundredths(col)).alias(name) for col, name in _READINGS]
    aggs.append(F.count("organic_carbon").alias("oc_count"))
    return valid.groupBy("farm_id").agg(*aggs)


def district_rollup(districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per districts row with samples, farm_count, test_count, oc_count
    and the exact reading sums of its farms' valid tests (NULL sums without tests).

    Farms whose district is unknown and tests of unknown farms drop out.
    """
    return district_rollup_from_sums(districts, farms, farm_test_sums(valid))


def district_rollup_from_sums(districts: DataFrame, farms: DataFrame, sums: DataFrame) -> DataFrame:
    """``district_rollup`` from per-farm sums (the columns of ``farm_test_sums``)."""
    per_farm = farms.select("farm_id", "district_id").join(sums, "farm_id", "left")
    tests = F.coalesce(F.col("tests"), F.lit(0))
    per_district = per_farm.groupBy("district_id").agg(
        F.sum(F.greatest(tests, F.lit(1))).alias("samples"),
        F.count(F.lit(1)).alias("farm_count"),
        F.sum(tests).alias("test_count"),
        F.sum(F.coalesce(F.col("oc_count"), F.lit(0))).alias("oc_count"),
        *[F.sum(name).alias(name) for _, name in _READINGS],
    )
    out = districts.select("district_id", F.col("name").alias("district_name"), "state_id").join(
        per_district, "district_id", "left"
    )
    return out.fillna(0, subset=list(COUNT_COLUMNS))


def name_rollup(rollup: DataFrame) -> DataFrame:
    """Pool a district roll-up by district name: same-named districts in
    different states share one set of figures."""
    return rollup.groupBy("district_name").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
        *[F.sum(c).alias(c) for c in SUM_COLUMNS],
    )


def rounded_means(df: DataFrame) -> DataFrame:
    """Add avg_n, avg_p, avg_k, avg_oc, avg_ph: exact means rounded half-up to 2 decimals."""
    return df.select(
        "*",
        mean_2dp("n_sum", "test_count").alias("avg_n"),
        mean_2dp("p_sum", "test_count").alias("avg_p"),
        mean_2dp("k_sum", "test_count").alias("avg_k"),
        mean_2dp("oc_sum", "oc_count").alias("avg_oc"),
        mean_2dp("ph_sum", "test_count").alias("avg_ph"),
    )


def district_stats(districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Per district name over all history: total_farms and rounded means."""
    stats = rounded_means(name_rollup(district_rollup(districts, farms, valid)))
    return stats.select(
        "district_name",
        F.col("samples").alias("total_farms"),
        "avg_n",
        "avg_p",
        "avg_k",
        "avg_oc",
        "avg_ph",
    )


def district_stats_from_sums(districts: DataFrame, farms: DataFrame, sums: DataFrame) -> DataFrame:
    """``district_stats`` from per-farm sums of valid tests."""
    stats = rounded_means(name_rollup(district_rollup_from_sums(districts, farms, sums)))
    return stats.select(
        "district_name", F.col("samples").alias("total_farms"), "avg_n", "avg_p", "avg_k", "avg_oc", "avg_ph"
    )


def district_stats_by_id(districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Per district id: the same statistics without pooling same-named districts,
    plus the plain farm and test counts."""
    stats = rounded_means(district_rollup(districts, farms, valid))
    return stats.select(
        "district_id",
        "district_name",
        "state_id",
        F.col("samples").alias("total_farms"),
        "farm_count",
        "test_count",
        "avg_n",
        "avg_p",
        "avg_k",
        "avg_oc",
        "avg_ph",
    )


def state_geography(states: DataFrame, districts: DataFrame) -> DataFrame:
    """Districts that have a state: district_id, district_name, state_id, state_name."""
    return districts.select("district_id", F.col("name").alias("district_name"), "state_id").join(
        states.select("state_id", F.col("name").alias("state_name")), "state_id"
    )


def districts_with_name_stats(states: DataFrame, districts: DataFrame, name_stats: DataFrame) -> DataFrame:
    """Each district whose state exists, carrying the statistics of its name."""
    return state_geography(states, districts).join(name_stats, "district_name", "left")


def _mean_or_zero(mean: Column, keep_nulls: bool) -> Column:
    """A mean without values: 0, or NULL with ``keep_nulls``."""
    return mean if keep_nulls else F.coalesce(mean, F.lit(0.0))


def publish_state_stats(
    states: DataFrame,
    districts: DataFrame,
    farms: DataFrame,
    valid: DataFrame,
    state: str | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Per state with districts: district count, sample total, plain means of the
    districts' rounded name means (0 when none, NULL with ``keep_nulls``) and
    nitrogen band counts.

    With ``state`` the output is that state only; a name with no districts gives
    one row of zeros.
    """
    name_stats = rounded_means(name_rollup(district_rollup(districts, farms, valid)))
    geo = districts_with_name_stats(states, districts, name_stats)
    low, high = params.THRESHOLDS["nitrogen"]
    if state is not None and state != "":
        geo = geo.where(F.col("state_name") == F.lit(state))

    def plain_mean(c: str) -> Column:
        return _mean_or_zero(exact_avg(c), keep_nulls).alias(c)

    per_state = geo.groupBy("state_name").agg(
        F.count("district_id").alias("total_districts"),
        F.coalesce(F.sum("samples"), F.lit(0)).cast("bigint").alias("total_samples"),
        plain_mean("avg_n"),
        plain_mean("avg_p"),
        plain_mean("avg_k"),
        plain_mean("avg_ph"),
        plain_mean("avg_oc"),
        F.count_if(F.col("avg_n") < low).alias("low_n"),
        F.count_if((F.col("avg_n") >= low) & (F.col("avg_n") < high)).alias("medium_n"),
        F.count_if(F.col("avg_n") >= high).alias("high_n"),
    )
    if state is not None and state != "":
        spark = states.sparkSession
        asked = spark.createDataFrame([(state,)], "state_name string")
        counts = [c for c in per_state.columns if not (keep_nulls and c.startswith("avg_"))]
        per_state = asked.join(per_state, "state_name", "left").fillna(0, counts)
    return per_state.select(
        "state_name",
        F.col("total_districts").cast("bigint"),
        F.col("total_samples").cast("bigint"),
        *[F.col(c).cast("double") for c in ("avg_n", "avg_p", "avg_k", "avg_ph", "avg_oc")],
        *[F.col(c).cast("bigint") for c in ("low_n", "medium_n", "high_n")],
    )


def state_npk_bands(states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Per (state with districts, nutrient): districts whose name's rounded mean is
    low, medium (low up to but excluding high) or high. NULL means are in no band."""
    name_stats = rounded_means(name_rollup(district_rollup(districts, farms, valid)))
    geo = districts_with_name_stats(states, districts, name_stats)
    long = geo.select(
        "state_name",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(nut).alias("nutrient"), F.col(c).alias("mean"))
                    for nut, c in (("nitrogen", "avg_n"), ("phosphorus", "avg_p"), ("potassium", "avg_k"))
                ]
            )
        ).alias("m"),
    ).select("state_name", "m.nutrient", "m.mean")

    def band(kind: str) -> Column:
        lows = F.create_map(*[x for n in params.NUTRIENTS for x in (F.lit(n), F.lit(params.THRESHOLDS[n][0]))])
        highs = F.create_map(*[x for n in params.NUTRIENTS for x in (F.lit(n), F.lit(params.THRESHOLDS[n][1]))])
        lo, hi, m = lows[F.col("nutrient")], highs[F.col("nutrient")], F.col("mean")
        cond = {"low": m < lo, "medium": (m >= lo) & (m < hi), "high": m >= hi}[kind]
        return F.count_if(cond).alias(kind)

    return long.groupBy("state_name", "nutrient").agg(band("low"), band("medium"), band("high"))


def key_metrics(districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """One row: distinct district names, total samples and the plain mean of the
    non-NULL rounded nitrogen means of those names."""
    return key_metrics_from(district_rollup(districts, farms, valid))


def key_metrics_from(rollup: DataFrame) -> DataFrame:
    """``key_metrics`` from a district roll-up."""
    name_stats = rounded_means(name_rollup(rollup))
    return name_stats.agg(
        F.count("district_name").alias("districts_covered"),
        F.coalesce(F.sum("samples"), F.lit(0)).cast("bigint").alias("total_samples"),
        exact_avg("avg_n").alias("avg_nitrogen"),
    )


def _positions(df: DataFrame, *order: Column) -> DataFrame:
    """Number rows 1..n in the given order. Used only on frames bounded by the
    number of districts or states, so one ordered partition is fine."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def state_distribution(
    states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame, keep_nulls: bool = False
) -> DataFrame:
    """Per state with districts: district count, samples and the pooled unrounded
    mean nitrogen of its tests (without tests 0, or NULL with ``keep_nulls``),
    positioned by samples."""
    return state_distribution_from(states, district_rollup(districts, farms, valid), keep_nulls)


def state_distribution_from(states: DataFrame, rollup: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """``state_distribution`` from a district roll-up."""
    rollup = rollup.drop("district_name")
    per_state = (
        rollup.join(states.select("state_id", F.col("name").alias("state_name")), "state_id")
        .groupBy("state_id", "state_name")
        .agg(
            F.count("district_id").alias("district_count"),
            F.sum("samples").alias("samples"),
            F.sum("n_sum").alias("n_sum"),
            F.sum("test_count").alias("test_count"),
        )
    )
    per_state = per_state.select(
        "state_name",
        "district_count",
        F.col("samples").cast("bigint"),
        _mean_or_zero(mean_double("n_sum", "test_count"), keep_nulls).alias("avg_nitrogen"),
    )
    out = _positions(per_state, F.col("samples").desc(), F.col("state_name").asc())
    return out.select("position", "state_name", "district_count", "samples", "avg_nitrogen")


def district_summary_rows(states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Per district whose state exists: samples, unrounded means (NULL as 0) and
    the dashboard statuses, positioned by samples, district name, state name."""
    return district_summary_rows_from(states, district_rollup(districts, farms, valid))


def district_summary_rows_from(states: DataFrame, rollup: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """``district_summary_rows`` from a district roll-up. With ``keep_nulls`` a mean
    without values stays NULL and its status is Unknown."""
    geo = rollup.join(states.select("state_id", F.col("name").alias("state_name")), "state_id")
    out = geo.select(
        "district_id",
        "district_name",
        "state_name",
        F.col("samples").cast("bigint").alias("samples"),
        _mean_or_zero(mean_double("n_sum", "test_count"), keep_nulls).alias("avg_n"),
        _mean_or_zero(mean_double("p_sum", "test_count"), keep_nulls).alias("avg_p"),
        _mean_or_zero(mean_double("k_sum", "test_count"), keep_nulls).alias("avg_k"),
        _mean_or_zero(mean_double("ph_sum", "test_count"), keep_nulls).alias("avg_ph"),
        _mean_or_zero(mean_double("oc_sum", "oc_count"), keep_nulls).alias("avg_oc"),
    )
    statuses = {
        "n": summary_nitrogen_status("avg_n"),
        "p": advisory_status("avg_p", "phosphorus"),
        "k": advisory_status("avg_k", "potassium"),
    }
    out = out.withColumns(
        {f"{n}_status": F.when(F.col(f"avg_{n}").isNull(), "Unknown").otherwise(s) for n, s in statuses.items()}
    )
    return _positions(out, F.col("samples").desc(), F.col("district_name").asc(), F.col("state_name").asc())


def district_summary(
    states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame, keep_nulls: bool = False
) -> DataFrame:
    """The dashboard's district table. An untested district shows means of 0 or, with
    ``keep_nulls``, no means and the status Unknown."""
    return district_summary_from(states, district_rollup(districts, farms, valid), keep_nulls)


def district_summary_from(states: DataFrame, rollup: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """``district_summary`` from a district roll-up."""
    return district_summary_rows_from(states, rollup, keep_nulls).select(
        "position",
        "district_id",
        "district_name",
        "state_name",
        "samples",
        "avg_n",
        "n_status",
        "p_status",
        "k_status",
        "avg_ph",
        "avg_oc",
    )


def regional_tests(states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Every state-district-farm-test combination, keeping districts without
    farms and farms without valid tests (with NULL columns).

    The farm-test outer join is split into an inner join of tests to farms, in
    which a farm with very many tests can be split by adaptive skew handling,
    and the farms without tests found by an anti join against per-farm keys.
    """
    geo = state_geography(states, districts)
    farm_geo = farms.select("farm_id", "district_id").join(geo, "district_id")
    test_cols = ["test_id", "test_date", "nitrogen_val", "phosphorus_val", "potassium_val", "ph_val", "organic_carbon"]
    tested = valid.select("farm_id", *test_cols).join(farm_geo, "farm_id")
    tested_farms = valid.select("farm_id").distinct()
    untested = farm_geo.join(tested_farms, "farm_id", "left_anti").select(
        "*", *[F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in test_cols]
    )
    farmless = geo.join(farms.select("district_id").distinct(), "district_id", "left_anti").select(
        "*",
        F.lit(None).cast("bigint").alias("farm_id"),
        *[F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in test_cols],
    )
    cols = ["state_id", "state_name", "district_id", "district_name", "farm_id", *test_cols]
    return tested.select(cols).unionByName(untested.select(cols)).unionByName(farmless.select(cols))


def sums_by_farm(valid: DataFrame, *periods: Column, readings: int = len(_READINGS)) -> DataFrame:
    """Per farm and period: tests, oc_count and exact sums of the first ``readings`` readings.

    A farm's tests collapse before they meet the farm table, so a farm with a large
    share of all tests sends a few rows through the join.
    """
    return valid.groupBy("farm_id", *periods).agg(
        F.count(F.lit(1)).alias("tests"),
        F.count("organic_carbon").alias("oc_count"),
        *[F.sum(hundredths(c)).alias(s) for c, s in _READINGS[:readings]],
    )


def located(
    states: DataFrame, districts: DataFrame, farms: DataFrame, per_farm: DataFrame, farm_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Per-farm rows whose farm exists and whose district has a state, carrying
    district_id, district_name, state_id, state_name and any extra farm columns."""
    geo = state_geography(states, districts)
    farm_geo = farms.select("farm_id", "district_id", *farm_columns).join(geo, "district_id")
    return per_farm.join(farm_geo, "farm_id")


def monthly_npk_trends(
    states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame, year: int, state: str | None = None
) -> DataFrame:
    """Twelve rows, month 1 to 12 of ``year``: number of located valid tests and
    their unrounded mean N, P, K (NULL for an empty month)."""
    per_farm = sums_by_farm(
        valid.where(F.year("test_date") == F.lit(year)), F.month("test_date").alias("month"), readings=3
    )
    t = located(states, districts, farms, per_farm)
    if state is not None and state != "":
        t = t.where(F.col("state_name") == F.lit(state))
    per_month = t.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("tests", "n_sum", "p_sum", "k_sum")])
    spark = states.sparkSession
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    out = months.join(per_month, "month", "left")
    return out.select(
        "month",
        F.coalesce(F.col("tests"), F.lit(0)).cast("bigint").alias("tests"),
        mean_double("n_sum", "tests").alias("avg_n"),
        mean_double("p_sum", "tests").alias("avg_p"),
        mean_double("k_sum", "tests").alias("avg_k"),
    )


def status_shares(valid: DataFrame) -> DataFrame:
    """Nine rows, nutrient x status on the advisory scale: number of valid tests
    and their percentage of all valid tests (0 when there are none).

    One global aggregation counts all nine cells at once; the result is then
    unpivoted.
    """
    cols = {"nitrogen": "nitrogen_val", "phosphorus": "phosphorus_val", "potassium": "potassium_val"}
    aggs = [F.count(F.lit(1)).alias("total")]
    cells = []
    for nut, col in cols.items():
        status = advisory_status(col, nut)
        for st in ("Low", "Medium", "High"):
            name = f"{nut}_{st}"
            aggs.append(F.count_if(status == st).alias(name))
            cells.append((nut, st, name))
    counts = valid.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(n).alias("nutrient"), F.lit(s).alias("status"), F.col(c).alias("tests")) for n, s, c in cells])
    )
    out = counts.select("total", rows.alias("r")).select("r.nutrient", "r.status", "r.tests", "total")
    share = F.coalesce(F.try_divide(F.col("tests") * F.lit(100.0), F.col("total").cast("double")), F.lit(0.0))
    return out.select("nutrient", "status", F.col("tests").cast("bigint"), share.alias("share_pct"))


def coverage_growth(states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Per year of located valid tests: districts tested, samples, farmers
    reached, and percentage growth over the previous calendar year."""
    per_farm = sums_by_farm(valid, F.year("test_date").alias("year"), readings=0)
    t = located(states, districts, farms, per_farm, farm_columns=("farmer_id",))
    per_year = t.groupBy("year").agg(
        F.count_distinct("district_id").alias("districts_tested"),
        F.sum("tests").alias("samples"),
        F.count_distinct("farmer_id").alias("farmers_reached"),
    )
    # One row per calendar year: a single ordered partition of a few dozen rows.
    w = Window.orderBy("year")
    prior = F.lag("year").over(w) == F.col("year") - 1
    out = per_year.select(
        "*",
        F.when(prior, F.lag("districts_tested").over(w)).alias("p_d"),
        F.when(prior, F.lag("samples").over(w)).alias("p_s"),
        F.when(prior, F.lag("farmers_reached").over(w)).alias("p_f"),
    )

    def growth(cur: str, before: str) -> Column:
        return F.try_divide((F.col(cur) - F.col(before)).cast("double") * F.lit(100.0), F.col(before).cast("double"))

    return out.select(
        F.col("year").cast("int"),
        "districts_tested",
        "samples",
        "farmers_reached",
        growth("districts_tested", "p_d").alias("districts_growth_pct"),
        growth("samples", "p_s").alias("samples_growth_pct"),
        growth("farmers_reached", "p_f").alias("farmers_growth_pct"),
    )


def approx_district_quantiles(districts: DataFrame, farms: DataFrame, valid: DataFrame, k: int = 4000) -> DataFrame:
    """Per district with valid tests: exact test count and approximate 10th, 50th
    and 90th percentiles of nitrogen.

    Each farm's tests become one KLL sketch, and the sketches of a district's farms
    are merged. ``k`` sets their size and accuracy; 4000 misses a percentile's rank
    by about 0.1%, and sketches of fewer readings are exact.
    """
    per_farm = valid.groupBy("farm_id").agg(
        F.count(F.lit(1)).alias("tests"), F.kll_sketch_agg_double(F.col("nitrogen_val").cast("double"), k).alias("sketch")
    )
    t = per_farm.join(farms.select("farm_id", "district_id"), "farm_id")
    t = t.join(districts.select("district_id"), "district_id", "left_semi")
    merged = t.groupBy("district_id").agg(F.sum("tests").alias("tests"), F.kll_merge_agg_double("sketch", k).alias("sketch"))
    return merged.select(
        "district_id",
        "tests",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"n_p{q}") for q in (10, 50, 90)],
    )


def approx_reach_counts(
    states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame, lg_k: int = 16
) -> DataFrame:
    """Per state with located valid tests, plus one all-states row (state_name
    NULL): exact tests and approximate distinct farms and farmers reached.

    Each state keeps one HLL sketch per column (2^lg_k buckets, about 0.4%
    relative error at lg_k 16, exact-sized while sparse). The all-states row is
    the union of the state sketches, so the tests are aggregated once.
    """
    t = located(states, districts, farms, sums_by_farm(valid, readings=0), farm_columns=("farmer_id",))
    per_state = t.groupBy("state_name").agg(
        F.sum("tests").alias("tests"),
        F.hll_sketch_agg("farm_id", lg_k).alias("_farms"),
        F.hll_sketch_agg("farmer_id", lg_k).alias("_farmers"),
    )
    overall = per_state.agg(
        F.coalesce(F.sum("tests"), F.lit(0)).alias("tests"),
        F.hll_union_agg("_farms", True).alias("_farms"),
        F.hll_union_agg("_farmers", True).alias("_farmers"),
    ).select(F.lit(None).cast("string").alias("state_name"), "tests", "_farms", "_farmers")
    both = per_state.unionByName(overall)
    return both.select(
        "state_name",
        F.col("tests").cast("bigint"),
        F.hll_sketch_estimate("_farms").cast("double").alias("farms_reached"),
        F.hll_sketch_estimate("_farmers").cast("double").alias("farmers_reached"),
    )


def farms_due_for_retest(farms: DataFrame, valid: DataFrame, as_of: _dt.date, months: int = 36) -> DataFrame:
    """Farms with no valid test up to ``as_of``, or whose newest one is older than
    ``as_of`` minus ``months`` months (end-of-month clamped)."""
    cutoff = F.add_months(F.lit(as_of), -months)
    newest = (
        valid.where(F.col("test_date") <= F.lit(as_of))
        .groupBy("farm_id")
        .agg(F.max("test_date").alias("last_test_date"))
    )
    out = farms.select("farm_id", "district_id").join(newest, "farm_id", "left")
    return out.where(F.col("last_test_date").isNull() | (F.col("last_test_date") < cutoff)).select(
        "farm_id", "district_id", "last_test_date"
    )


def growing_season(date: Column | str) -> Column:
    """The season a day falls in, by its month."""
    month = F.month(date)
    season = F.lit(None).cast("string")
    for name, months in params.SEASON_MONTHS.items():
        season = F.when(month.isin(*months), F.lit(name)).otherwise(season)
    return season


def survey_rollup(
    states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame, seasonal: bool = False
) -> DataFrame:
    """Survey rows per (district_id, year of test_date) of located valid tests:
    means as doubles of exact sums, advisory statuses and the sample count.
    ``seasonal`` makes one row per growing season of the year."""
    periods = {"measurement_year": F.year("test_date")}
    if seasonal:
        periods["season"] = growing_season("test_date")
    t = located(states, districts, farms, sums_by_farm(valid, *[c.alias(name) for name, c in periods.items()]))
    agg = t.groupBy("district_id", *periods).agg(
        F.first("district_name").alias("district_name"),
        F.first("state_name").alias("state_name"),
        *[F.sum(c).alias(c) for c in ("tests", "oc_count", *SUM_COLUMNS)],
    )
    out = agg.select(
        "district_id",
        F.col("measurement_year").cast("int"),
        *[c for c in periods if c == "season"],
        "district_name",
        "state_name",
        mean_double("n_sum", "tests").alias("nitrogen_avg"),
        mean_double("p_sum", "tests").alias("phosphorus_avg"),
        mean_double("k_sum", "tests").alias("potassium_avg"),
        mean_double("ph_sum", "tests").alias("ph_avg"),
        mean_double("oc_sum", "oc_count").alias("organic_carbon"),
        F.col("tests").cast("int").alias("samples_analyzed"),
    )
    return out.select(
        "district_id",
        *periods,
        "district_name",
        "state_name",
        "nitrogen_avg",
        advisory_status("nitrogen_avg", "nitrogen").alias("nitrogen_status"),
        "phosphorus_avg",
        advisory_status("phosphorus_avg", "phosphorus").alias("phosphorus_status"),
        "potassium_avg",
        advisory_status("potassium_avg", "potassium").alias("potassium_status"),
        "ph_avg",
        "organic_carbon",
        "samples_analyzed",
    )


def survey_deviations(surveys: DataFrame, rollup: DataFrame, max_pct: float) -> DataFrame:
    """Survey figures to look at again, one row per survey and nutrient: the stored status is
    not the one of the stored mean, or the mean of the tests (``rollup``, the seasonal
    ``survey_rollup``) differs from it by more than ``max_pct`` percent."""
    period = ["district_id", "measurement_year", "season"]
    tested = rollup.select(*period, F.col("samples_analyzed").alias("_tests"), *[F.col(f"{n}_avg").alias(f"_{n}") for n in params.NUTRIENTS])
    rows = surveys.join(tested, period, "left")
    figures = [
        F.struct(
            F.lit(n).alias("nutrient"),
            F.when(~F.isnan(f"{n}_avg"), F.col(f"{n}_avg")).alias("survey_mean"),
            F.col(f"{n}_status").alias("stored_status"),
            F.col(f"_{n}").alias("test_mean"),
        )
        for n in params.NUTRIENTS
    ]
    tests = F.coalesce("_tests", F.lit(0)).cast("bigint").alias("tests")
    rows = rows.select(F.col("id").alias("survey_id"), tests, F.inline(F.array(*figures)))
    expected = F.coalesce(*[F.when(F.col("nutrient") == n, advisory_status("survey_mean", n)) for n in params.NUTRIENTS])
    rows = rows.withColumn("expected_status", expected)
    apart = F.abs(F.col("test_mean") - F.col("survey_mean")) * 100 > F.abs("survey_mean") * max_pct
    rows = rows.withColumns(
        {"wrong_status": ~F.col("stored_status").eqNullSafe(F.col("expected_status")), "deviates": F.coalesce(apart, F.lit(False))}
    )
    return rows.where("wrong_status or deviates").select(
        "survey_id", "nutrient", "survey_mean", "stored_status", "expected_status", "wrong_status", "tests", "test_mean", "deviates"
    )


def filter_state(districts: DataFrame, states: DataFrame, state: str | None) -> DataFrame:
    """Districts whose state exists, limited to one exact state name unless
    ``state`` is NULL or empty."""
    geo = state_geography(states, districts)
    if state is not None and state != "":
        geo = geo.where(F.col("state_name") == F.lit(state))
    return geo.select("district_id", "district_name", "state_name")


def district_map_rows(
    states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame, keep_nulls: bool = False
) -> DataFrame:
    """Per district whose state exists: the statistics of its name and map-scale statuses
    for N, P, K, organic carbon and pH. A mean without values counts as 0 or, with
    ``keep_nulls``, stays NULL with the status Unknown."""
    name_stats = rounded_means(name_rollup(district_rollup(districts, farms, valid)))
    geo = state_geography(states, districts).join(name_stats, "district_name", "left")
    names = {"nitrogen": "avg_n", "phosphorus": "avg_p", "potassium": "avg_k", "oc": "avg_oc", "ph": "avg_ph"}
    means = {n: F.col(c) if keep_nulls else F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)")) for n, c in names.items()}
    statuses = {n: map_status(means[n], n) for n in params.NUTRIENTS} | {"oc": oc_status(means["oc"]), "ph": ph_status(means["ph"])}
    return geo.select(
        "district_id",
        "district_name",
        "state_id",
        "state_name",
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples_analyzed"),
        *[mean.cast("double").alias(f"{n}_avg") for n, mean in means.items()],
        *[F.when(means[n].isNull(), "Unknown").otherwise(status).alias(f"{n}_status") for n, status in statuses.items()],
    )


def district_year_trends(states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Per district and year of located valid tests: tests, unrounded mean N, P
    and K, and each mean's change from the district's previous tested year
    (NULL for its first year). The window holds one row per year of a
    district, so its partitions stay small however many tests a district has."""
    t = located(states, districts, farms, sums_by_farm(valid, F.year("test_date").alias("year"), readings=3))
    per_year = t.groupBy("district_id", "year").agg(
        F.first("district_name").alias("district_name"),
        F.first("state_name").alias("state_name"),
        *[F.sum(c).alias(c) for c in ("tests", "n_sum", "p_sum", "k_sum")],
    )
    means = per_year.select(
        "district_id",
        "district_name",
        "state_name",
        F.col("year").cast("int").alias("year"),
        "tests",
        mean_double("n_sum", "tests").alias("avg_n"),
        mean_double("p_sum", "tests").alias("avg_p"),
        mean_double("k_sum", "tests").alias("avg_k"),
    )
    w = Window.partitionBy("district_id").orderBy("year")
    return means.select(
        "*",
        *[(F.col(c) - F.lag(c).over(w)).alias(f"{c}_change") for c in ("avg_n", "avg_p", "avg_k")],
        F.lag("year").over(w).alias("previous_year"),
    )


def district_layer(
    states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame, state: str | None = None
) -> DataFrame:
    """Map-layer rows: every district whose state exists with its name's
    statistics and map-scale statuses, limited afterwards to one exact state
    name when given (same-named districts elsewhere still share the figures)."""
    rows = district_map_rows(states, districts, farms, valid)
    if state is not None and state != "":
        rows = rows.where(F.col("state_name") == F.lit(state))
    return rows


def district_trend_breaks(districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Years in which a district's mean nitrogen enters another advisory class than in
    its previous tested year, with that year's figures. A district's first tested year
    breaks nothing."""
    per_farm = sums_by_farm(valid, F.year("test_date").alias("year"), readings=1)
    placed = per_farm.join(farms.select("farm_id", "district_id"), "farm_id")
    per_year = placed.groupBy("district_id", "year").agg(F.sum("tests").alias("tests"), F.sum("n_sum").alias("n_sum"))
    means = per_year.select("district_id", "year", mean_double("n_sum", "tests").alias("mean_n"))
    means = means.withColumn("class", advisory_status("mean_n", "nitrogen"))
    # A district has one row per year here.
    w = Window.partitionBy("district_id").orderBy("year")
    found = means.select("*", *[F.lag(c).over(w).alias(f"previous_{c}") for c in ("year", "mean_n", "class")])
    names = districts.select("district_id", F.col("name").alias("district_name"))
    return found.where(F.col("class") != F.col("previous_class")).join(names, "district_id").select(
        "district_id", "year", "district_name", "mean_n", "class", "previous_year", "previous_mean_n", "previous_class"
    )
