"""Looking after tests and advice: suspect readings, what advice led to, lasting deficits.

Farms and districts differ widely in their number of tests, and one farm may hold a tenth of
all. Nothing here therefore sorts a farm's or district's tests: medians come from counts per
distinct reading, the next test from one row per farm and day, and runs of low readings
from two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlens import params
from loamlens.functions import exact_avg, hundredths

READINGS = {"nitrogen": "nitrogen_val", "phosphorus": "phosphorus_val", "potassium": "potassium_val"}
# Hundredths of a reading are counted in steps of this size first, then one by one.
_STEP = 100_000


def by_nutrient(tests: DataFrame, *columns: str) -> DataFrame:
    """One row per test and nutrient: ``columns``, nutrient and reading."""
    pairs = [F.struct(F.lit(n).alias("nutrient"), F.col(c).alias("reading")) for n, c in READINGS.items()]
    return tests.select(*columns, F.inline(F.array(*pairs)))


def exact_medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Median of each group as ``middle_sum``, the sum of its two middle values.

    ``counts`` holds ``keys``, value (a whole number) and n, how often the value occurs. Two
    running sums find the middle: one over steps of 100,000 and one over the values of the
    steps that hold it. With values below 10 billion neither sees more than 100,000 rows of a
    group, however many rows were counted.
    """
    counts = counts.withColumn("step", F.floor(F.col("value") / _STEP))
    steps = counts.groupBy(*keys, "step").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*keys)
    steps = steps.withColumns(
        {"upto": F.sum("n").over(whole.orderBy("step")), "total": F.sum("n").over(whole)}
    ).withColumns({"low": F.floor((F.col("total") + 1) / 2), "high": F.floor(F.col("total") / 2) + 1})
    before = F.col("upto") - F.col("n")
    steps = steps.where((before < F.col("high")) & (F.col("upto") >= F.col("low")))
    values = counts.join(steps.select(*keys, "step", before.alias("before"), "low", "high"), [*keys, "step"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "step").orderBy("value"))
    values = values.withColumn("upto", upto)

    def ranked(rank: str) -> Column:
        return F.min(F.when(F.col("upto") >= F.col(rank), F.col("value")))

    return values.groupBy(*keys).agg((ranked("low") + ranked("high")).alias("middle_sum"))


def suspect_readings(farms: DataFrame, valid: DataFrame, factor: int) -> DataFrame:
    """Readings above ``factor`` times their district's median, or below the median divided by
    it: probably a wrong unit or a placeholder. Returns test_id, nutrient, farm_id,
    district_id, reading and district_median."""
    places = farms.select("farm_id", "district_id")
    readings = by_nutrient(valid, "test_id", "farm_id")
    value = hundredths("reading").alias("value")
    per_farm = readings.groupBy("farm_id", "nutrient", value).agg(F.count("*").alias("n"))
    counts = per_farm.join(places, "farm_id").groupBy("district_id", "nutrient", "value").agg(F.sum("n").alias("n"))
    medians = exact_medians(counts, ["district_id", "nutrient"])
    # Thousandths: half of the two middle hundredths, times ten.
    medians = medians.withColumn("district_median", (F.col("middle_sum") * 5 / F.lit(1000).cast("decimal(4,0)")).cast("decimal(12,3)"))
    far = (F.col("reading") > F.col("district_median") * factor) | (F.col("reading") * factor < F.col("district_median"))
    return (
        readings.join(places, "farm_id")
        .join(medians, ["district_id", "nutrient"])
        .where(far)
        .select("test_id", "nutrient", "farm_id", "district_id", "reading", "district_median")
    )


def next_tests(valid: DataFrame, dates: DataFrame) -> DataFrame:
    """The first test of a farm after each date: ``dates`` (farm_id, after) plus ``next``, a
    struct of test_id and readings, for those that have one.

    Of a day's tests the one with the highest id counts. Tests and dates are first reduced to
    one row per farm and day, which bounds a farm's share by the calendar.
    """
    found = F.struct("test_id", *READINGS.values())
    days = valid.groupBy("farm_id", F.col("test_date").alias("day")).agg(F.max(found).alias("next"))
    days = days.withColumn("asked", F.lit(False))
    asked = dates.select("farm_id", F.col("after").alias("day")).distinct().withColumn("asked", F.lit(True))
    later = Window.partitionBy("farm_id").orderBy(F.unix_date("day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    both = days.unionByName(asked, allowMissingColumns=True)
    both = both.withColumn("next", F.last("next", ignorenulls=True).over(later))
    return both.where("asked and next is not null").select("farm_id", F.col("day").alias("after"), "next")


def advice_outcomes(recommendations: DataFrame, valid: DataFrame, crops: DataFrame) -> DataFrame:
    """Per crop, how readings changed between the advised test and the farm's next test after
    the advice: recommendations, followed_up and the mean changes of N, P and K."""
    advised = recommendations.select("test_id", "crop_id", F.to_date("created_at").alias("given")).join(valid, "test_id")
    advised = advised.withColumn("after", F.greatest("test_date", "given"))
    follow_ups = next_tests(valid, advised.select("farm_id", "after"))
    advised = advised.join(follow_ups, ["farm_id", "after"], "left")
    per_crop = advised.groupBy("crop_id").agg(
        F.count("*").alias("recommendations"),
        F.count("next").alias("followed_up"),
        *[exact_avg(F.col("next")[c] - F.col(c)).alias(f"{n[0]}_change") for n, c in zip("npk", READINGS.values())],
    )
    found = crops.select("crop_id", "crop_name").join(per_crop, "crop_id", "left")
    return found.fillna(0, ["recommendations", "followed_up"])


def persistent_deficiencies(farms: DataFrame, valid: DataFrame, min_tests: int) -> DataFrame:
    """Farms whose newest ``min_tests`` or more tests are all low in a nutrient, with the
    length of that run and its first and last date."""
    low = F.lit(False)
    for nutrient, (bound, _) in params.THRESHOLDS.items():
        low = low | ((F.col("nutrient") == nutrient) & (F.col("reading") < bound))
    tests = by_nutrient(valid, "farm_id", "test_date", "test_id").withColumn("place", F.struct("test_date", "test_id"))
    ended = tests.where(~low).groupBy("farm_id", "nutrient").agg(F.max("place").alias("ended"))
    running = tests.where(low).join(ended, ["farm_id", "nutrient"], "left")
    running = running.where(F.col("ended").isNull() | (F.col("place") > F.col("ended")))
    runs = running.groupBy("farm_id", "nutrient").agg(
        F.count("*").alias("low_tests"), F.min("test_date").alias("low_since"), F.max("test_date").alias("last_test_date")
    )
    return runs.where(F.col("low_tests") >= min_tests).join(farms.select("farm_id", "district_id"), "farm_id").select(
        "farm_id", "nutrient", "district_id", "low_tests", "low_since", "last_test_date"
    )
