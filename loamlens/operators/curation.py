"""Curation of raw soil-test rows.

Raw rows can repeat (identical re-sends) and can be corrected (same test_id,
later recorded_at). Only the newest version of a test counts, and that version
must meet the laboratory's rules to be used by any statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(tests: DataFrame, key: str | list[str] = "test_id", version: str = "recorded_at") -> DataFrame:
    """Keep, per ``key`` (a column or columns), the row with the newest ``version``.

    Planned as a top-1 window: Spark limits each map partition to one row per
    key before the shuffle, so repeated keys never travel twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return tests.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def reading_rules(tests: DataFrame) -> list[tuple[str, Column]]:
    """Named rules of a soil test, each a Column that is true when the rule fails."""
    return [
        ("nitrogen_missing", F.col("nitrogen_val").isNull()),
        ("nitrogen_negative", F.col("nitrogen_val") < 0),
        ("phosphorus_missing", F.col("phosphorus_val").isNull()),
        ("phosphorus_negative", F.col("phosphorus_val") < 0),
        ("potassium_missing", F.col("potassium_val").isNull()),
        ("potassium_negative", F.col("potassium_val") < 0),
        ("ph_missing", F.col("ph_val").isNull()),
        ("ph_out_of_range", (F.col("ph_val") < 0) | (F.col("ph_val") > 14)),
    ]


def is_valid_reading() -> Column:
    """True when N, P, K are present and non-negative and pH is present and within 0-14."""
    n, p, k, ph = (F.col(c) for c in ("nitrogen_val", "phosphorus_val", "potassium_val", "ph_val"))
    return (
        n.isNotNull()
        & p.isNotNull()
        & k.isNotNull()
        & ph.isNotNull()
        & (n >= 0)
        & (p >= 0)
        & (k >= 0)
        & ph.between(0, 14)
    )


def valid_tests(raw_tests: DataFrame) -> DataFrame:
    """The newest version of each test, kept only when its readings are valid."""
    return latest_versions(raw_tests).where(is_valid_reading())


def flag_known_farms(tests: DataFrame, farms: DataFrame, flag: str = "_farm_known") -> DataFrame:
    """Add ``flag``: true when the test's farm_id is a farm, NULL otherwise (a
    left join of the tests onto the distinct farm keys; a farm with very many
    tests sits on the splittable side of that join)."""
    keys = farms.select(F.col("farm_id").alias("_farm"), F.lit(True).alias(flag)).distinct()
    return tests.join(keys, tests["farm_id"] == keys["_farm"], "left").drop("_farm")


def failed_rules(tests: DataFrame, farms: DataFrame | None = None, known_flag: str | None = None) -> DataFrame:
    """Add ``failed``: the names of every rule a test breaks, in a fixed order.

    With ``farms`` (or a ``known_flag`` column already set by
    ``flag_known_farms``), a test whose farm_id has no farm also fails
    ``unknown_farm``.
    """
    rules = reading_rules(tests)
    out = tests
    if farms is not None and known_flag is None:
        known_flag = "_farm_known"
        out = flag_known_farms(out, farms, known_flag)
    if known_flag is not None:
        rules = rules + [("unknown_farm", F.col(known_flag).isNull())]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    out = out.withColumn("failed", failed)
    if known_flag is not None:
        out = out.drop(known_flag)
    return out
