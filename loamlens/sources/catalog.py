"""Loading the reference tables (states, districts, crops, crop ranges and
surveys) into a target store, once or as a full replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REFERENCE_TABLES = ("states", "districts", "crops", "crop_ranges", "district_surveys")


def _table_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def _existing_rows(spark: SparkSession, target: str, name: str) -> int | None:
    """Row count of a stored table, or None when it does not exist."""
    try:
        return spark.read.parquet(_table_path(target, name)).count()
    except Exception as err:  # a missing path surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def load_reference_tables(
    spark: SparkSession, tables: dict[str, DataFrame], target: str, mode: str = "if_empty"
) -> DataFrame:
    """Write the reference tables under ``target`` (one Parquet table each).

    ``if_empty`` writes every table only when the target's districts table is
    missing or empty, else writes nothing; ``replace`` rewrites every table.
    Returns (table_name, action, row_count after the run).
    """
    if mode not in ("if_empty", "replace"):
        raise ValueError("mode must be if_empty or replace")
    if mode == "if_empty":
        existing = _existing_rows(spark, target, "districts")
        if existing:
            counts = [(name, "skipped", _existing_rows(spark, target, name) or 0) for name in REFERENCE_TABLES]
            return spark.createDataFrame(counts, "table_name string, action string, row_count bigint")
    action = "loaded" if mode == "if_empty" else "replaced"
    # Districts decide whether a target counts as empty, so they come last: a load that
    # stopped midway is completed by the next run.
    for name in sorted(REFERENCE_TABLES, key=lambda name: name == "districts"):
        tables[name].write.mode("overwrite").parquet(_table_path(target, name))
    parts = [
        spark.read.parquet(_table_path(target, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(action).alias("action"), "row_count"
        )
        for name in REFERENCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
