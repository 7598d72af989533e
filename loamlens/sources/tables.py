"""Typed scans of the operational tables.

Every read passes a declared schema; nothing is inferred. Parquet is the
default store. A JDBC read splits on the table's primary key so a large table
arrives in parallel partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens import schemas


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table stored as ``<location>/<name>.<fmt>`` with its declared schema."""
    schema = schemas.TABLES[name]
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "orc":
        return reader.orc(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    raise ValueError(f"unsupported format: {fmt}")


def key_range(keys: DataFrame) -> tuple[int, int]:
    """Bounds that split a table's keys evenly: the smallest key and the one after the
    largest, from one row (columns low and high). An empty table has the range 0 to 1."""
    row = keys.first()
    return (0, 1) if row["low"] is None else (int(row["low"]), int(row["high"]) + 1)


def read_jdbc_table(
    spark: SparkSession, url: str, name: str, num_partitions: int = 64, properties: dict | None = None
) -> DataFrame:
    """Read one table over JDBC in ``num_partitions`` ranges between the smallest and
    largest value of its primary key, then cast every column to its declared type."""
    schema = schemas.TABLES[name]
    key = schemas.PRIMARY_KEYS[name]
    ends = f"(SELECT min({key}) AS low, max({key}) AS high FROM {name}) ends"
    lower_bound, upper_bound = key_range(spark.read.jdbc(url, ends, properties=properties or {}).toDF("low", "high"))
    df = spark.read.jdbc(
        url,
        name,
        column=key,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(
    spark: SparkSession, location: str, names: list[str] | tuple[str, ...] | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Typed scans of several tables, keyed by table name."""
    return {name: read_table(spark, location, name, fmt) for name in (names or list(schemas.TABLES))}


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, the number of rows read (repeats counted) and
    the number of declared columns. Counts run as one job over a union of
    per-table partial counts."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"))
        .groupBy("table_name", "column_count")
        .agg(F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count", F.col("column_count").cast("int"))
