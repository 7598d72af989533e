"""Catalogue ids for names that people typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlens.functions import name_key


def lookup(table: DataFrame, key: str, name: str, scope: str | None = None) -> DataFrame:
    """The id ``_id`` of each name ``_name``, within ``_scope`` if a column for it is given.
    Names that several rows share are left out, since they decide nothing."""
    keys = [name_key(name).alias("_name"), *([F.col(scope).alias("_scope")] if scope else [])]
    named = table.groupBy(*keys).agg(F.min(key).alias("_id"), F.count("*").alias("_rows"))
    return named.where(F.col("_rows") == 1).drop("_rows")


def resolve_requests(requests: DataFrame, states: DataFrame, districts: DataFrame, crops: DataFrame) -> DataFrame:
    """state_id, district_id and crop_id of each request's names, and ``unresolved``, the fields
    whose name fits no row or several.

    A district is looked for in the request's state if that is known, otherwise everywhere.
    """
    fields = ("state", "district", "crop")
    rows = requests.select("request_id", *[F.nullif(name_key(c), F.lit("")).alias(c) for c in fields])

    def found(rows: DataFrame, field: str, names: DataFrame, column: str) -> DataFrame:
        same = F.col(field) == F.col("_name")
        if "_scope" in names.columns:
            same = same & (F.col("state_id") == F.col("_scope"))
        return rows.join(names, same, "left").drop("_name", "_scope").withColumnRenamed("_id", column)

    rows = found(rows, "state", lookup(states, "state_id", "name"), "state_id")
    rows = found(rows, "district", lookup(districts, "district_id", "name", "state_id"), "inside")
    rows = found(rows, "district", lookup(districts, "district_id", "name"), "anywhere")
    rows = found(rows, "crop", lookup(crops, "crop_id", "crop_name"), "crop_id")
    rows = rows.withColumn("district_id", F.when(F.col("state_id").isNull(), F.col("anywhere")).otherwise(F.col("inside")))
    missed = [F.when(F.col(c).isNotNull() & F.col(f"{c}_id").isNull(), F.lit(c)) for c in fields]
    return rows.select("request_id", "state_id", "district_id", "crop_id", F.array_compact(F.array(*missed)).alias("unresolved"))
