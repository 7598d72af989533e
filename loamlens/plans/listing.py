"""Selection lists and random picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamlens.plans._inputs import Inputs

# Collation of selection lists: English (United States) linguistic order.
LIST_COLLATION = "en_USA"


def ordered_names(df: DataFrame, name: str, key: str) -> DataFrame:
    """Number rows in linguistic order of ``name`` (case compared last, space
    before letters), ties to the lower ``key``. Lists hold one row per state or
    crop, so a single ordered partition is fine."""
    w = Window.orderBy(F.collate(F.col(name), LIST_COLLATION), F.col(key))
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def list_states(spark: SparkSession, location: str) -> DataFrame:
    """All states with ids in name order."""
    s = Inputs(spark, location).states
    return ordered_names(s, "name", "state_id").select("position", "name", "state_id")


def list_crops(spark: SparkSession, location: str) -> DataFrame:
    """All crops with season and type in name order."""
    c = Inputs(spark, location).crops
    out = ordered_names(c, "crop_name", "crop_id")
    return out.select("position", "crop_id", "crop_name", "season", F.lit("Field Crop").alias("crop_type"))


def sample_rows(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """``k`` rows chosen uniformly at random, the same for the same seed and
    input under any partitioning: a seeded hash of the key ranks the rows and
    the top k are kept without a full sort."""
    rank = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.orderBy(rank, F.col(key)).limit(max(0, int(k)))


DEFAULT_SAMPLE = (10, 42)


def sample_districts(spark: SparkSession, location: str, k: int = DEFAULT_SAMPLE[0], seed: int = DEFAULT_SAMPLE[1]) -> DataFrame:
    """``k`` random districts for a seed."""
    d = Inputs(spark, location).districts.select("district_id", "name")
    return sample_rows(d, "district_id", k, seed)
