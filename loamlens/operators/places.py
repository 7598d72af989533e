"""Where sign-ups belong and how well districts are sampled, judged by existing farms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlens.functions import is_digits
from loamlens.operators.geo import boundary_area_km2


def postal_area(code: str) -> Column:
    """The first three digits of a six-digit postal code, else NULL."""
    return F.when(is_digits(code, 6), F.substring(code, 1, 3))


def likely_districts(signups: DataFrame, farms: DataFrame, districts: DataFrame, states: DataFrame) -> DataFrame:
    """Each sign-up's district_id replaced by the district that most farms of its state and
    postal area belong to (the lowest id of several), with the farms of that district
    (supporting_farms) and of the whole area (area_farms).

    Farms are counted per district and area first, so the sign-ups meet one row for each of at
    most a thousand areas of a state.
    """
    places = districts.join(states.select("state_id", F.col("name").alias("_state")), "state_id").select("district_id", "_state")
    counts = farms.groupBy("district_id", postal_area("postal_code").alias("_area")).agg(F.count("*").alias("n"))
    counts = counts.where("_area is not null").join(places, "district_id")
    most = F.max(F.struct("n", (-F.col("district_id")).alias("id")))
    areas = counts.groupBy("_state", "_area").agg(most.alias("most"), F.sum("n").alias("area_farms"))
    same = (F.col("state") == F.col("_state")) & (postal_area("postal_code") == F.col("_area"))
    found = signups.drop("district_id").join(areas, same, "left")
    return found.select(
        *[c for c in signups.columns if c != "district_id"],
        (-F.col("most.id")).alias("district_id"),
        F.coalesce("most.n", F.lit(0)).alias("supporting_farms"),
        F.coalesce("area_farms", F.lit(0)).alias("area_farms"),
    )


def sampling_density(districts: DataFrame, farms: DataFrame, valid: DataFrame) -> DataFrame:
    """Per district its area in km2 (NULL without a usable boundary), the farms with a valid
    test, and these farms per 100 km2."""
    tested = farms.join(valid.select("farm_id").distinct(), "farm_id", "left_semi")
    tested = tested.groupBy("district_id").agg(F.count("*").alias("tested_farms"))
    found = boundary_area_km2(districts).join(tested, "district_id", "left").fillna(0, ["tested_farms"])
    return found.withColumn("farms_per_100_km2", F.try_divide(F.col("tested_farms") * 100.0, "area_km2"))
