"""Table maintenance and data-quality jobs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.operators import maintenance as M
from loamlens.operators import quality as Q
from loamlens.operators.places import likely_districts
from loamlens.plans._inputs import Inputs, output_folder, read_if_exists
from loamlens.session import work_dir

# Source and target (year, season) of the survey load when none are given.
DEFAULT_SURVEY_SOURCE = (2026, "Kharif")
DEFAULT_SURVEY_TARGET = (2027, "Kharif")
# Keys that the deletion of regions and crops takes when none are given.
DEFAULT_STATE_IDS, DEFAULT_DISTRICT_IDS, DEFAULT_CROP_IDS = (32, 36), (1, 240), (30,)
DEFAULT_REGISTRATION_TIME = _dt.datetime(2027, 1, 1)


def insert_missing(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Sign-ups that an insert-if-absent merge by username adds to the farmers,
    appended to ``target`` (a new run folder when not given) and read back."""
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "inserted-signups")
    known, before = t.farmers.select("username"), read_if_exists(spark, folder)
    if before is not None:
        known = known.union(before.select("username"))
    added = M.insert_missing(known, t.signups, "username", "seq").select("seq", "username", "full_name", "phone")
    added.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def assign_ids(spark: SparkSession, location: str) -> DataFrame:
    """New farmer ids for the sign-up batch, in seq order."""
    t = Inputs(spark, location)
    return M.assign_ids(t.signups, t.farmers, "farmer_id", "seq").select("seq", "new_id")


def validate_requests(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Field checks of every sign-up. Failing rows are written to ``target`` (a new run
    folder when not given) with a message for each failing field."""
    checked = M.validate_signups(Inputs(spark, location).signups)
    folder = output_folder(spark, target, "invalid-signups")
    checked.where(~F.col("valid")).select("seq", "errors").write.mode("overwrite").parquet(folder)
    return checked.select("seq", "valid", "failed")


def register_farmers(
    spark: SparkSession, location: str, target: str | None = None, as_of: _dt.datetime = DEFAULT_REGISTRATION_TIME
) -> DataFrame:
    """Status and new ids of every sign-up. The accepted farmers and their farms
    are appended under ``<target>/farmers`` and ``<target>/farms`` (a new run
    folder when not given); rejected rows write nothing. Rows already there count
    as registered, so a second run adds nothing."""
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "registrations")
    farmers, farms = t.farmers, t.farms
    if (before := read_if_exists(spark, f"{folder}/farmers")) is not None:
        farmers = farmers.unionByName(before)
    if (before := read_if_exists(spark, f"{folder}/farms")) is not None:
        farms = farms.unionByName(before)
    statuses, new_farmers, new_farms = M.register_farmers(t.signups, farmers, farms, t.districts, as_of)
    work_dir(spark)
    statuses, new_farmers, new_farms = statuses.checkpoint(), new_farmers.checkpoint(), new_farms.checkpoint()
    new_farmers.write.mode("append").parquet(f"{folder}/farmers")
    new_farms.write.mode("append").parquet(f"{folder}/farms")
    return statuses


def write_farmer_updates(spark: SparkSession, location: str, target: str | None = None) -> str:
    """Write the updated farmer table to ``<target>/farmers`` and append one audit
    row per update not logged before, with new log ids, to ``<target>/audit_logs``.
    Returns the folder."""
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "farmer-updates")
    updated = M.apply_farmer_updates(t.farmers, t.farmer_updates)
    audit = M.audit_farmer_updates(t.farmers, t.farmer_updates)
    log_path = f"{folder}/audit_logs"
    existing = read_if_exists(spark, log_path)
    if existing is None:
        existing = spark.createDataFrame([], "log_id bigint, update_id bigint")
    audit = audit.join(existing.select("update_id"), "update_id", "left_anti")
    rows = M.consecutive_ids(audit, ["changed_on", "update_id"], "log_id", M.max_id(existing, "log_id"))
    updated.write.mode("overwrite").parquet(f"{folder}/farmers")
    rows.write.mode("append").parquet(log_path)
    return folder


def apply_farmer_updates(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The farmer table after all account changes, written with its audit rows
    and read back."""
    folder = write_farmer_updates(spark, location, target)
    return spark.read.parquet(f"{folder}/farmers")


def audit_farmer_updates(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Audit rows of all applied account changes, appended to the audit log with
    new log ids and read back."""
    folder = write_farmer_updates(spark, location, target)
    return spark.read.parquet(f"{folder}/audit_logs").select(
        "update_id", "table_name", "action", "details", "changed_by", "changed_on"
    )


def cascade_delete(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Keys removed by deleting inactive farmers and their dependants; the four
    tables without the deleted rows are written under ``target`` (a new run
    folder when not given)."""
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "cascade-delete")
    removed = M.cascade_delete(t.farmers, t.farms, t.soil_tests, t.fertilizer_recommendations)
    work_dir(spark)
    keys_removed = M.deleted_keys(removed).checkpoint(eager=True)
    keys = {"farmers": "farmer_id", "farms": "farm_id", "soil_tests": "test_id", "fertilizer_recommendations": "rec_id"}
    for name, key in keys.items():
        gone = keys_removed.where(F.col("table_name") == name).select(F.col("deleted_id").alias(key))
        getattr(t, name).join(gone, key, "left_anti").write.mode("error").parquet(f"{folder}/{name}")
    return keys_removed


def delete_regions_and_crops(
    spark: SparkSession,
    location: str,
    state_ids: Sequence[int] = DEFAULT_STATE_IDS,
    district_ids: Sequence[int] = DEFAULT_DISTRICT_IDS,
    crop_ids: Sequence[int] = DEFAULT_CROP_IDS,
    target: str | None = None,
) -> DataFrame:
    """Delete the listed states, districts and crops with what depends on them.

    Returns the deleted keys and the listed keys that farms block. The five tables
    without the deleted rows are written under ``target`` (a new run folder when not
    given)."""
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "region-delete")
    keys = {"states": "state_id", "districts": "district_id", "district_surveys": "id", "crops": "crop_id",
            "fertilizer_recommendations": "rec_id"}
    tables = {name: getattr(t, name) for name in (*keys, "farms")}
    M.delete_regions_and_crops(tables, state_ids, district_ids, crop_ids).write.mode("error").parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    for name, key in keys.items():
        gone = outcomes.where((F.col("table_name") == name) & (F.col("outcome") == "deleted")).select(F.col("key_id").alias(key))
        tables[name].join(gone, key, "left_anti").write.mode("error").parquet(f"{folder}/{name}")
    return outcomes


def normalize_roster(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """State, district, farmer and farm ids of a roster; the four tables are
    written under ``target`` (a new run folder when not given)."""
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "roster")
    work_dir(spark)
    out = M.normalize_roster(t.signups, t.states).checkpoint(eager=True)
    out.select("state_id", F.col("state").alias("name"), F.col("state_code").alias("code")).distinct().write.parquet(
        f"{folder}/states"
    )
    out.select("district_id", "state_id", F.col("district_name").alias("name")).distinct().write.parquet(
        f"{folder}/districts"
    )
    out.select("farmer_id", "username", "full_name").write.parquet(f"{folder}/farmers")
    out.select("farm_id", "farmer_id", "district_id", "postal_code").write.parquet(f"{folder}/farms")
    return out.select("seq", "farmer_id", "farm_id", "state_id", "state_code", "district_id", "district_name")


def load_surveys(
    spark: SparkSession,
    location: str,
    source: tuple[int, str] = DEFAULT_SURVEY_SOURCE,
    target_period: tuple[int, str] = DEFAULT_SURVEY_TARGET,
    target: str | None = None,
) -> DataFrame:
    """Survey rows to add for one year and season, appended with new ids to
    ``target`` (a new run folder when not given). Surveys already stored there
    count as present, so a second run into the same folder adds nothing."""
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "surveys")
    added_before = read_if_exists(spark, folder)
    stored = t.district_surveys
    if added_before is not None:
        stored = stored.unionByName(added_before, allowMissingColumns=True)
    values = M.survey_values(t.district_surveys, *source)
    work_dir(spark)
    rows = M.load_surveys(t.districts, t.states, stored, values, *target_period).checkpoint(eager=True)
    with_ids = M.consecutive_ids(rows, ["district_id"], "id", M.max_id(stored, "id"))
    with_ids.write.mode("append").parquet(folder)
    return rows


def check_constraints(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Farm rows checked against the stored table's rules; valid and rejected
    rows are written to separate folders (``valid=true`` and ``valid=false``)
    under ``target`` (a new run folder when not given) and read back."""
    folder = output_folder(spark, target, "farm-checks")
    Q.check_farm_constraints(Inputs(spark, location).farms).write.partitionBy("valid").parquet(folder)
    return spark.read.parquet(folder).select("farm_id", F.col("valid").cast("boolean"), "failed")


def find_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Key values occurring more than once."""
    t = Inputs(spark, location)
    return Q.find_duplicates({n: getattr(t, n) for n in ("states", "districts", "farmers", "farms", "soil_tests", "crops", "fertilizer_recommendations")})


def find_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Foreign-key violations."""
    t = Inputs(spark, location)
    return Q.find_orphans({n: getattr(t, n) for n in ("states", "districts", "farmers", "farms", "soil_tests", "crops", "fertilizer_recommendations")})


def farmer_activity(spark: SparkSession, location: str) -> DataFrame:
    """Monthly logins, profile changes and password changes per farmer."""
    t = Inputs(spark, location)
    return M.farmer_activity(t.farmers, t.farmer_updates)


def assign_signup_districts(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The district that each sign-up's state and postal code point to.

    The sign-ups with their district are written to ``<target>/assigned``, ready to register, and
    those without one to ``<target>/unassigned`` (a new run folder when not given).
    """
    t = Inputs(spark, location)
    folder = output_folder(spark, target, "signup-districts")
    work_dir(spark)
    found = likely_districts(t.signups, t.farms, t.districts, t.states).checkpoint()
    counts = ["supporting_farms", "area_farms"]
    found.where("district_id is not null").drop(*counts).write.parquet(f"{folder}/assigned")
    found.where("district_id is null").drop("district_id", *counts).write.parquet(f"{folder}/unassigned")
    return found.select("seq", "district_id", *counts)
