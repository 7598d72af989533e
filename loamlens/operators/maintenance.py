"""Set-based table maintenance: inserts, id assignment, registrations,
account updates with their audit rows, cascading deletes and roster loads.

Each operator returns new frames; writing them is the caller's step. Nothing
depends on arrival order except through an explicit order column.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlens import params
from loamlens.functions import is_digits, is_null_or_blank
from loamlens.session import work_dir


def consecutive_ids(
    df: DataFrame, order: list[str], id_col: str, start: Column | int = 0, partitions: int | None = None
) -> DataFrame:
    """Add ``id_col`` = start + 1-based rank of the row by ``order`` (a total order).

    No single-partition window: rows are range-partitioned and sorted by
    ``order``, each partition counts its rows, a running sum over those few
    counts gives every partition its offset, and a row's id is its partition's
    offset plus its position inside the partition. The ids depend only on the
    rank, so a retry or a different partitioning gives the same ids. The
    partitioned rows are checkpointed once, so both steps read the same rows.
    ``start`` is a number or a scalar Column (such as ``max_id``).
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    # Counts and ids must see the same partitions: materialize once in the
    # shared checkpoint folder (range boundaries are sampled per evaluation).
    work_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    first = start.cast("bigint") if isinstance(start, Column) else F.lit(int(start)).cast("bigint")
    offsets = offsets.withColumn("_start", first)
    # One row per partition of this job: a proven bound for the broadcast.
    out = ranged.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    out = out.withColumn(id_col, (F.col("_start") + F.col("_before") + within + F.lit(1)).cast("bigint"))
    return out.drop("_mid", "_pid", "_before", "_start")


def max_id(table: DataFrame, column: str) -> Column:
    """The table's largest id, 0 when empty, as a scalar subquery Column."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def assign_ids(batch: DataFrame, target: DataFrame, id_col: str, order: str) -> DataFrame:
    """Give every batch row ``new_id`` = max(target id) + its rank by ``order``."""
    return consecutive_ids(batch, [order], "new_id", max_id(target, id_col))


def insert_missing(target: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Batch rows to add under insert-if-absent: the key is NULL (never a
    conflict), or it matches no target row and no earlier batch row."""
    nulls = batch.where(F.col(key).isNull())
    keyed = batch.where(F.col(key).isNotNull())
    new = keyed.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    first = new.groupBy(key).agg(F.min(order).alias(order))
    return nulls.unionByName(new.join(first, [key, order], "left_semi"))


def signup_failures(batch: DataFrame) -> Column:
    """Names of the failing sign-up fields, alphabetical: full_name, phone,
    postal_code, username."""
    u = F.col("username")
    return F.array_compact(
        F.array(
            F.when(is_null_or_blank("full_name"), F.lit("full_name")),
            F.when(F.col("phone").isNotNull() & ~is_digits("phone", 10), F.lit("phone")),
            F.when(F.col("postal_code").isNull() | ~is_digits("postal_code", 6), F.lit("postal_code")),
            F.when(is_null_or_blank("username") | ~F.char_length(u).between(3, 50), F.lit("username")),
        )
    )


# Message of each failing sign-up field.
SIGNUP_MESSAGES = {
    "full_name": "Full name is required",
    "phone": "Give a phone number of 10 digits",
    "postal_code": "Give a postal code of 6 digits",
    "username": "Username must be 3 to 50 characters",
}


def validate_signups(batch: DataFrame) -> DataFrame:
    """Add ``failed`` (field names), ``valid`` and ``errors`` (field to message)."""
    msgs = F.create_map(*[x for k, v in SIGNUP_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    out = batch.withColumn("failed", signup_failures(batch))
    return out.withColumns(
        {
            "valid": F.size("failed") == 0,
            "errors": F.map_from_arrays(F.col("failed"), F.transform("failed", lambda f: msgs[f])),
        }
    )


def register_farmers(
    batch: DataFrame, farmers: DataFrame, farms: DataFrame, districts: DataFrame, as_of: _dt.datetime | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide a batch of sign-ups in seq order and build the new rows.

    Status: INVALID (field checks), DUPLICATE (username taken by a farmer or an
    earlier SUCCESS row), ERROR (unknown district or name over 150 characters)
    or SUCCESS. The first passing row of a username succeeds; later rows of
    that username are duplicates, earlier failing rows errors. Returns
    (statuses, new farmers, new farms); ids continue after the current maxima.
    """
    v = validate_signups(batch)
    known_district = districts.select("district_id").distinct().withColumn("_dk", F.lit(True))
    v = v.join(known_district, "district_id", "left")
    passes = F.col("_dk").isNotNull() & (F.char_length("full_name") <= 150)
    v = v.withColumn("_passes", F.col("valid") & passes)
    taken = farmers.select("username").where(F.col("username").isNotNull()).distinct().withColumn("_taken", F.lit(True))
    v = v.join(taken, "username", "left")
    first_ok = (
        v.where(F.col("valid") & F.col("_taken").isNull() & F.col("_passes"))
        .groupBy("username")
        .agg(F.min("seq").alias("_first_ok"))
    )
    v = v.join(first_ok, "username", "left")
    status = (
        F.when(~F.col("valid"), "INVALID")
        .when(F.col("_taken").isNotNull(), "DUPLICATE")
        .when(F.col("_first_ok").isNotNull() & (F.col("seq") > F.col("_first_ok")), "DUPLICATE")
        .when(F.col("_passes"), "SUCCESS")
        .otherwise("ERROR")
    )
    v = v.withColumn("status", status)
    ok = v.where(F.col("status") == "SUCCESS")
    ok = consecutive_ids(ok, ["seq"], "_rank")
    ok = ok.withColumns(
        {
            "farmer_id": max_id(farmers, "farmer_id") + F.col("_rank"),
            "farm_id": max_id(farms, "farm_id") + F.col("_rank"),
        }
    )
    ids = ok.select("seq", "farmer_id", "farm_id")
    statuses = v.select("seq", "status").join(ids, "seq", "left")
    ts = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.lit(None).cast("timestamp_ntz")
    new_farmers = ok.select(
        "farmer_id", "username", "full_name", "phone", ts.alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_login"), F.lit(True).alias("is_active"),
    )
    new_farms = ok.select(
        "farm_id", "farmer_id", "district_id", "postal_code", F.lit(params.DEFAULT_AREA_HECTARES).cast("decimal(10,2)").alias("area_hectares")
    )
    return statuses.select("seq", "status", "farmer_id", "farm_id"), new_farmers, new_farms


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Updates with retried copies (same update_id) counted once."""
    return updates.dropDuplicates(["update_id"])


def apply_updates(
    target: DataFrame, changes: DataFrame, key: str, order: list[str], columns: dict[str, str]
) -> DataFrame:
    """Keyed column updates. Per key, the change with the highest ``order``
    wins; each target column in ``columns`` (target column -> change column)
    takes that change's value when it is not NULL. Keys absent from the target
    change nothing. Aggregated per key with partial aggregation, so a key with
    very many changes is reduced on the map side."""
    newest = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c).alias(t) for t, c in columns.items()]), F.struct(*order)).alias("_new")
    )
    out = target.join(newest, key, "left")
    return out.select(
        *[
            F.coalesce(F.col(f"_new.{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
            for c in target.columns
        ]
    )


def apply_farmer_updates(farmers: DataFrame, updates: DataFrame) -> DataFrame:
    """The farmer table after all updates: newest login time; full name and
    phone from the newest profile update (ties to the higher update_id) where
    that value is not NULL. Unknown farmers are ignored; order of arrival does
    not matter."""
    u = distinct_updates(updates)
    logins = u.where(F.col("kind") == "login").withColumn("last_login", F.col("updated_at"))
    out = apply_updates(farmers, logins, "farmer_id", ["updated_at", "update_id"], {"last_login": "last_login"})
    profiles = u.where(F.col("kind") == "profile")
    return apply_updates(
        out, profiles, "farmer_id", ["updated_at", "update_id"], {"full_name": "full_name", "phone": "phone"}
    )


def audit_farmer_updates(farmers: DataFrame, updates: DataFrame) -> DataFrame:
    """One audit row per distinct update of a known farmer, whether or not it
    changes a value. Updates never change the username, so the stored username
    is the one before the update."""
    u = distinct_updates(updates).select("update_id", "farmer_id", "updated_at")
    out = u.join(farmers.select("farmer_id", "username"), "farmer_id")
    details = F.concat(
        F.lit("Farmer updated: "), F.col("username"), F.lit(" (ID: "), F.col("farmer_id").cast("string"), F.lit(")")
    )
    return out.select(
        "update_id",
        F.lit("farmers").alias("table_name"),
        F.lit("UPDATE").alias("action"),
        details.alias("details"),
        F.lit("system").alias("changed_by"),
        F.col("updated_at").alias("changed_on"),
    )


def cascade_delete(
    farmers: DataFrame, farms: DataFrame, tests: DataFrame, recommendations: DataFrame
) -> dict[str, DataFrame]:
    """Keys removed when inactive farmers are deleted, following the cascading
    foreign keys farmer -> farm -> test -> recommendation."""
    gone_farmers = farmers.where(F.col("is_active") == F.lit(False)).select("farmer_id").distinct()
    gone_farms = farms.join(gone_farmers, "farmer_id", "left_semi").select("farm_id").distinct()
    gone_tests = tests.join(gone_farms, "farm_id", "left_semi").select("test_id").distinct()
    gone_recs = recommendations.join(gone_tests, "test_id", "left_semi").select("rec_id").distinct()
    return {"farmers": gone_farmers, "farms": gone_farms, "soil_tests": gone_tests, "fertilizer_recommendations": gone_recs}


def delete_regions_and_crops(
    tables: dict[str, DataFrame], state_ids: Sequence[int], district_ids: Sequence[int], crop_ids: Sequence[int]
) -> DataFrame:
    """What deleting the listed states, districts and crops removes, and what blocks it.

    ``tables`` holds states, districts, farms, district_surveys, crops and
    fertilizer_recommendations. A district with farms is blocked; so is a state with
    such a district, and then it takes none of its districts along. Surveys go with
    their district and recommendations with their crop. NULL, unknown and repeated keys
    have no effect. Returns table_name, key_id and outcome (deleted or blocked).
    """

    def listed(table: str, key: str, ids: Sequence[int]) -> DataFrame:
        chosen = tables[table].sparkSession.createDataFrame([(i,) for i in {*ids} - {None}], f"{key} bigint")
        return tables[table].join(chosen, key, "left_semi").select(key).distinct()

    def outcome(table: str, rows: DataFrame, key: str, what: Column) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("key_id"), what.alias("outcome"))

    farmed = tables["farms"].select("district_id").distinct().withColumn("farmed", F.lit(True))
    districts = tables["districts"].select("district_id", "state_id").join(farmed, "district_id", "left")
    per_state = districts.groupBy("state_id").agg(F.max("farmed").alias("farmed"))
    states = listed("states", "state_id", state_ids).join(per_state, "state_id", "left")
    judged = F.when(F.col("farmed"), "blocked").otherwise("deleted")

    taken = districts.join(states.where("farmed is null"), "state_id", "left_semi")
    alone = districts.join(listed("districts", "district_id", district_ids), "district_id", "left_semi")
    regions = taken.unionByName(alone).select("district_id", "farmed").distinct()
    surveys = tables["district_surveys"].join(regions.where("farmed is null"), "district_id", "left_semi")
    crops = listed("crops", "crop_id", crop_ids)
    advice = tables["fertilizer_recommendations"].join(crops, "crop_id", "left_semi")
    gone = F.lit("deleted")
    return (
        outcome("states", states, "state_id", judged)
        .unionByName(outcome("districts", regions, "district_id", judged))
        .unionByName(outcome("district_surveys", surveys, "id", gone))
        .unionByName(outcome("crops", crops, "crop_id", gone))
        .unionByName(outcome("fertilizer_recommendations", advice, "rec_id", gone))
    )


def deleted_keys(removed: dict[str, DataFrame]) -> DataFrame:
    """(table_name, deleted_id) rows of a cascade."""
    parts = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("deleted_id")) for name, df in removed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_roster(roster: DataFrame, states: DataFrame) -> DataFrame:
    """Split a flat roster into state, district, farmer and farm ids.

    Rows with a NULL state or postal code are skipped. farmer_id and farm_id are
    the row's position by seq; state ids follow code-point order of the names;
    district ``<state> District <first 3 postal digits>`` ids follow first
    appearance. An unlisted state's code is its first two letters upper-cased.
    """
    r = roster.where(F.col("state").isNotNull() & F.col("postal_code").isNotNull()).select(
        "seq", "username", "full_name", "state", "postal_code"
    )
    r = r.withColumn("district_name", F.concat(F.col("state"), F.lit(" District "), F.substring("postal_code", 1, 3)))
    r = consecutive_ids(r, ["seq"], "farmer_id")
    state_ids = consecutive_ids(r.select("state").distinct(), ["state"], "state_id")
    codes = states.groupBy("name").agg(F.min_by("code", "state_id").alias("_code"))
    state_ids = state_ids.join(codes, state_ids["state"] == codes["name"], "left").select(
        "state", "state_id", F.coalesce(F.col("_code"), F.upper(F.substring("state", 1, 2))).alias("state_code")
    )
    first_seen = r.groupBy("state", "district_name").agg(F.min("seq").alias("_first"))
    district_ids = consecutive_ids(first_seen, ["_first"], "district_id").drop("_first")
    out = r.join(state_ids, "state").join(district_ids, ["state", "district_name"])
    return out.select(
        "seq",
        "farmer_id",
        F.col("farmer_id").alias("farm_id"),
        "state_id",
        "state_code",
        "district_id",
        "district_name",
        "username",
        "full_name",
        "state",
        "postal_code",
    )


def survey_values(surveys: DataFrame, source_year: int, source_season: str) -> DataFrame:
    """Values listed per district name by one year and season of surveys (the
    lowest id where a name repeats)."""
    src = surveys.where((F.col("measurement_year") == source_year) & (F.col("season") == source_season))
    best = src.groupBy("district_name").agg(
        F.min_by(
            F.struct("nitrogen_avg", "phosphorus_avg", "potassium_avg", "ph_avg", "organic_carbon"), F.col("id")
        ).alias("_v")
    )
    return best.select("district_name", "_v.*")


def load_surveys(
    districts: DataFrame, states: DataFrame, surveys: DataFrame, values: DataFrame, year: int, season: str
) -> DataFrame:
    """One new survey row per district with a state that has no survey for
    (year, season); values by exact district name, NULL when unlisted."""
    from loamlens.operators.regional import state_geography

    done = surveys.where((F.col("measurement_year") == year) & (F.col("season") == season)).select("district_id")
    todo = state_geography(states, districts).join(done, "district_id", "left_anti")
    out = todo.join(values, "district_name", "left")
    return out.select(
        "district_id",
        "district_name",
        "state_name",
        "nitrogen_avg",
        "phosphorus_avg",
        "potassium_avg",
        "ph_avg",
        "organic_carbon",
        F.lit(year).cast("int").alias("measurement_year"),
        F.lit(season).alias("season"),
    )


def farmer_activity(farmers: DataFrame, updates: DataFrame) -> DataFrame:
    """Per known farmer and calendar month of updated_at: the number of logins,
    profile changes and password changes, retried copies counted once. One
    aggregation with partial sums, so a farmer with very many logins is
    reduced on the map side."""
    u = distinct_updates(updates).join(farmers.select("farmer_id"), "farmer_id", "left_semi")
    month = F.date_trunc("month", F.col("updated_at")).cast("date")
    return u.groupBy("farmer_id", month.alias("month")).agg(
        F.count_if(F.col("kind") == "login").alias("logins"),
        F.count_if(F.col("kind") == "profile").alias("profile_changes"),
        F.count_if(F.col("kind") == "password").alias("password_changes"),
    )
