"""Data-quality checks of the stored tables: row rules, key uniqueness and
foreign keys. Each check is one aggregation or anti join per rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlens import params
from loamlens.functions import is_digits


def _not_null(c: str) -> tuple[str, Column]:
    return (f"{c}_null", F.col(c).isNull())


def _max_len(c: str, n: int) -> tuple[str, Column]:
    return (f"{c}_length", F.char_length(c) > n)


def _range(c: str, lo: float | None = None, hi: float | None = None) -> tuple[str, Column]:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (F.col(c) < F.lit(lo))
    if hi is not None:
        cond = cond | (F.col(c) > F.lit(hi))
    return (f"{c}_range", cond)


# Row rules of the stored tables, in the order they are reported. Each rule is
# (name, Column true when the row breaks it). A rule on a NULL value evaluates
# to NULL and does not fail; only the _null rules catch NULLs.
TABLE_RULES = {
    "states": lambda: [_not_null("name"), _not_null("code"), _max_len("name", 100), _max_len("code", 2)],
    "districts": lambda: [_not_null("state_id"), _not_null("name"), _max_len("name", 100)],
    "farmers": lambda: [
        _not_null("username"),
        _not_null("full_name"),
        _max_len("username", 100),
        _max_len("full_name", 150),
        _max_len("phone", 15),
    ],
    "farms": lambda: [
        _not_null("farmer_id"),
        _not_null("district_id"),
        _not_null("postal_code"),
        ("postal_code_pattern", F.col("postal_code").isNotNull() & ~is_digits("postal_code", 6)),
    ],
    "soil_tests": lambda: [
        _not_null("farm_id"),
        _not_null("test_date"),
        _not_null("nitrogen_val"),
        _not_null("phosphorus_val"),
        _not_null("potassium_val"),
        _not_null("ph_val"),
        _range("nitrogen_val", lo=0),
        _range("phosphorus_val", lo=0),
        _range("potassium_val", lo=0),
        _range("ph_val", lo=0, hi=14),
    ],
    "crops": lambda: [
        _not_null("crop_name"),
        _max_len("crop_name", 100),
        ("season_value", ~F.col("season").isin(*params.CROP_SEASONS)),
    ],
    "fertilizer_recommendations": lambda: [
        _not_null("test_id"),
        _not_null("crop_id"),
        _not_null("urea_dose"),
        _not_null("dap_dose"),
        _not_null("mop_dose"),
    ],
}


def check_constraints(df: DataFrame, table: str) -> DataFrame:
    """Add ``failed`` (names of the broken row rules of ``table``, in order) and
    ``valid`` to every row."""
    rules = TABLE_RULES[table]()
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)


def check_farm_constraints(farms: DataFrame) -> DataFrame:
    """Farm rows checked against the stored farm rules."""
    return check_constraints(farms, "farms")


# Unique keys checked by find_duplicates: (table, key name, columns).
UNIQUE_KEYS = (
    ("states", "states.state_id", ("state_id",)),
    ("states", "states.name", ("name",)),
    ("states", "states.code", ("code",)),
    ("districts", "districts.district_id", ("district_id",)),
    ("districts", "districts.name_state_id", ("name", "state_id")),
    ("farmers", "farmers.farmer_id", ("farmer_id",)),
    ("farmers", "farmers.username", ("username",)),
    ("farms", "farms.farm_id", ("farm_id",)),
    ("soil_tests", "soil_tests.test_id", ("test_id",)),
    ("crops", "crops.crop_id", ("crop_id",)),
    ("crops", "crops.crop_name", ("crop_name",)),
    ("fertilizer_recommendations", "fertilizer_recommendations.rec_id", ("rec_id",)),
)


def find_duplicates(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """(key_name, key_value, occurrences) for every key value in two or more
    rows. Keys containing NULL never count; pairs are written ``a|b``."""
    parts = []
    for table, key_name, cols in keys:
        df = tables[table]
        nonnull = df.where(F.lit(True) if not cols else F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
        value = F.col(cols[0]).cast("string") if len(cols) == 1 else F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        counted = nonnull.groupBy(value.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(counted.where(F.col("occurrences") > 1).select(F.lit(key_name).alias("key_name"), "key_value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Foreign keys checked by find_orphans: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("districts", "state_id", "states", "state_id"),
    ("farms", "farmer_id", "farmers", "farmer_id"),
    ("farms", "district_id", "districts", "district_id"),
    ("soil_tests", "farm_id", "farms", "farm_id"),
    ("fertilizer_recommendations", "test_id", "soil_tests", "test_id"),
    ("fertilizer_recommendations", "crop_id", "crops", "crop_id"),
)


def find_orphans(tables: dict[str, DataFrame], relations=FOREIGN_KEYS) -> DataFrame:
    """(relation, child_id, missing_id) for every distinct child row whose non-NULL
    reference has no parent."""
    parts = []
    for child, col, parent, pkey in relations:
        c = tables[child]
        refs = c.select(F.col(c.columns[0]).alias("child_id"), F.col(col).alias("missing_id")).where(
            F.col("missing_id").isNotNull()
        )
        keys = tables[parent].select(F.col(pkey).alias("missing_id"))
        orphans = refs.join(keys, "missing_id", "left_anti").distinct()
        parts.append(orphans.select(F.lit(f"{child}.{col}").alias("relation"), "child_id", "missing_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
