"""Loading raw extracts into the operational tables, with the reason of every refusal.

Tables load parents first. A row is judged by the rules of its table, then by its references
to rows that were loaded, then by its unique keys. Each table is written once, split by
outcome, and its children look up what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlens.operators.curation import latest_versions
from loamlens.operators.quality import FOREIGN_KEYS, UNIQUE_KEYS, check_constraints
from loamlens.session import work_dir

LOAD_ORDER = ("states", "districts", "crops", "farmers", "farms", "soil_tests", "fertilizer_recommendations")
LOADED = "loaded"


def later_repeats(rows: DataFrame, key: str, unique: list[tuple[str, ...]]) -> DataFrame:
    """The values of ``key`` (column ``_repeat``) that are refused when rows enter a table in
    the order of ``key`` and a row may not repeat a unique key of one that entered before.

    Only rows that share a key value are looked at. In every round the first row of all its
    groups enters and refuses the others of these groups; a refused row holds no keys, so with
    several unique keys the rest needs further rounds. Keys with a NULL never repeat.
    """
    work_dir(rows.sparkSession)
    claims = []
    for number, columns in enumerate(unique):
        value = F.array(*[F.col(c).cast("string") for c in columns])
        given = rows.dropna(subset=list(columns))
        claims.append(given.select(F.col(key).alias("_repeat"), F.lit(number).alias("rule"), value.alias("value")))
    every = claims[0]
    for more in claims[1:]:
        every = every.union(more)
    shared = every.groupBy("rule", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    left = every.join(shared, ["rule", "value"]).checkpoint()
    refused = left.select("_repeat").limit(0)
    while not left.isEmpty():
        first = left.groupBy("rule", "value").agg(F.min("_repeat").alias("first"))
        enters = left.join(first, ["rule", "value"]).groupBy("_repeat").agg(F.min(F.col("_repeat") == F.col("first")).alias("enters"))
        entered = left.join(enters.where("enters").select("_repeat"), "_repeat", "left_semi").checkpoint()
        beaten = left.join(entered.select("rule", "value"), ["rule", "value"], "left_semi").select("_repeat")
        beaten = beaten.join(entered, "_repeat", "left_anti").distinct().checkpoint()
        refused = refused.union(beaten)
        left = left.join(entered, "_repeat", "left_anti").join(beaten, "_repeat", "left_anti").checkpoint()
    return refused


def _judged(rows: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``outcome``: loaded, or invalid, orphan or duplicate, whichever applies first."""
    key, columns = rows.columns[0], rows.columns
    rows = check_constraints(rows, table).drop("failed")
    known = F.lit(True)
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            parents = loaded[parent].select(F.col(parent_key).alias(f"_{column}")).distinct()
            rows = rows.join(parents, F.col(column) == F.col(f"_{column}"), "left")
            known = known & F.col(f"_{column}").isNotNull()
    outcome = F.when(~F.col("valid"), "invalid").when(~known, "orphan")
    rows = rows.select(*columns, outcome.alias("outcome"))
    unique = [of for name, _, of in UNIQUE_KEYS if name == table and of != (key,)]
    if unique:
        repeats = later_repeats(rows.where("outcome is null"), key, unique)
        rows = rows.join(repeats, F.col(key) == F.col("_repeat"), "left")
        outcome = F.coalesce("outcome", F.when(F.col("_repeat").isNotNull(), "duplicate"))
        rows = rows.select(*columns, outcome.alias("outcome"))
    return rows.fillna(LOADED, ["outcome"])


def load_store(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the rows that each table's constraints admit, and return the others.

    ``<folder>/<table>/outcome=loaded`` is the loaded table; refused rows lie beside it, by
    reason. The first column of a table is its key and must be unique, except that only the
    newest version of a soil test counts. Returns table_name, key_id and reason.
    """
    loaded, refused = {}, []
    for name in LOAD_ORDER:
        rows = latest_versions(tables[name]) if name == "soil_tests" else tables[name]
        rows = _judged(rows, name, loaded)
        rows.write.partitionBy("outcome").parquet(f"{folder}/{name}")
        written = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")
        loaded[name] = written.where(F.col("outcome") == LOADED).drop("outcome")
        others = written.where(F.col("outcome") != LOADED)
        refused.append(others.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("key_id"), F.col("outcome").alias("reason")))
    report = refused[0]
    for more in refused[1:]:
        report = report.union(more)
    return report
