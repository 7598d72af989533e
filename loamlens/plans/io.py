"""Jobs that read, load, export or curate stored tables."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loamlens.functions import advisory_status
from loamlens.operators.loading import LOAD_ORDER, load_store
from loamlens.operators.regional import district_rollup
from loamlens.operators.store import TestStore
from loamlens.plans._inputs import Inputs, output_folder
from loamlens.session import fresh_dir
from loamlens.sources import catalog
from loamlens.sources.records import export_csv, export_json
from loamlens.sources.tables import read_tables, table_inventory

DEFAULT_EXPORT_AS_OF = _dt.datetime(2027, 1, 1)


def read_tables_job(spark: SparkSession, location: str) -> DataFrame:
    """Row and column counts of every operational table read with its declared schema."""
    return table_inventory(read_tables(spark, location))


def load_reference_tables(
    spark: SparkSession, location: str, target: str | None = None, mode: str = "if_empty"
) -> DataFrame:
    """Load the reference tables into ``target`` (a new run folder when not given)."""
    t = Inputs(spark, location)
    tables = {name: getattr(t, name) for name in catalog.REFERENCE_TABLES}
    return catalog.load_reference_tables(spark, tables, target or fresh_dir(spark, "reference"), mode)


def export_farmers_json(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Export the farmers as JSON documents and read them back:
    (farmer_id, document)."""
    path = target or fresh_dir(spark, "farmers-json")
    export_json(Inputs(spark, location).farmers, path)
    docs = spark.read.text(path)
    return docs.select(
        F.get_json_object("value", "$.farmer_id").cast("bigint").alias("farmer_id"), F.col("value").alias("document")
    )


def _mean_places(s: str, n: str, places: int) -> F.Column:
    """Exact mean of hundredths rounded half-up to ``places`` decimals (0 when empty)."""
    scale = 10 ** (2 - places)
    q = F.try_divide(F.col(s).cast("decimal(20,0)"), (F.nullif(F.col(n), F.lit(0)) * F.lit(scale)).cast("decimal(18,0)"))
    r = F.round(q, 0).cast("decimal(20,0)") / F.lit(10**places)
    return F.coalesce(r.cast(f"decimal(20,{places})"), F.lit(0).cast(f"decimal(20,{places})"))


def district_summary_csv_rows(states: DataFrame, districts: DataFrame, farms: DataFrame, valid: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The nine text columns of the downloadable district summary, in order."""
    r = district_rollup(districts, farms, valid).join(
        states.select("state_id", F.col("name").alias("state_name")), "state_id"
    )
    mean = {c: F.coalesce(F.col(c).cast("double") / (F.nullif(F.col("test_count"), F.lit(0)) * F.lit(100.0)), F.lit(0.0)) for c in ("n_sum", "p_sum", "k_sum")}
    out = r.select(
        "district_name",
        "state_name",
        "samples",
        F.when(mean["n_sum"] > 280, "Medium").otherwise("Low").alias("n_status"),
        advisory_status(mean["p_sum"], "phosphorus").alias("p_status"),
        advisory_status(mean["k_sum"], "potassium").alias("k_status"),
        _mean_places("ph_sum", "test_count", 1).cast("string").alias("ph"),
        _mean_places("oc_sum", "oc_count", 2).cast("string").alias("oc_pct"),
        F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss").alias("last_updated"),
    )
    return out.orderBy(F.col("samples").desc(), "district_name", "state_name").select(
        F.col("district_name").alias("District"),
        F.col("state_name").alias("State"),
        F.col("samples").cast("string").alias("Samples"),
        F.col("n_status").alias("N Status"),
        F.col("p_status").alias("P Status"),
        F.col("k_status").alias("K Status"),
        F.col("ph").alias("pH"),
        F.col("oc_pct").alias("OC%"),
        F.col("last_updated").alias("Last Updated"),
    )


# Header of the downloadable district summary.
CSV_HEADER = ("District", "State", "Samples", "N Status", "P Status", "K Status", "pH", "OC%", "Last Updated")


def export_district_summary_csv(
    spark: SparkSession, location: str, target: str | None = None, as_of: _dt.datetime = DEFAULT_EXPORT_AS_OF
) -> DataFrame:
    """Write the district summary as one CSV file and read it back as text rows
    numbered in file order."""
    t = Inputs(spark, location)
    path = target or fresh_dir(spark, "district-summary-csv")
    export_csv(district_summary_csv_rows(t.states, t.districts, t.farms, t.valid_tests, as_of), path)
    text = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(CSV_HEADER))])
    back = spark.read.schema(text).option("header", "true").option("escape", '"').csv(path)
    # One file read in order: ids grow with the position in the file.
    back = back.withColumn("_order", F.monotonically_increasing_id())
    back = back.withColumn("position", F.row_number().over(Window.orderBy("_order")).cast("int"))
    names = ["district", "state", "samples", "n_status", "p_status", "k_status", "ph", "oc_pct", "last_updated"]
    return back.select("position", *[F.coalesce(F.col(f"c{i}"), F.lit("")).alias(n) for i, n in enumerate(names)])


def ingest_soil_tests(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load all raw soil tests into a curated store (a new run folder when no
    ``target``) and return the curated tests. Each run adds what has arrived since."""
    t = Inputs(spark, location)
    store = TestStore(spark, target or fresh_dir(spark, "soil-store"))
    store.apply(t.soil_tests, t.farms, batch_id=f"load-{uuid.uuid4().hex}")
    return store.curated()


def load_operational_store(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load the raw extracts into operational tables under ``target`` (a new run folder when not
    given) and report every row that their constraints refuse."""
    t = Inputs(spark, location)
    return load_store({name: getattr(t, name) for name in LOAD_ORDER}, output_folder(spark, target, "operational-store"))
