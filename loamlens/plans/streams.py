"""Streaming jobs run to completion over the stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.operators import planning as PL
from loamlens.operators.versions import VersionedTable
from loamlens.plans._inputs import Inputs
from loamlens.session import fresh_dir
from loamlens.streaming import jobs as S


def _table_files(location: str, name: str) -> str:
    """Path pattern of one stored table's files. A pattern (rather than a file)
    lets the file stream source list it like a folder of arriving files."""
    return f"{location.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def stream_district_stats(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """District-name statistics after the whole test file has streamed in."""
    t = Inputs(spark, location)
    root = root or fresh_dir(spark, "stream-district-stats")
    S.stream_district_stats(spark, S.test_stream(spark, _table_files(location, "soil_tests")), t.farms, t.districts, root)
    return spark.read.parquet(f"{root}/stats")


def stream_latest_tests(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Latest valid test per farm after the whole test file has streamed in."""
    root = root or fresh_dir(spark, "stream-latest-tests")
    S.stream_latest_tests(spark, S.test_stream(spark, _table_files(location, "soil_tests")), root)
    return spark.read.parquet(f"{root}/latest").where(F.col("farm_id").isNotNull()).drop("farm_bucket")


def stream_recommendations(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Plans of all requests after the whole request file has streamed in.

    The district and state means are computed and stored once, so no micro-batch reads tests.
    """
    t = Inputs(spark, location)
    root = root or fresh_dir(spark, "stream-recommendations")
    means = PL.regional_means(t.states, t.districts, t.farms, t.valid_tests)
    names, per_state = [VersionedTable(spark, f"{root}/{kind}-means").replace(rows) for kind, rows in zip(("name", "state"), means)]
    requests = S.request_stream(spark, _table_files(location, "plan_requests"))
    S.stream_recommendations(spark, requests, names, per_state, root)
    return spark.read.parquet(f"{root}/plans").select(*[F.col(c) for c in PL.PLAN_COLUMNS])
