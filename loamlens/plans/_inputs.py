"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamlens.operators.curation import valid_tests
from loamlens.sources.tables import read_table


class Inputs:
    """Lazily read tables of one store, each scanned with its declared schema.

    ``valid_tests`` deduplicates and validates the raw soil tests. Setting
    ``curated`` (for example ``TestStore(...).curated()`` of a store built
    without a farm check) makes it read those curated tests instead, so
    repeated jobs skip the per-job deduplication.
    """

    def __init__(self, spark: SparkSession, location: str, curated: DataFrame | None = None):
        self.spark = spark
        self.location = location
        self.curated = curated
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    @property
    def valid_tests(self) -> DataFrame:
        """The newest version of each soil test, kept when its readings are valid."""
        if self.curated is not None:
            return self.curated
        return valid_tests(self.soil_tests)


def output_folder(spark: SparkSession, target: str | None, name: str) -> str:
    """``target``, or a new run folder under the shared work folder."""
    from loamlens.session import fresh_dir

    return target.rstrip("/") if target else fresh_dir(spark, name)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:  # a missing or empty folder surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
