"""The curated soil-test store.

Every batch of raw tests is reduced to its newest version per test, judged by the
rules, and added as a folder of its own; nothing that is stored is ever rewritten, so a
stop at any step loses nothing and tests that a batch does not mention stay as they are.
Readers see the newest version of each test over all batches. A store of one batch, such
as a full load, needs no comparison; ``compact`` makes one from any store.

Applied batches are logged. A batch that stopped before its log entry is written again
into its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.operators.curation import failed_rules, latest_versions
from loamlens.schemas import SOIL_TESTS

TEST_COLUMNS = [f.name for f in SOIL_TESTS.fields]


def fixed_buckets(spark: SparkSession, path: str, wanted: int | None = None) -> int:
    """The bucket count recorded at ``path``; on first use, ``wanted`` or the
    session's shuffle partitions, recorded there so later runs keep it."""
    try:
        return int(spark.read.parquet(path).first()["buckets"])
    except Exception as err:  # nothing recorded yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    n = int(wanted or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.createDataFrame([(n,)], "buckets int").write.mode("overwrite").parquet(path)
    return n


class TestStore:
    """Curated soil tests stored under ``root`` (a folder on shared storage)."""

    __test__ = False  # not a test case, whatever its name

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_path = f"{self.root}/tests"
        self.log = BatchLog(spark, f"{self.root}/applied_batches")

    def stored(self) -> DataFrame:
        """The newest version of every stored test, with the rules it fails."""
        batches = self.log.ids()
        if not batches:
            return self.spark.createDataFrame([], SOIL_TESTS).withColumn("failed", F.array().cast("array<string>"))
        rows = self.spark.read.parquet(*[f"{self.table_path}/{b}" for b in batches])
        return rows if len(batches) == 1 else latest_versions(rows)

    def curated(self) -> DataFrame:
        """Accepted tests: the newest version of each test, passing every rule."""
        return self.stored().where(F.size("failed") == 0).select(*TEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rejected tests with the names of their failed rules."""
        return self.stored().where(F.size("failed") > 0).select(*TEST_COLUMNS, "failed")

    def apply(self, batch: DataFrame, farms: DataFrame | None, batch_id: str) -> bool:
        """Add raw test rows to the store. Returns False when ``batch_id`` was
        already applied. ``farms`` adds the unknown-farm rule; None checks
        readings only."""
        if self.log.has(batch_id):
            return False
        judged = failed_rules(latest_versions(batch.select(*TEST_COLUMNS)), farms)
        judged.write.mode("overwrite").parquet(f"{self.table_path}/{batch_id}")
        self.log.add(batch_id)
        return True

    def compact(self, root: str) -> TestStore:
        """A new store under ``root`` with the same tests in one batch."""
        other = TestStore(self.spark, root)
        self.stored().write.mode("overwrite").parquet(f"{other.table_path}/compacted")
        other.log.add("compacted")
        return other


class BatchLog:
    """Ids of the batches a step has completed, kept as a small Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _read(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except Exception as err:  # no batch logged yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def ids(self) -> list[str]:
        """All logged batch ids."""
        log = self._read()
        return [] if log is None else sorted({r["batch_id"] for r in log.collect()})

    def has(self, batch_id: str) -> bool:
        return batch_id in self.ids()

    def add(self, batch_id: str, seq: int = 0) -> None:
        self.spark.createDataFrame([(batch_id, int(seq))], "batch_id string, seq bigint").write.mode("append").parquet(
            self.path
        )

    def last(self) -> str | None:
        """The batch id logged with the highest seq, or None."""
        log = self._read()
        if log is None:
            return None
        row = log.orderBy(F.col("seq").desc(), F.col("batch_id").desc()).select("batch_id").first()
        return None if row is None else row[0]
