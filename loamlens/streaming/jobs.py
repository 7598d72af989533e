"""Streaming forms of the district statistics, latest tests and request plans.

Soil tests arrive as files. The newest version of a test wins, so late tests and
corrections are handled and arrival order does not matter. Each micro-batch looks up the
earlier versions of its own tests in pages of the stored ones and never reads the rest.
District statistics advance a per-farm sums snapshot by the batch's changes; latest tests
are refreshed for the farm buckets the batch touches. Progress lives in the stream
checkpoint and in logs of the finished steps, so a restart neither loses nor double-counts
a batch.

Plan requests need no state: each request is planned against static district
and state statistics and appended to a file sink, which commits every
micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loamlens import schemas
from loamlens.operators import planning as PL
from loamlens.operators.curation import failed_rules, latest_versions
from loamlens.operators.profiles import latest_tests
from loamlens.operators.regional import district_stats_from_sums, farm_test_sums
from loamlens.operators.store import TEST_COLUMNS, BatchLog, fixed_buckets
from loamlens.session import work_dir
from loamlens.streaming.pages import PagedTests


def test_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Raw soil-test rows arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.SOIL_TESTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer, available_now: bool):
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _signed_sums(tests: DataFrame, sign: int) -> DataFrame:
    sums = farm_test_sums(tests)
    return sums.select("farm_id", *[(F.col(c) * F.lit(sign)).alias(c) for c in sums.columns if c != "farm_id"])


def _versions(stored: PagedTests, batch: DataFrame) -> DataFrame:
    """The tests a batch mentions as stored before it (``_after`` false) and as they stand with
    it (true), each with the rules it fails."""
    new = failed_rules(latest_versions(batch.select(*TEST_COLUMNS)))
    old = stored.find(batch)
    if old is None:
        return new.withColumn("_after", F.lit(True))
    old = old.select(*new.columns)
    after = latest_versions(old.unionByName(new))
    return old.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))


ACCEPTED = "size(failed) = 0"


def stream_district_stats(
    spark: SparkSession,
    tests: DataFrame,
    farms: DataFrame,
    districts: DataFrame,
    root: str,
    available_now: bool = True,
):
    """Keep district-name statistics current under ``<root>/stats`` while tests
    arrive. Returns the streaming query.

    Per micro-batch: (1) the versions of every mentioned test before and after the
    batch are saved; (2) the new ones are added to the stored pages; (3) the
    per-farm sums snapshot is advanced by their difference; (4) statistics are
    rolled up from the per-farm sums. Each step logs the batch id, so a retry
    after a failure at any point applies every change exactly once, and a batch
    costs work in proportion to the batch and the farm table, not to all tests.
    """
    stored = PagedTests(spark, f"{root}/tests", "test_id")
    changes_log = BatchLog(spark, f"{root}/logs/changes")
    sums_log = BatchLog(spark, f"{root}/logs/sums")
    out = f"{root}/stats"

    def sums_path(batch_id: str) -> str:
        return f"{root}/farm_sums/{batch_id}"

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch_id = f"epoch-{epoch}"
        changes_path = f"{root}/changes/{batch_id}"
        if not changes_log.has(batch_id):
            _versions(stored, batch).write.mode("overwrite").parquet(changes_path)
            changes_log.add(batch_id, epoch)
        changes = spark.read.parquet(changes_path)
        stored.add(changes.where("_after").drop("_after"), epoch)
        if not sums_log.has(batch_id):
            accepted = changes.where(ACCEPTED)
            step = _signed_sums(accepted.where("_after"), 1).unionByName(_signed_sums(accepted.where("not _after"), -1))
            prev = sums_log.last()
            if prev is not None:
                step = spark.read.parquet(sums_path(prev)).unionByName(step)
            sums = step.groupBy("farm_id").agg(*[F.sum(c).alias(c) for c in step.columns if c != "farm_id"])
            sums.where(F.col("tests") != 0).write.mode("overwrite").parquet(sums_path(batch_id))
            sums_log.add(batch_id, epoch)
        current = sums_log.last()
        sums = spark.read.parquet(sums_path(current))
        district_stats_from_sums(districts, farms, sums).write.mode("overwrite").parquet(out)

    writer = tests.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/checkpoint")
    return _run(writer, available_now)


def stream_latest_tests(
    spark: SparkSession, tests: DataFrame, root: str, buckets: int | None = None, available_now: bool = True
):
    """Keep each farm's latest valid test current under ``<root>/latest``
    (partitioned by farm bucket; rows with a NULL farm_id are placeholders that
    keep emptied buckets replaceable). Returns the streaming query.

    Per micro-batch: (1) the versions before and after the batch of every
    mentioned test are saved; (2) the new ones are added to pages by test and to
    pages by farm; (3) for the farms those versions belong to, the newest of the
    current latest test and the new versions wins, except for farms whose
    current latest test was itself replaced, which are looked up again in the
    pages by farm. Only the touched farm buckets are rewritten. Each step logs the
    batch id, so a retry after a failure at any point gives the same table.
    """
    stored = PagedTests(spark, f"{root}/tests", "test_id")
    # A test that moves to another farm is also stored under the old one, as a sign that it left.
    by_farm = PagedTests(spark, f"{root}/farm_tests", "at_farm")
    farm_buckets = fixed_buckets(spark, f"{root}/latest_meta", buckets)
    changes_log = BatchLog(spark, f"{root}/logs/changes")
    latest_log = BatchLog(spark, f"{root}/logs/latest")
    out = f"{root}/latest"

    def farm_bucket() -> F.Column:
        return F.pmod(F.xxhash64("farm_id"), F.lit(farm_buckets)).cast("int")

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch_id = f"epoch-{epoch}"
        changes_path = f"{root}/changes/{batch_id}"
        if not changes_log.has(batch_id):
            _versions(stored, batch).write.mode("overwrite").parquet(changes_path)
            changes_log.add(batch_id, epoch)
        versions = spark.read.parquet(changes_path)
        current_versions = versions.where("_after").drop("_after")
        stored.add(current_versions, epoch)
        farms_of = versions.select("test_id", F.col("farm_id").alias("at_farm")).distinct()
        by_farm.add(current_versions.join(farms_of, "test_id"), epoch)
        if latest_log.has(batch_id):
            return
        ch = versions.where(ACCEPTED).drop("failed")
        farms_hit = ch.select("farm_id").distinct()
        touched = farms_hit.select(farm_bucket().alias("farm_bucket")).distinct()
        latest_schema = T.StructType(schemas.SOIL_TESTS.fields + [T.StructField("farm_bucket", T.IntegerType())])
        try:
            current = spark.read.schema(latest_schema).parquet(out)
        except Exception as err:  # first batch: no table yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
            current = spark.createDataFrame([], latest_schema)
        current = current.where(F.col("farm_id").isNotNull()).join(F.broadcast(touched), "farm_bucket", "left_semi")
        replaced = current.join(ch.where(~F.col("_after")).select("test_id"), "test_id", "left_semi").select("farm_id")
        keep = current.join(farms_hit, "farm_id", "left_anti")
        hit_current = current.join(farms_hit, "farm_id", "left_semi").join(replaced, "farm_id", "left_anti")
        candidates = hit_current.drop("farm_bucket").unionByName(
            ch.where(F.col("_after")).drop("_after").join(replaced, "farm_id", "left_anti")
        )
        looked_up = by_farm.find(replaced.select(F.col("farm_id").alias("at_farm")))
        looked_up = looked_up.where(ACCEPTED).where("farm_id = at_farm").select(*TEST_COLUMNS)
        fresh = latest_tests(candidates.unionByName(looked_up)).withColumn("farm_bucket", farm_bucket())
        # A touched bucket may end up with no farm; one placeholder row per touched
        # bucket (NULL farm_id) makes the overwrite replace it all the same.
        placeholders = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SOIL_TESTS.fields], "farm_bucket")
        rows = keep.unionByName(fresh.select(*keep.columns)).unionByName(placeholders.select(*keep.columns))
        work_dir(spark)
        rows = rows.checkpoint(eager=True)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("farm_bucket")
            .parquet(out)
        )
        latest_log.add(batch_id, epoch)

    writer = tests.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/checkpoint")
    return _run(writer, available_now)


def request_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Plan requests arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.PLAN_REQUESTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_recommendations(
    spark: SparkSession,
    requests: DataFrame,
    names: DataFrame,
    per_state: DataFrame,
    root: str,
    available_now: bool = True,
):
    """Append the plan of every arriving request to ``<root>/plans``. Returns the
    streaming query."""
    plans = PL.recommend(requests, names, per_state).select(*PL.PLAN_COLUMNS)
    writer = (
        plans.writeStream.format("parquet")
        .option("path", f"{root}/plans")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    return _run(writer, available_now)
