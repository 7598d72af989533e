"""Writing jobs: the curated store, streams, exports and loaders. Streams are
fed several files and restarted; their results must equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from loamlens.operators.curation import failed_rules, latest_versions
from loamlens.operators.store import TestStore
from loamlens.plans import io, listing, maintenance, regional
from loamlens.plans._inputs import Inputs
from loamlens.streaming import jobs as S


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="loamlens-job-")


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_store_merge_equals_full_ingest_and_is_idempotent(spark, odd):
    t = Inputs(spark, odd)
    full = TestStore(spark, _fresh())
    full.apply(t.soil_tests, t.farms, "all")
    cutoff = dt.datetime(2024, 6, 1)
    split = TestStore(spark, _fresh())
    split.apply(t.soil_tests.where(F.col("recorded_at") < cutoff), t.farms, "before")
    split.apply(t.soil_tests.where(F.col("recorded_at") >= cutoff), t.farms, "after")
    assert _rows(split.curated()) == _rows(full.curated())
    assert split.apply(t.soil_tests.where(F.col("recorded_at") >= cutoff), t.farms, "after") is False
    split.apply(t.soil_tests.where(F.col("recorded_at") >= cutoff), t.farms, "after-again")
    assert _rows(split.curated()) == _rows(full.curated())
    expected = failed_rules(latest_versions(t.soil_tests), t.farms).where(F.size("failed") == 0).drop("failed")
    assert _rows(full.curated()) == _rows(expected)
    ids = full.curated().groupBy("test_id").count().where("count > 1").count()
    assert ids == 0
    assert full.quarantine().where(F.size("failed") == 0).count() == 0


def _split_files(spark, df, parts: int) -> str:
    """Write ``df`` as ``parts`` files, split by arrival time where there is one,
    so corrections of a test arrive in later files than the test."""
    path = _fresh() + "/in"
    key = "recorded_at" if "recorded_at" in df.columns else "request_id"
    df.repartitionByRange(parts, key).write.parquet(path)
    return path


def _batches(spark, frames) -> str:
    """Write each frame as its own file, one after another, for one micro-batch each."""
    path = _fresh() + "/in"
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.mode("append").parquet(path)
        stamp = 1_700_000_000 + i * 10
        for name in os.listdir(path):
            full = os.path.join(path, name)
            if name.endswith(".parquet") and os.path.getmtime(full) > stamp + 5:
                os.utime(full, (stamp, stamp))
    return path


def test_stream_district_stats_equals_batch_with_restart(spark, odd):
    t = Inputs(spark, odd)
    src = _split_files(spark, t.soil_tests, 4)
    root = _fresh()
    S.stream_district_stats(spark, S.test_stream(spark, src, max_files=1), t.farms, t.districts, root)
    # A restart over the same checkpoint finds nothing new and changes nothing.
    S.stream_district_stats(spark, S.test_stream(spark, src, max_files=1), t.farms, t.districts, root)
    got = spark.read.parquet(f"{root}/stats")
    assert _rows(got) == _rows(regional.district_stats(spark, odd))


def test_export_json_round_trip(spark, sf001):
    out = io.export_farmers_json(spark, sf001, target=_fresh() + "/json")
    farmers = {r["farmer_id"]: r.asDict() for r in Inputs(spark, sf001).farmers.collect()}
    docs = out.collect()
    assert len(docs) == len(farmers)
    for r in docs:
        doc = json.loads(r["document"])
        src = farmers[r["farmer_id"]]
        assert set(doc) == {k for k, v in src.items() if v is not None}
        assert doc["username"] == src["username"]
        if src["last_login"] is not None:
            ts = src["last_login"]
            assert doc["last_login"] == ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def test_export_csv_header_and_quoting(spark, sf001):
    path = _fresh() + "/csv"
    out = io.export_district_summary_csv(spark, sf001, target=path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header == "District,State,Samples,N Status,P Status,K Status,pH,OC%,Last Updated"
    rows = out.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    samples = [int(r["samples"]) for r in rows]
    assert samples == sorted(samples, reverse=True)
    assert all(r["last_updated"] == "2027-01-01 00:00:00" for r in rows)


def test_reference_tables_if_empty_then_skip_then_replace(spark, sf0001):
    target = _fresh() + "/catalog"
    first = {r["table_name"]: (r["action"], r["row_count"]) for r in io.load_reference_tables(spark, sf0001, target).collect()}
    assert all(a == "loaded" for a, _ in first.values())
    second = {r["table_name"]: (r["action"], r["row_count"]) for r in io.load_reference_tables(spark, sf0001, target).collect()}
    assert all(a == "skipped" for a, _ in second.values())
    assert {k: v[1] for k, v in first.items()} == {k: v[1] for k, v in second.items()}
    third = io.load_reference_tables(spark, sf0001, target, mode="replace").collect()
    assert all(r["action"] == "replaced" for r in third)
    t = Inputs(spark, sf0001)
    assert _rows(spark.read.parquet(f"{target}/districts")) == _rows(t.districts)


def test_sample_rows_is_repeatable(spark, sf001):
    a = _rows(listing.sample_districts(spark, sf001, 10, 7))
    d = Inputs(spark, sf001).districts.select("district_id", "name")
    b = _rows(listing.sample_rows(d.repartition(13), "district_id", 10, 7))
    assert a == b and len(a) == 10
    assert _rows(listing.sample_districts(spark, sf001, 10, 8)) != a
    assert listing.sample_districts(spark, sf001, 100000, 1).count() == d.count()
    assert listing.sample_districts(spark, sf001, 0, 1).count() == 0


def test_list_order_is_linguistic(spark):
    # Names made up for this test.
    df = spark.createDataFrame(
        [(1, "beta"), (2, "Alpha"), (3, "alpha"), (4, "al pha"), (5, "Beta"), (6, "alpha")], "state_id bigint, name string"
    )
    got = [r["state_id"] for r in listing.ordered_names(df, "name", "state_id").orderBy("position").collect()]
    assert got.index(4) < got.index(3) < got.index(6)
    assert max(got.index(2), got.index(3), got.index(6)) < min(got.index(1), got.index(5))


def test_refresh_district_surveys_rewrites_only_present_years(spark, sf001):
    target = _fresh() + "/surveys"
    rows = regional.refresh_district_surveys(spark, sf001, target=target)
    years = sorted(r[0] for r in rows.select("measurement_year").distinct().collect())
    last = years[-1]
    others = _rows(spark.read.parquet(target).where(F.col("measurement_year") != last))
    assert others
    one_year = rows.where(F.col("measurement_year") == last).withColumn("samples_analyzed", F.lit(-1))
    regional.write_surveys(one_year, target)
    stored = spark.read.parquet(target)
    assert _rows(stored.where(F.col("measurement_year") != last)) == others
    assert {r[0] for r in stored.where(F.col("measurement_year") == last).select("samples_analyzed").collect()} == {-1}


def test_stream_latest_falls_back_when_the_latest_test_is_corrected(spark):
    from decimal import Decimal

    from loamlens import schemas

    def row(test_id, farm, day, n, rec):
        return (test_id, farm, dt.date(2024, 1, day), Decimal(n), Decimal("20"), Decimal("150"), Decimal("7"), None,
                dt.datetime(2024, 3, rec))

    first = spark.createDataFrame([row(1, 10, 1, "100", 1), row(2, 10, 5, "120", 1), row(3, 11, 3, "90", 1)], schemas.SOIL_TESTS)
    # Test 2 (farm 10's latest) is corrected to an invalid reading; test 3 moves to farm 10 with an older date.
    second = spark.createDataFrame([row(2, 10, 5, "-1", 2), row(3, 10, 2, "95", 2)], schemas.SOIL_TESTS)
    src = _batches(spark, [first, second])
    root = _fresh()
    S.stream_latest_tests(spark, S.test_stream(spark, src, max_files=1), root)
    got = {r["farm_id"]: r["test_id"] for r in spark.read.parquet(f"{root}/latest").where("farm_id IS NOT NULL").collect()}
    assert got == {10: 3}
    stats_root = _fresh()
    farms = spark.createDataFrame([(10, 1, 1, "110001", None), (11, 1, 1, "110001", None)], schemas.FARMS)
    districts = spark.createDataFrame([(1, 1, "A", None)], schemas.DISTRICTS)
    S.stream_district_stats(spark, S.test_stream(spark, src, max_files=1), farms, districts, stats_root)
    stats = spark.read.parquet(f"{stats_root}/stats").first()
    # Valid tests at the end: 1 (N 100) and 3 (N 95), both on farm 10; farm 11 has none.
    assert stats["total_farms"] == 3 and str(stats["avg_n"]) == "97.50"


def test_parallel_read_equals_single_read(spark, sf001):
    from loamlens.sources.tables import read_table

    conf = spark.conf
    saved = conf.get("spark.sql.files.maxPartitionBytes")
    try:
        conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
        many = read_table(spark, sf001, "soil_tests")
        parts = many.rdd.getNumPartitions()
        rows_many = _rows(many)
        conf.set("spark.sql.files.maxPartitionBytes", str(1 << 30))
        single = read_table(spark, sf001, "soil_tests").coalesce(1)
        assert parts > 1
        assert rows_many == _rows(single)
    finally:
        conf.set("spark.sql.files.maxPartitionBytes", saved)


def test_audit_log_ids_continue_across_runs(spark, sf0001):
    """Updates logged before are skipped; new ones continue the log ids."""
    target, part = _fresh(), _fresh()
    updates = spark.read.parquet(f"{sf0001}/farmer_updates.parquet")
    spark.read.parquet(f"{sf0001}/farmers.parquet").write.parquet(f"{part}/farmers.parquet")
    updates.where("update_id % 2 = 0").write.parquet(f"{part}/farmer_updates.parquet")
    maintenance.write_farmer_updates(spark, part, target)
    first = spark.read.parquet(f"{target}/audit_logs").count()
    maintenance.write_farmer_updates(spark, sf0001, target)
    log = spark.read.parquet(f"{target}/audit_logs")
    assert 0 < first < log.count() == log.select("update_id").distinct().count()
    assert sorted(r.log_id for r in log.collect()) == list(range(1, log.count() + 1))


def test_registrations_write_only_accepted_rows(spark, sf001):
    target = _fresh() + "/registrations"
    statuses = maintenance.register_farmers(spark, sf001, target=target)
    ok = {r["farmer_id"]: r["farm_id"] for r in statuses.where("status = 'SUCCESS'").collect()}
    farmers = spark.read.parquet(f"{target}/farmers")
    farms = spark.read.parquet(f"{target}/farms")
    assert sorted(r[0] for r in farmers.select("farmer_id").collect()) == sorted(ok)
    assert {r["farmer_id"]: r["farm_id"] for r in farms.collect()} == ok


def test_cascade_writes_tables_without_deleted_keys(spark, odd):
    target = _fresh() + "/cascade"
    keys = maintenance.cascade_delete(spark, odd, target=target)
    t = Inputs(spark, odd)
    for name, key in {"farmers": "farmer_id", "farms": "farm_id", "soil_tests": "test_id", "fertilizer_recommendations": "rec_id"}.items():
        kept = spark.read.parquet(f"{target}/{name}")
        gone = keys.where(F.col("table_name") == name).select(F.col("deleted_id").alias(key))
        assert kept.join(gone, key, "left_semi").count() == 0
        assert kept.count() + getattr(t, name).join(gone, key, "left_semi").count() == getattr(t, name).count()
