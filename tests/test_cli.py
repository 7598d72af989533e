"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from loamlens.__main__ import jobs, main


def test_runs_a_job_to_a_folder(spark, sf0001):
    out = tempfile.mkdtemp(prefix="loamlens-cli-") + "/key_metrics"
    assert main(["key_metrics", sf0001, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["districts_covered"] > 0


def test_run_folders_live_under_the_checkpoint_folder(spark):
    from loamlens.session import fresh_dir, work_dir

    base = work_dir(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a.startswith(base + "/job-") and b.startswith(base + "/job-") and a != b
