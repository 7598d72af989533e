"""Uploads read by line or as a whole, and statistics from curated tests. All records are made up."""

from __future__ import annotations

import json

from loamlens.operators.curation import valid_tests
from loamlens.plans import dashboard, regional
from loamlens.plans._inputs import Inputs


def test_regions_without_tests_are_zero_or_unknown(spark, odd):
    t = Inputs(spark, odd)
    none = valid_tests(t.soil_tests).where("false")
    zero = regional.district_summary(spark, odd, curated=none).first()
    unknown = regional.district_summary(spark, odd, keep_nulls=True, curated=none).first()
    assert (zero["avg_n"], zero["n_status"]) == (0.0, "Low")
    assert (unknown["avg_n"], unknown["avg_ph"], unknown["n_status"], unknown["p_status"]) == (None, None, "Unknown", "Unknown")
    assert regional.state_distribution(spark, odd, True, none).first()["avg_nitrogen"] is None
    state = regional.publish_state_stats(spark, odd, "No Such State", True, none).first()
    assert state["avg_n"] is None and state["total_districts"] == 0
    report = dashboard.build_dashboard_report(spark, odd, keep_nulls=True, curated=none).first()
    assert {d["n_status"] for d in report["districts"]} == {"Unknown"}


def test_curated_tests_give_the_same_statistics(spark, odd):
    curated = valid_tests(Inputs(spark, odd).soil_tests)
    for job in (regional.district_stats, regional.status_shares, regional.district_summary):
        assert sorted(map(str, job(spark, odd, curated=curated).collect())) == sorted(map(str, job(spark, odd).collect()))
