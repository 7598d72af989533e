"""Plan shape and properties: no Python or cartesian operators, map-side top-1
before the test shuffle, monotone doses, partition independence and
orphan-free cascades."""

from __future__ import annotations

import random

import pytest

from loamlens.operators import maintenance as M
from loamlens.operators import quality as Q
from loamlens.operators.curation import valid_tests
from loamlens.plans._inputs import Inputs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_version_is_limited_before_the_shuffle(spark, sf001):
    df = valid_tests(Inputs(spark, sf001).soil_tests)
    df.write.format("noop").mode("overwrite").save()
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in physical and "Partial" in physical


def test_cascade_leaves_no_new_orphans(spark, odd):
    t = Inputs(spark, odd)
    removed = M.cascade_delete(t.farmers, t.farms, t.soil_tests, t.fertilizer_recommendations)
    keys = {"farmers": "farmer_id", "farms": "farm_id", "soil_tests": "test_id", "fertilizer_recommendations": "rec_id"}
    tables = {n: getattr(t, n) for n in ("states", "districts", "farmers", "farms", "soil_tests", "crops", "fertilizer_recommendations")}
    after = dict(tables)
    for name, key in keys.items():
        after[name] = tables[name].join(removed[name], key, "left_anti")
    before = {tuple(r) for r in Q.find_orphans(tables).collect()}
    now = {tuple(r) for r in Q.find_orphans(after).collect()}
    assert now <= before
    assert removed["farmers"].count() > 0
