"""Loading the operational store, placing sign-ups, checking surveys and measuring boundaries."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sql_rows import assert_matches_sql, duck_for
from loamlens.operators.loading import LOAD_ORDER, later_repeats
from loamlens.operators.overlaps import boundary_overlaps, covered_areas, near_boxes
from loamlens.operators.quality import FOREIGN_KEYS
from loamlens.plans import followup, io, maintenance
from loamlens.plans import upkeep_sql as S
from loamlens.schemas import GEOMETRY
from loamlens.session import fresh_dir

CASES = [
    (maintenance.assign_signup_districts, S.ASSIGN_SIGNUP_DISTRICTS_SQL),
    (followup.reconcile_surveys, S.RECONCILE_SURVEYS_SQL),
    (io.load_operational_store, S.LOAD_OPERATIONAL_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    location = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, location), duck_for(location), sql)


def test_references_of_the_loaded_store_resolve(spark, sf0001):
    folder = fresh_dir(spark, "store")
    refused = io.load_operational_store(spark, sf0001, folder)
    loaded = {name: spark.read.parquet(f"{folder}/{name}/outcome=loaded") for name in LOAD_ORDER}
    for child, column, parent, key in FOREIGN_KEYS:
        parents = loaded[parent].select(F.col(key).alias(column))
        assert loaded[child].join(parents, column, "left_anti").isEmpty()
    tests = spark.read.parquet(f"{sf0001}/soil_tests.parquet").select("test_id").distinct().count()
    assert loaded["soil_tests"].count() + refused.where("table_name = 'soil_tests'").count() == tests


def test_a_refused_row_takes_no_unique_key(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abcdefgh"), rng.choice([None, *"stuvwxyz"])) for i in range(60)]
    taken, refused = set(), set()
    for i, name, code in rows:
        keys = {("name", name), ("code", code)} - {("code", None)}
        if keys & taken:
            refused.add(i)
        else:
            taken |= keys
    frame = spark.createDataFrame(rows, "id bigint, name string, code string").repartition(5)
    got = [r[0] for r in later_repeats(frame, "id", [("name",), ("code",)]).collect()]
    assert sorted(got) == sorted(refused) and 0 < len(refused) < 60


def _square(west, south, size, backwards=False):
    points = [[west, south], [west + size, south], [west + size, south + size], [west, south + size], [west, south]]
    return [[float(x), float(y)] for x, y in (points[::-1] if backwards else points)]


def _wkt(*rings):
    return "POLYGON(" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in r) + ")" for r in rings) + ")"


def _inside(geom, x, y):
    """Whether points lie in a boundary, by counting the edges to their right."""
    found = np.zeros(len(x), bool)
    for polygon in geom:
        within = []
        for ring in polygon:
            odd = np.zeros(len(x), bool)
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                if ay != by:
                    odd ^= ((ay > y) != (by > y)) & (x < ax + (y - ay) / (by - ay) * (bx - ax))
            within.append(odd)
        found |= within[0] & ~np.any(within[1:], axis=0) if len(within) > 1 else within[0]
    return found


def test_common_ground_against_random_points():
    rng = np.random.default_rng(5)
    x, y = rng.random((2, 200_000))

    def shape():
        rings = [rng.random((rng.integers(3, 8), 2)) for _ in range(4)]
        a, b, c, hole = [[*r.tolist(), r[0].tolist()] for r in rings]
        return [[a, hole], [b], [c]]

    for _ in range(8):
        a, b = shape(), shape()
        ia, ib = _inside(a, x, y), _inside(b, x, y)
        assert covered_areas(a, b) == pytest.approx((ia.mean(), ib.mean(), (ia & ib).mean()), abs=0.006)


def test_overlaps_of_simple_districts(spark):
    shapes = [
        (1, [[_square(0, 0, 4), _square(1, 1, 2)]]),
        (2, [[_square(1, 1, 2, True)]]),  # fills the hole of 1
        (3, [[_square(4, 0, 4)]]),  # shares a border with 1
        (4, [[_square(5, 1, 1)]]),  # within 3
        (5, [[_square(3.5, 0, 1)], [_square(3.5, 0, 1)]]),  # half in 1, half in 3, drawn twice
        (6, [[[[0.0, 0.0], [9.0, 9.0], [0.0, 0.0], [0.0, 0.0]]]]),  # a line
        (7, [[_square(-500, -500, 1000)]]),  # covers everything
    ]
    frame = spark.createDataFrame(shapes, f"district_id bigint, geom {GEOMETRY.simpleString()}")
    got = {(r.district_a, r.district_b): r.share for r in boundary_overlaps(frame, 1e-9).collect()}
    assert got == {(3, 4): 1.0, (1, 5): 0.5, (3, 5): 0.5, **{(i, 7): 1.0 for i in range(1, 6)}}
    assert boundary_overlaps(frame, 1.0).count() == 6


def test_boxes_meet_across_sizes(spark):
    rng = random.Random(8)
    boxes = []
    for i in range(150):
        west, south, size = rng.uniform(-50, 50), rng.uniform(-50, 50), 2 ** rng.uniform(-4, 6)
        boxes.append((i, west, west + size, south, south + size * rng.random()))
    frame = spark.createDataFrame(boxes, "district_id bigint, west double, east double, south double, north double")
    want = {(a[0], b[0]) for a in boxes for b in boxes if a[0] < b[0] and a[1] < b[2] and b[1] < a[2] and a[3] < b[4] and b[3] < a[4]}
    got = [tuple(r) for r in near_boxes(frame).collect()]
    assert len(got) == len(want) and set(got) == want
