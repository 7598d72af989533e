"""Filter audits against running every order of the filters. All rows are made up."""

import itertools
import random

from pyspark.sql import functions as F

from loamlens.llm.filter_audit import audit, lattice_edges, text_failures

FILTERS = "XYZ"


def every_order(rows, filters):
    found, shares = {}, {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in itertools.permutations(range(len(filters))):
            left = own
            for step, i in enumerate(order, 1):
                gone = [r for r in left if r[1][i]]
                left = [r for r in left if not r[1][i]]
                failing = [r for r in own if r[1][i]]
                shares[part, i] = shares.get((part, i), 0) + len(gone)
                found[part, "".join(filters[j] for j in order), step] = (
                    i, len(left), len(gone), len(failing) - len(gone), sum(sum(map(bool, r[1])) == 1 for r in failing), sum(bool(r[2]) for r in gone)
                )
    return {key: (*rest, shares[key[0], i]) for key, (i, *rest) in found.items()}


def audited(spark, rows):
    frame = spark.createDataFrame(
        [(part, *fails, mark, 7) for part, fails, mark in rows], "lang string, X boolean, Y boolean, Z boolean, good boolean, step int"
    )
    return audit(frame, FILTERS, "lang", ["good"]).collect()


def test_every_order_and_share_equals_running_the_filters(spark):
    rng = random.Random(4)
    pick = lambda *values: rng.choice(values)
    rows = [(pick("de", "en", "", None), [pick(True, False, None) for _ in FILTERS], pick(True, False, None)) for _ in range(300)]
    rows += [("all pass", [False] * 3, True)] * 4 + [("all fail", [True] * 3, True)] * 3
    got = {(r.lang, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in audited(spark, rows)}
    assert got == every_order(rows, FILTERS)


def test_an_empty_table_has_no_audit(spark):
    assert audited(spark, []) == []


def test_edges_carry_all_orders():
    edges = lattice_edges(5)
    assert len(edges) == 80
    for added in range(5):
        assert sum(orders for _, i, orders in edges if i == added) == 120


def test_text_filters_on_both_sides_of_their_limits(spark):
    distinct = " ".join(f"w{i}" for i in range(200))
    cases = {
        "": "A",
        " \t\n ": "A",
        distinct: "",
        distinct.replace("w199", ""): "A",
        "a b " * 100: "B",
        " ".join(f"w{i // 2}" for i in range(200)): "",
        distinct + " " + "Q" * 30: "C",
        distinct + " fine & dandy": "D",
        "ÄÖ" * 300: "A",
        "a b " * 150: "AB",
        "word " * 200_000: "B",
    }
    frame = spark.createDataFrame([(t,) for t in cases], "text string")
    found = frame.select("text", *[c.alias(k) for k, c in text_failures(F.col("text")).items()]).collect()
    assert {r.text: "".join(k for k in "ABCD" if r[k]) for r in found} == cases
