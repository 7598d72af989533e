"""The hash tree and its proofs against a plain recursive build. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loamlens.llm import merkle

# Columns named like the operator's own must not disturb it.
ROWS = "doc_id bigint, lang string, text string, size string, place string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """Root of a list of digests, and per node its siblings to the left and right."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    root, above = climb([digest(*run) for run in runs])
    return root, [
        [("".join(run[:k]), "".join(run[k + 1 :])), *path] for run, path in zip(runs, above) for k in range(len(run))
    ]


def expected(rows):
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(*map(field, r)))):
        parts.setdefault(row[1], []).append(digest(*map(field, row)))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    tops = [climb(parts[p]) for p in order]
    root, upper = climb([top for top, _ in tops])
    return root, sorted((leaf, top, path + end) for p, (top, paths), end in zip(order, tops, upper) for leaf, path in zip(parts[p], paths))


def leaves(spark, rows):
    frame = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], ROWS)
    return frame.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))


@pytest.mark.parametrize("counts", [{"de": 1}, {"de": 8}, {"de": 9, None: 1}, {"de": 530, "en": 64, "Ω": 3, "": 2, None: 17}])
def test_roots_and_proofs_equal_a_plain_build(spark, counts):
    rows = [(i * 3 % 1009, lang, f"text {i}\n") for lang, n in counts.items() for i in range(n)]
    found = merkle.manifest(leaves(spark, rows), "lang", "doc_id").collect()
    root, want = expected(rows)
    assert {r.root for r in found} == {root}
    assert sorted((r.leaf, r.subroot, [tuple(step) for step in r.path]) for r in found) == want


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(i, "de" if i % 3 else None, "Text" if i % 2 else None) for i in range(40)] + [(None, "de", ""), (5, "de", "Text")]
    rows.append((99, "en", "long " * 100_000))
    found = merkle.manifest(leaves(spark, rows), "lang", "doc_id")
    changed = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.lower("text"))
    true, false = merkle.fold(F.col("leaf"), F.col("path")), merkle.fold(changed, F.col("path"))
    checked = found.select("text", (true == F.col("root")).alias("true"), (false == F.col("root")).alias("false")).collect()
    assert len(checked) == len(rows) and all(r.true for r in checked)
    assert all(r.false == (r.text is None or r.text == r.text.lower()) for r in checked)


def test_an_empty_table_has_no_manifest(spark):
    assert merkle.manifest(leaves(spark, []), "lang", "doc_id").count() == 0


def test_different_rows_never_hash_the_same_input(spark):
    rows = [(1, "a", "b"), (1, "ab", ""), (1, None, "b"), (1, "-", "b"), (1, "", None), (1, None, None)]
    assert leaves(spark, rows).select("leaf").distinct().count() == len(rows)
