"""The corpus pipeline on rows without ids, with shared ids, and on no rows. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline as P
import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
rng = random.Random(3)


def passage(n: int) -> str:
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))


ITEM = passage(20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_rows_are_dropped_one_by_one(spark, folder):
    clean, copied, near = passage(80), passage(80), passage(200)
    edited = near.rsplit(" ", 1)[0] + " other"
    leak = f"{passage(10)} {ITEM} {passage(10)}"
    texts = [(None, copied), (None, copied), (7, clean), (7, leak), (8, near), (None, edited), (9, None), (None, leak + " end")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts], COLUMNS)

    docs = P.drop_copies(spark, docs, folder)
    assert docs.count() == 7
    docs = P.drop_near_copies(spark, docs, folder)
    left = [r.text for r in docs.collect()]
    assert len({near, edited} & set(left)) == 1 and clean in left and copied in left and None in left
    docs = P.drop_benchmark_leaks(spark, docs, folder)
    left = [r.text for r in docs.collect()]
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert len(left) == 4 and clean in left and not any(ITEM in t for t in left if t)


def test_near_copies_are_dropped_where_single_rows_fill_a_batch(spark, folder):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    template, texts = passage(170), []
    for _ in range(6):
        own = passage(30)
        texts += [f"{template} {own}", f"{template} {own} end"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], COLUMNS)
    usual = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        left = sorted(r.doc_id for r in P.drop_near_copies(spark, docs, folder).collect())
    finally:
        spark.conf.set(name, usual)
    assert left == [0, 2, 4, 6, 8, 10]


def test_no_documents_give_no_tokens(spark, folder):
    assert P.run(spark, folder).count() == 0
