"""Near duplicates among many texts made from one template. All texts are made up."""

from __future__ import annotations

import random

from loamlens.llm import near_dedup


def test_pairs_within_a_large_template_family_are_found(spark):
    rng, texts = random.Random(11), []
    template = [f"w{i}" for i in range(300)]

    def edited(text: list[str], n: int) -> list[str]:
        text = text.copy()
        for i in rng.sample(range(5, 295, 5), n):
            text[i] = f"x{rng.randrange(10**9)}"
        return text

    for _ in range(150):
        own = edited(template, 2)
        texts += [edited(own, 3), edited(own, 3)]
    sets = [{tuple(t[i : i + 5]) for i in range(296)} for t in texts]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    alike = [i for i in range(0, 300, 2) if len(sets[i] & sets[i + 1]) >= 0.8 * len(sets[i] | sets[i + 1])]
    assert len(alike) > 120 and len(set(got.values())) > 50
    assert [i for i in alike if got[i] != got[i + 1]] == []


def test_texts_edited_in_the_same_places_are_found(spark):
    rng, template = random.Random(5), [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(300):
        text = template.copy()
        for i in rng.sample(range(300), rng.choice([4, 5, 5, 6])):
            text[i] = f"x{rng.randrange(10**9)}"
        texts.append(text)
    sets = [{tuple(t[i : i + 5]) for i in range(296)} for t in texts]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    alike = [(a, b) for b in range(300) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(alike) > 100
    assert sum(got[a] == got[b] for a, b in alike) >= 0.9 * len(alike)


def test_a_text_that_lacks_nothing_can_fill_a_batch(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    template, texts = " ".join(f"w{i}" for i in range(170)), []
    for author in range(6):
        own = " ".join(f"x{author}y{i}" for i in range(30))
        texts += [f"{template} {own}", f"{template} {own} end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    usual = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    finally:
        spark.conf.set(name, usual)
    assert got == {i: i - i % 2 for i in range(12)}
