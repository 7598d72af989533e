"""Passages that begin and end inside a line, against a plain loop. All texts are made up."""

from __future__ import annotations

import random
import re

from loamlens.llm import line_dedup


def plainly(texts):
    """What is left of each text, and the characters cut from it."""
    seen, found = set(), []
    for text in texts:
        kept, cut = "", []
        for unit in re.finditer(r"(\n|(?<=[.!?]) |^)((?:(?!\n|(?<=[.!?]) ).)*)", text or "", re.S):
            key = " ".join(unit[2].lower().split())
            if key and key in seen:
                cut.append((unit.start(2), unit.end(2)))
            else:
                kept += unit[0] if kept or not cut else unit[2]
                seen.add(key)
        found.append((kept, cut))
    return found


def test_sentences_inside_lines_equal_a_plain_loop(spark):
    rng = random.Random(8)
    known = [f"{' '.join(rng.choices(['soil', 'rain', 'Field', 'crop'], k=rng.randint(2, 9)))}{rng.choice('.!?')}" for _ in range(40)]
    texts = [rng.choice(["", "Own words here. "]) + rng.choice([" ", "\n"]).join(rng.choices(known, k=rng.randint(1, 6))) for _ in range(80)]
    texts += [None, "", "\n\n", "end.\n", "unit. " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = line_dedup.remove_repeated_units(docs, separator=line_dedup.SENTENCES, least_inside=0).orderBy("doc_id").collect()
    for row, text, (kept, cut) in zip(rows, texts, plainly(texts), strict=True):
        assert [tuple(span) for span in row.removed] == cut, text
        assert (row.n_removed, row.removed_chars) == (len(cut), sum(b - a for a, b in cut))
        assert row.text.replace("\n", " ").strip() == kept.replace("\n", " ").strip()


def test_short_sentences_go_only_with_their_whole_line(spark):
    long = "This long sentence about soil is repeated in several documents of the made-up corpus. " * 3
    first = f"See below.\nThank you. Good bye.\n{long.strip().replace('. ', '! ', 1)}"
    second = f"See below. New text.\nThank you. Good bye.\nOwn start. {first.splitlines()[2]} Own end."
    docs = spark.createDataFrame([(1, first), (2, second)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_units(docs, separator=line_dedup.SENTENCES).collect()}
    # The third sentence of the first document repeats its second one, too short a stretch to go.
    assert got[1].text == first
    assert got[2].text == "See below. New text.\nOwn start. Own end."


def test_an_empty_table_gives_no_rows(spark):
    assert line_dedup.remove_repeated_units(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
