"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loamlens.llm import (
    chat_tree,
    components,
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    passage_dedup,
    pieces,
    quality,
    sharding,
    toxicity,
)
from loamlens.session import fresh_dir

DOCS = "doc_id bigint, text string, source string, n_chars bigint, kept string, digest string"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts, ids=None):
    """Documents with columns whose names clash with those of results."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i else None, None, "x", "y") for i, t in zip(ids, texts)], DOCS)


BASE = words(300, 1)
EDITED = BASE.replace(BASE.split()[150], "changed", 1)
ODD = [BASE, BASE, None, "", EDITED, "one", "one", words(20_000, 2), "  one ", words(80, 3) + "\n" + BASE[:400]]


def test_exact_duplicates_and_a_second_batch(spark):
    index = exact_dedup.DigestIndex(spark, fresh_dir(spark, "index"), buckets=4)
    got = {r.doc_id: r for r in exact_dedup.deduplicate(table(spark, ODD), index).collect()}
    assert [i for i in got if not got[i].kept] and {i for i in got if not got[i].kept} == {1, 3, 6}
    assert got[1].keep_id == 0 and got[1].group_size == 2 and got[3].keep_id == 2
    assert bytes(got[8].digest) == hashlib.sha256(b" one ").digest()
    later = exact_dedup.deduplicate(table(spark, ["one", "new"], [100, 101]), index)
    assert {(r.doc_id, r.keep_id, r.kept) for r in later.collect()} == {(100, 5, False), (101, 101, True)}
    again = exact_dedup.deduplicate(table(spark, ["new"], [101]), index).first()
    assert again.kept and index.read().count() == len({" ".join((t or "").split()) if t != "  one " else t for t in ODD}) + 1


def test_repeated_lines_keep_the_first_and_their_offsets(spark):
    line = "this line of text has seven words"
    docs = table(spark, [f"{line}\nfirst", f"second\n{line.upper()}\n", None, f"{line}\n{line}", "a\na\na"])
    got = {r.doc_id: r for r in line_dedup.remove_repeated_units(docs, min_words=5).collect()}
    assert [got[i].text for i in range(5)] == [f"{line}\nfirst", "second\n", "", "", "a\na\na"]
    assert [tuple(x) for x in got[1].removed] == [(7, 7 + len(line))] and got[3].n_removed == 2


def test_shards_hold_every_source_in_proportion(spark):
    docs = spark.range(1003).selectExpr("id doc_id", "if(id % 3 = 0, null, if(id < 400, 'a', 'b')) source", "1 shard")
    rows = sharding.interleave(docs, 8).collect()
    assert len(rows) == 1003
    whole = {s: sum(r.source == s for r in rows) for s in (None, "a", "b")}
    for k in range(8):
        own = [r for r in rows if r.shard == k]
        assert len(own) in (125, 126) and sorted(r.slot for r in own) == list(range(len(own)))
        for s, n in whole.items():
            assert abs(sum(r.source == s for r in own) - n / 8) <= 2
    assert sharding.interleave(docs.limit(0), 8).count() == 0


def test_leaks_survive_replaced_words(spark):
    item = words(40, 7).split()
    leak = item.copy()
    leak[12], leak[25] = "other", "words"
    texts = [words(100, 8), f"{words(50, 9)} {' '.join(leak)} {words(50, 10)}", None, "", " ".join(item[:8])]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "short")], "item_id bigint, text string")
    got = decontamination.contaminated(table(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id, r.matched, r.start_word, r.end_word) for r in got] == [(1, 5, 38, 50, 90)]


def test_near_duplicates(spark):
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(table(spark, ODD)).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 0, 5: 5, 6: 5, 7: 7, 8: 5, 9: 9}
    assert near_dedup.near_duplicates(table(spark, ODD).limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for group in range(12):
        base = words(200, 100 + group).split()
        for _ in range(6):
            copy = base.copy()
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            assert got[a] == got[b]
        if a // 6 != b // 6:
            assert got[a] != got[b]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("id a", "id - 1 b").union(spark.createDataFrame([(101, 100)], "a long, b long"))
    got = {r.node: r.component for r in components.components(edges).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100}


@pytest.mark.parametrize("block", [2_000, 16 << 20])
def test_passages_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", block)
    rng, shared = random.Random(3), [words(30, 50 + i) for i in range(4)]
    texts = [f"{words(rng.randint(1, 60), i)} {rng.choice(shared)[rng.randrange(60):]} é{words(9, 900 + i % 5)}" for i in range(60)]
    texts[7], texts[8], texts[20], texts[21] = None, "", texts[3], "ab" * 200
    got = {r.doc_id: bytes(r.text) for r in passage_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {q for p, s in enumerate(strings) if s in seen for q in range(p, p + 50)}
        assert got.get(i, data) == bytes(x for p, x in enumerate(data) if p not in gone)
        seen |= set(strings)


def test_pieces_round_trip_and_order(spark, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = ["hello  world\n", " ▁ tab\t漢字 𓀀", "", None, "x" * 3000, BASE, "a", " "]
    rows = pieces.decode(pieces.encode(table(spark, texts), model), model).collect()
    assert [r.text for r in sorted(rows)] == [t or "" for t in texts]
    vocabulary = pieces.load_vocabulary(model)
    word = b" trains"
    lattice = pieces.Lattice(vocabulary, vocabulary.table(), np.frombuffer(word, np.uint8), np.array([0, len(word)]))
    scores = {p: float(vocabulary.scores[i]) for i, p in enumerate(vocabulary.pieces) if len(p) > 1}
    scores |= {bytes([b]): float(vocabulary.scores[vocabulary.ends[lattice_child]]) for b, lattice_child in first_steps(vocabulary)}
    every = []
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        places = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [word[a:b] for a, b in zip(places, places[1:])]
        if all(p in scores for p in parts):
            every.append(sum(scores[p] for p in parts))
    assert np.allclose([s for s, _ in lattice.n_best(0, 6)], sorted(every, reverse=True)[:6], atol=1e-4)


def first_steps(vocabulary):
    """Bytes that are pieces of their own, with their trie nodes."""
    steps = zip(vocabulary.steps.tolist(), vocabulary.children.tolist())
    return [(s, child) for s, child in steps if s < 256 and vocabulary.ends[child] >= 0]


def test_conversations_share_beginnings_and_read_back(spark, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    # Invented chat turns, with control strings in their texts.
    turns = [
        (1, 0, "user", "Hi <|end|> \\ <\\|"), (1, 1, "assistant", "Hello"), (1, 2, "user", "More?"),
        (2, 0, "user", "Hi <|end|> \\ <\\|"), (2, 1, "assistant", "Hello"), (2, 2, "user", "Less?"), (2, 3, "assistant", None),
        (3, 0, "user", "Hi <|end|> \\ <\\|"), (3, 1, "assistant", "Bye"), (4, 0, None, ""), (5, 0, "user", "More?"),
    ]
    packed = chat_tree.pack(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), file)
    got = {r.conv_id: r for r in chat_tree.unpack(packed, file).collect()}
    for i in range(1, 6):
        own = [(r or "", t or "") for c, _, r, t in turns if c == i]
        assert [tuple(t) for t in got[i].turns] == own
        assert got[i].trained == [t for r, t in own if r == "assistant"]
    segments = sorted(packed.segments.collect())
    assert len(segments) == 8  # three shared turns are written once
    end = 0
    for s in segments:
        assert s.start == end and s.position == sum(a.end - a.start for a in s.attends)
        end += len(s.tokens)


def test_toxicity_folds_disguises_and_excuses_phrases():
    lexicon = toxicity.Lexicon({" trash ": 5.0, " stupid": 4.0}, slope=1.0, offset=-2.0)
    found = lexicon.automaton()
    density = lambda text: lexicon.density(text, found)
    assert density("TR4SH!") == density("trаsh") == density("trash") > 0
    assert density("a trash can") == density("trashy") == density(None) == 0
    assert density("stupidly, trash") > density("stupidly, trash " + "word " * 500) > 0


def test_models_hold_on_held_out_labels(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    for scores, label, least in ((toxicity.toxic_documents, "toxic", 0.9), (quality.document_quality, "quality", 0.95)):
        rows = scores(spark, location).join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull())
        assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_models_without_labels(spark):
    docs = table(spark, ODD)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert toxicity.learn_lexicon(docs, labels).weights == {}
    assert {r.score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()} == {0.5}
