"""Packed token files against the tokenizer itself. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loamlens.llm import token_files
from loamlens.session import fresh_dir

PIECES = ["a", "é", "’", " ", " ", "  ", "\n", "\t", "　", " ", "1", "!", "'s", "日", "\x1f", "\x7f", "\u0085", "ё", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


def test_packed_values_come_back_whole_and_by_block():
    rng = np.random.default_rng(5)
    for trial in range(60):
        sizes = rng.integers(0, 700, rng.integers(1, 8))
        # Every width from 0 to 64 bits occurs; the widest need the escape.
        values = rng.integers(0, 1 << 63, sizes.sum(), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        values >>= rng.integers(0, 64, sizes.sum()).astype(np.uint64) if trial % 2 else np.uint64(trial)
        values[rng.random(len(values)) < trial % 3 / 2] = 0
        words, n_words, offsets, n_offsets = token_files.pack(values, sizes)
        at = np.split(words, np.cumsum(n_words)[:-1]), np.split(offsets, np.cumsum(n_offsets)[:-1]), np.split(values, np.cumsum(sizes)[:-1])
        for own, blocks, want in zip(*at):
            assert np.array_equal(token_files.unpack(own[: blocks[-1]], own), want)
            for k, (a, b) in enumerate(zip(blocks, blocks[1:])):
                assert np.array_equal(token_files.unpack(own[a:b], own), want[k * 240 : (k + 1) * 240])


def test_small_ids_take_little_room():
    words, *_ = token_files.pack(np.full(2400, 5), np.array([2400]))
    assert len(words) == 120


def test_files_hold_what_the_tokenizer_gives(spark, tokenizer_file):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(3000)] + [None, "", "word " * 100_000, "日本" * 50_000]
    ids = rng.sample(range(-5000, 5000), len(texts) - 1) + [None]
    rows = [(i, t, "x", 1) for i, t in zip(ids, texts)] + [(ids[0], texts[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string, first int").repartition(5)
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, tokenizer_file, end_id=2)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    assert len(found) == len(rows)
    for got, (doc_id, text, *_) in zip(found, rows):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got.doc_id, got.start, got.n_tokens) == (doc_id, start, len(want)) and got.tokens == want
        assert got.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_an_empty_table_gives_no_rows(spark, tokenizer_file):
    folder = fresh_dir(spark, "no-tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), folder, tokenizer_file, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0
