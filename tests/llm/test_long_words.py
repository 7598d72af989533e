"""Segmentation of whole texts and of long stretches without spaces. All texts are made up."""

import os
import random
import time

import numpy as np

from loamlens.llm import pieces


def every_segmentation(model, text):
    """Scores of all ways to cut a text into pieces, best first."""
    data, ids = text.encode(), {}
    for i, piece in enumerate(model.pieces):
        if piece:
            ids[piece] = max(ids.get(piece, -np.inf), float(model.scores[i]))
    ways = [[0.0]] + [[] for _ in data]
    for end in range(1, len(data) + 1):
        for start in range(max(0, end - 24), end):
            if b" " not in data[start + 1 : end].lstrip(b" ") and data[start:end] in ids:
                ways[end] += [w + ids[data[start:end]] for w in ways[start]]
    return sorted(ways[-1], reverse=True)


def segmented(model, texts, n=4):
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    return pieces._segment(model, model.table(), data, np.cumsum([0, *map(len, raw)]), n)


def test_n_best_segmentations_of_whole_texts(tokenizers):
    model = pieces.load_vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    texts = ["the cat sat", "on a mat", "日本語", "ab  c", "unspaced"]
    _, _, scores, alternatives = segmented(model, texts)
    for text, score, others in zip(texts, scores, alternatives):
        want = every_segmentation(model, " " + text)[:4]
        assert np.allclose([score, *[score - a["loss"] for a in others]], want, atol=1e-3)


def test_long_texts_without_spaces(tokenizers):
    model = pieces.load_vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    rng = random.Random(3)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(350_000)), "".join(rng.choices("abcdefghij0123", k=100_000)), "=" * 5000]
    began = time.process_time()
    tokens, counts, *_ = segmented(model, texts)
    assert time.process_time() - began < 60
    assert b"".join(model.pieces[i] for i in tokens) == b"".join(b" " + t.encode() for t in texts)
    assert counts.sum() == len(tokens)
