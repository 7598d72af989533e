"""Every passage that counts as a leak is found. All texts are made up."""

from __future__ import annotations

import math
from itertools import combinations

import pytest

from loamlens.llm import decontamination


@pytest.mark.parametrize("size", range(1, 14))
def test_every_placement_of_replaced_words_leaves_a_seed(size):
    masks = decontamination.seed_masks(size, 0.8)
    for places in combinations(range(size), size - math.ceil(0.8 * size)):
        assert any(
            all(bit == "0" or start + i not in places for i, bit in enumerate(mask))
            for mask in masks
            for start in range(size - len(mask) + 1)
        )


def test_leaks_of_short_items_and_replaced_words(spark):
    texts, items, expected = [], [], set()
    for item, (size, wrong) in enumerate([(13, 2), (15, 2), (11, 2), (8, 1), (5, 1), (3, 0)]):
        passage = [f"i{item}w{k}" for k in range(size)]
        items.append((item, " ".join(passage)))
        for places in combinations(range(size), wrong):
            expected.add((len(texts), item))
            texts.append(" ".join(["before", *("other" if k in places else w for k, w in enumerate(passage)), "after"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
