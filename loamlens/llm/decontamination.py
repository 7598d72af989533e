"""Finds benchmark passages in training documents, also when words were replaced.

Spaced seeds are windows of words in which fixed masks ignore some positions, so a
replaced word breaks only the seeds that look at it. The masks are chosen so that every
passage with few enough replaced words keeps a seed, also of items shorter than the
window. Seed hashes of the benchmark and of the documents are joined; a hit proposes an alignment, and the words around
it are compared in place.

A Bloom filter of fixed size holds the benchmark's seeds and lets each task drop
nearly all document seeds before the join. A larger benchmark makes it let more
through, which costs time and never a match.

NULL and empty texts hold no passage. Rows that repeat an id are compared each on its own and reported once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.llm.kernels import mix, text_chunks, word_hashes
from loamlens.session import fresh_dir

# Words that a seed looks at, if the passage is long enough. Fewer hit more by chance.
SEED_WORDS = 6
FILTER_BITS = 27
BLOCK_BITS = 15


def seed_masks(size: int, share: float) -> list[str]:
    """Word positions that seeds look at (1) or ignore (0), for passages of ``size`` words.

    The passage is cut into equal blocks. Replaced words spoil at most one block each, so
    one of the masks that leave out this many blocks meets only equal words. Masks that
    differ by a shift are one, as seeds are taken at every word.
    """
    wrong = size - max(1, math.ceil(share * size))
    seen = {n: (n - wrong) * (size // n) for n in range(wrong + 1, size + 1)}
    blocks = next(n for n, k in seen.items() if k >= min(SEED_WORDS, max(seen.values())))
    kept = combinations(range(blocks), blocks - wrong)
    return sorted({"".join("01"[i in k] * (size // blocks) for i in range(blocks)).strip("0") for k in kept})


def _seeds(words: np.ndarray, rows: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window of the mask's length inside one row."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, int(mask, 2) % (1 << 64), np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            total = (total + words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
    starts = np.flatnonzero(rows[:n] == rows[len(mask) - 1 :])
    return mix(total[starts]), starts


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each seed."""
    return (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64), (seeds & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _seed_rows(masks: dict[int, list[str]], known: Callable[[], np.ndarray] | None):
    """Per text with seeds: id, word hashes, seeds, places.

    ``masks`` has those of each passage size. With a filter, seeds of all masks that are in
    it; without one, a text has the seeds of its own size, or of the largest if it is longer.
    """
    every = {mask: [n for n in masks if mask in masks[n]] for n in masks for mask in masks[n]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known() if known else None
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                words, rows = word_hashes(data, offsets)
                bounds = np.searchsorted(rows, np.arange(high - low + 1))
                sizes = np.minimum(np.diff(bounds), max(masks))
                seeds, places = [], []
                for mask, own in every.items():
                    s, p = _seeds(words, rows, mask)
                    if bits is None:
                        hit = np.isin(sizes[rows[p]], own)
                        s, p = s[hit], p[hit]
                    else:
                        a, b = _slots(s)
                        hit = (bits[a >> 3] >> (a & 7) & 1).astype(bool)
                        hit[hit] = (bits[b[hit] >> 3] >> (b[hit] & 7) & 1).astype(bool)
                        s, p = s[hit], p[hit]
                    seeds.append(s)
                    places.append(p)
                s, p = np.concatenate(seeds), np.concatenate(places)
                order = np.argsort(p, kind="stable")
                s, p = s[order].view(np.int64), p[order]
                cuts = np.searchsorted(p, bounds)
                found = np.flatnonzero(np.diff(cuts))
                if len(found):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": batch.column(0).slice(low, high - low).take(pa.array(found)),
                            "words": pa.array([words[bounds[i] : bounds[i + 1]].tobytes() for i in found], pa.binary()),
                            "seeds": pa.array([s[cuts[i] : cuts[i + 1]] for i in found], pa.list_(pa.int64())),
                            "places": pa.array(
                                [(p[cuts[i] : cuts[i + 1]] - bounds[i]).astype(np.int32) for i in found],
                                pa.list_(pa.int32()),
                            ),
                        }
                    )

    return run


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(1 << BLOCK_BITS, np.uint8)
    bits[rows["slot"].to_numpy() & (len(bits) - 1)] = 1
    packed = np.packbits(bits, bitorder="little").tobytes()
    return pd.DataFrame({"block": [int(rows["slot"].iloc[0]) >> BLOCK_BITS], "bits": [packed]})


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """The Bloom filter's bytes: 16 MB for any number of seeds, built in blocks."""
    low = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    slots = seeds.select(F.explode(F.array(F.shiftrightunsigned("seed", 64 - FILTER_BITS), low)).alias("slot")).distinct()
    blocks = slots.groupBy(F.shiftright("slot", BLOCK_BITS)).applyInPandas(_block, "block int, bits binary")
    out = np.zeros((1 << FILTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for block, bits in blocks.toLocalIterator():
        out[block] = np.frombuffer(bytes(bits), np.uint8)
    return out.ravel()


def _verify(window: int, share: float):
    """Compare aligned words: the best run of ``window`` words decides."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                words, item = np.frombuffer(row.words, np.uint64), np.frombuffer(row.item_words, np.uint64)
                best = (0, 0, 0)
                for shift in row.shifts:
                    low, high = max(0, -shift), min(len(item), len(words) - shift)
                    equal = item[low:high] == words[low + shift : high + shift]
                    size = min(window, len(item))
                    if len(equal) < size:
                        continue
                    sums = np.concatenate([[0], np.cumsum(equal)])
                    good = np.flatnonzero(sums[size:] - sums[:-size] >= share * size)
                    if len(good):
                        best = max(best, (int(equal.sum()), low + shift + int(good[0]), low + shift + int(good[-1]) + size))
                if best[0]:
                    out.append((row.doc_id, row.item_id, *best, len(item)))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "matched", "start_word", "end_word", "item_words"])

    return run


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = 13,
    share: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    A pair counts when, in one alignment, ``window`` consecutive words (the whole item
    if it is shorter) agree in at least ``share`` of the places. Returns doc_id,
    item_id, matched (equal words in the best alignment), start_word and end_word (of
    the passage in the document) and item_words.
    """
    spark = docs.sparkSession
    types = docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    columns = "words binary, seeds array<bigint>, places array<int>"

    folder = fresh_dir(spark, "seeds")
    masks = {size: seed_masks(size, share) for size in range(1, window + 1)}
    benchmark.select(item_id, text).mapInArrow(_seed_rows(masks, None), f"id {types[1]}, {columns}").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items").withColumnsRenamed({"id": "item_id", "words": "item_words"})
    item_seeds = items.select("item_id", F.inline(F.arrays_zip("seeds", "places"))).toDF("item_id", "seed", "item_place")

    sizes = items.select(F.least(F.length("item_words") / 8, F.lit(window)).cast("int").alias("size")).distinct().collect()
    masks = {size: masks[size] for size in {window, *(r.size for r in sizes)}}
    bits = spark.sparkContext.broadcast(_seed_filter(item_seeds))
    docs.select(doc_id, text).mapInArrow(_seed_rows(masks, lambda: bits.value), f"id {types[0]}, {columns}").write.parquet(f"{folder}/docs")
    # Repeated ids are told apart by their words.
    near = spark.read.parquet(f"{folder}/docs").withColumnRenamed("id", "doc_id").withColumn("copy", F.xxhash64("words"))
    seeds = near.select("doc_id", "copy", F.inline(F.arrays_zip("seeds", "places"))).toDF("doc_id", "copy", "seed", "place")

    hits = (
        seeds.join(item_seeds, "seed")
        .groupBy("doc_id", "copy", "item_id")
        .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    )
    aligned = hits.join(near.select("doc_id", "copy", "words").distinct(), ["doc_id", "copy"]).join(
        items.select("item_id", "item_words"), "item_id"
    )
    found = aligned.select("doc_id", "item_id", "shifts", "words", "item_words").mapInPandas(
        _verify(window, share),
        f"doc_id {types[0]}, item_id {types[1]}, matched int, start_word int, end_word int, item_words int",
    )
    rest = F.max(F.struct("matched", "start_word", "end_word", "item_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(rest).select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Stored documents that hold a passage of a stored benchmark item."""
    return contaminated(
        spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/benchmark.parquet")
    )
