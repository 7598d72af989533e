"""Vectorised hashing of Arrow text columns, shared by the corpus operators.

Everything works on the UTF-8 bytes of a few megabytes of text at a time, so a
Python worker's memory is bounded by its longest document, not by its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


# One random 64-bit value for each byte; the second table ignores ASCII case.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
FOLDED_VALUES = BYTE_VALUES[_LOWER]

# Letters, digits and all bytes of multi-byte characters belong to words.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[48:58] = WORD_BYTE[65:91] = WORD_BYTE[97:123] = WORD_BYTE[128:] = True


def _powers(n: int, forward: bool) -> np.ndarray:
    if len(_POWERS[forward]) < n:
        steps = np.full(max(n, 1 << 21), _BASE if forward else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _POWERS[forward] = np.multiply.accumulate(steps)
    return _POWERS[forward][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run values[start:end]; equal runs have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values), True), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(len(values) + 1, False)[starts])


def text_chunks(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column with about ``most`` bytes (one row at
    least): first row, row after the last, their bytes, and their offsets in these
    bytes. NULL is read as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: maximal runs of word bytes within a row."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inside = WORD_BYTE[data]
    edges = offsets[(offsets < len(data))]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Case-insensitive hash and row of every word."""
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(FOLDED_VALUES[data], starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``width`` words inside one row. A row
    with fewer words has one shingle made of all of them."""
    if not len(words):
        return words, np.zeros(0, np.int64)
    counts = np.bincount(rows)
    first = np.cumsum(counts) - counts
    total = np.maximum(counts - width + 1, np.minimum(counts, 1))
    starts = np.arange(total.sum()) + np.repeat(first - (np.cumsum(total) - total), total)
    ends = np.minimum(starts + width, np.repeat(first + counts, total))
    return span_hashes(words, starts, ends), starts


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """A file that only the driver needs to reach, such as a tokenizer, for all tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
