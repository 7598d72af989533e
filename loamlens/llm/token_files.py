"""Token files: whole documents as packed token ids, in the order of their ids.

Ids are packed into 64-bit words (Simple-8b). The top four bits of a word select how many
equally wide values its other 60 bits hold: 60 of one bit, 30 of two, ... one of 60, or a
run of 120 zeros. The last selector is an escape: its word holds the place of a value too
wide for 60 bits, which is stored whole behind the document's packed words. Every 240 ids
start a new block at a word of their own, and the offsets of these words are kept, so any
part of a document is decoded without the rest and all words are decoded at once.

A file is a Parquet file with one row per document, so Spark's writers replace what a lost
executor left behind. The files follow each other in the order of document ids; ``first``
counts the ids before a document in its own file, and the places of the files in the whole
stream follow from their sizes.

NULL and empty texts hold only the end id. Rows that repeat an id are all kept, side by
side. Rows without an id come first. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loamlens.llm.kernels import BYTE_VALUES, broadcast_file, span_hashes, text_chunks
from loamlens.llm.pieces import ragged
from loamlens.session import fresh_dir

BLOCK = 240
SPACE = 32
# Values per word and bits per value of each selector; the last one is the escape.
COUNTS = np.array([120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 15


def pack(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack many runs of unsigned 64-bit values, ``sizes`` values each.

    Returns the words of all runs, the words per run, the offset of each block's first word
    in its run (the number of packed words comes last), and the offsets per run.
    """
    values = values.astype(np.uint64)
    blocks = -(-sizes // BLOCK)
    run = np.repeat(np.arange(len(sizes)), blocks)
    inside = ragged(np.zeros(len(sizes), np.int64), blocks) * BLOCK
    starts = (np.cumsum(sizes) - sizes)[run] + inside
    lengths = np.minimum(sizes[run] - inside, BLOCK)

    bits = np.zeros(len(values), np.uint8)
    for width in WIDTHS[:ESCAPE]:
        bits += values >> np.uint64(width) > 0
    # bits is now the rank of the narrowest selector that holds the value: 0 for zero.
    left = np.repeat(lengths, lengths) - ragged(np.zeros(len(lengths), np.int64), lengths)
    chosen = np.full(len(values), ESCAPE, np.uint8)
    widest, reach = bits.copy(), 1  # over the next ``reach`` values
    for selector in range(ESCAPE - 1, -1, -1):
        count = COUNTS[selector]
        while reach < count:
            step = min(reach, count - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        chosen[(widest <= selector) & (left >= count)] = selector

    # All blocks take their next word together.
    at, end, block = starts.copy(), starts + lengths, np.arange(len(starts))
    heads, owners = [], []
    while len(at):
        heads.append(at)
        owners.append(block)
        at = at + COUNTS[chosen[at]]
        more = at < end[block]
        at, block = at[more], block[more]
    head = np.concatenate([*heads, np.zeros(0, np.int64)])
    owner = np.concatenate([*owners, np.zeros(0, np.int64)])
    order = np.argsort(head, kind="stable")
    head, owner = head[order], owner[order]

    selector = chosen[head].astype(np.int64)
    words = selector.astype(np.uint64) << np.uint64(60)
    for k in range(COUNTS[1]):
        some = np.flatnonzero((COUNTS[selector] > k) & (WIDTHS[selector] > 0) & (selector != ESCAPE))
        if not len(some):
            break
        words[some] |= values[head[some] + k] << (WIDTHS[selector[some]] * k).astype(np.uint64)

    per_block = np.bincount(owner, minlength=len(starts))
    packed = np.bincount(run, per_block, len(sizes)).astype(np.int64)
    offsets = np.cumsum(per_block) - per_block - (np.cumsum(packed) - packed)[run]
    escaped = np.flatnonzero(selector == ESCAPE)
    of = run[owner[escaped]]
    extra = np.bincount(of, minlength=len(sizes))
    words[escaped] |= (packed[of] + np.arange(len(of)) - (np.cumsum(extra) - extra)[of]).astype(np.uint64)
    if len(escaped):
        words = np.insert(words, np.cumsum(packed)[of], values[head[escaped]])
    return words, packed + extra, np.insert(offsets, np.cumsum(blocks), packed), blocks + 1


def unpack(words: np.ndarray, whole: np.ndarray | None = None) -> np.ndarray:
    """The values of packed words. ``whole`` holds all words of the document, which escaped
    values need; by default ``words`` itself."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts, widths = COUNTS[selector], WIDTHS[selector]
    payload = np.repeat(words & np.uint64((1 << 60) - 1), counts)
    width = np.repeat(widths, counts)
    shift = width * ragged(np.zeros(len(words), np.int64), counts)
    values = (payload >> shift.astype(np.uint64)) & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))
    escaped = np.repeat(selector == ESCAPE, counts)
    if escaped.any():
        values[escaped] = (words if whole is None else whole)[values[escaped].astype(np.int64)]
    return values


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of ``sizes`` values each: bytes if ``kind`` is binary, else a list column."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    if kind == pa.binary():
        return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(ends * 8), pa.py_buffer(values.tobytes())])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind.value_type))


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of the stretches of text that are tokenized independently.

    A token never holds a visible character and a space after it, so texts are cut before
    such spaces. Places behind characters that might be white space themselves (they
    share their first byte) are left alone.
    """
    space = np.flatnonzero(data == SPACE)
    space = space[space > 2]
    last, second, third = data[space - 1], data[space - 2], data[space - 3]
    visible = (last > 32) & (last < 127)
    wide = (last >= 128) & (second != 0xC2) & ((second < 128) | (third < 0xE1) | (third > 0xE3))
    opens = np.zeros(len(data), bool)
    opens[space[visible | wide]] = True
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(offsets, starts, "right") - 1


class UnitCoder:
    """Tokenizes each distinct unit of text once and remembers its ids.

    ``most`` bounds the units remembered; beyond it the memory starts afresh.
    """

    def __init__(self, tokenizer_json: bytes, most: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
        names = self.tokenizer.get_vocab()
        # The tokenizer writes each byte as one character.
        self.widths = np.zeros(max(names.values()) + 1, np.int64)
        self.widths[list(names.values())] = [len(name) for name in names]
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units one after the other, and their number per unit."""
        hashes = span_hashes(BYTE_VALUES[data], starts, ends)
        if len(self.known) > self.most:
            self._forget()
        distinct, some, unit = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = np.ones(len(distinct), bool) if not len(self.known) else self.known[place] != distinct
        if new.any():
            self._learn(distinct[new], data, starts[some[new]], ends[some[new]])
        place = np.searchsorted(self.known, distinct)[unit]
        sizes = self.sizes[place]
        return self.ids[ragged(self.first[place], sizes)], sizes

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        # Units that begin with a space are tokenized many at a time, the others alone.
        order = np.argsort(data[starts] != SPACE, kind="stable")
        hashes, sizes = hashes[order], (ends - starts)[order]
        raw = data[ragged(starts[order], sizes)].tobytes()
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        alone = int((data[starts] == SPACE).sum())
        cuts = np.unique(np.concatenate([np.arange(0, alone, 512), np.arange(alone, len(hashes) + 1)]))
        cuts = bounds[cuts].tolist()
        texts = [raw[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(itertools.chain.from_iterable(found), np.int32, sum(map(len, found)))
        begins = np.cumsum(self.widths[ids]) - self.widths[ids]
        first = np.searchsorted(begins, bounds)
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.first = np.insert(self.first, at, first[:-1][order] + len(self.ids))
        self.sizes = np.insert(self.sizes, at, np.diff(first)[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.ids = np.concatenate([self.ids, ids])


@functools.lru_cache(1)
def unit_coder(tokenizer_json: bytes) -> UnitCoder:
    """A worker's coder, kept from task to task."""
    return UnitCoder(tokenizer_json)


def tokenize(coder: UnitCoder, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, each with its end id, and their numbers."""
    texts = len(offsets) - 1
    if not len(data):
        return np.full(texts, end_id), np.ones(texts, np.int64)
    starts, ends, rows = _units(data, offsets)
    ids, sizes = coder.encode(data, starts, ends)
    counts = np.bincount(rows, sizes, texts).astype(np.int64)
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def _pack_texts(tokenizer_json, end_id: int, chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = unit_coder(tokenizer_json.value)
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1), chunk_bytes):
                tokens, counts = tokenize(coder, data, offsets, end_id)
                words, per_text, blocks, per_blocks = pack(tokens, counts)
                first = before + np.cumsum(counts) - counts
                before += len(tokens)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0).slice(low, high - low),
                        "file": pa.array(np.full(high - low, file, np.int32)),
                        "first": pa.array(first),
                        "n_tokens": pa.array(counts),
                        "words": _lists(words, per_text, pa.binary()),
                        "blocks": _lists(blocks, per_blocks, pa.list_(pa.int32())),
                    }
                )

    return run


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = 1 << 21,
) -> None:
    """Tokenize ``docs``, end each with ``end_id``, and write them to ``folder`` in the order of ids.

    Texts are sorted before they are tokenized, so that ids go straight to their files.
    Workers hold ``chunk_bytes`` of text at a time, and at least one document.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    coded = _pack_texts(broadcast_file(docs.sparkSession, tokenizer_file), end_id, chunk_bytes)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = f"doc_id {kind}, file int, first bigint, n_tokens bigint, words binary, blocks array<int>"
    rows.mapInArrow(coded, columns).write.parquet(folder)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = []
        for words, blocks in zip(batch.column("words"), batch.column("blocks")):
            whole = np.frombuffer(words.as_buffer(), np.uint64)
            tokens.append(unpack(whole[: blocks[-1].as_py()], whole).astype("<u4"))
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "file": batch.column("file"),
                "first": batch.column("first"),
                "n_tokens": pa.array([len(t) for t in tokens], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(t) for t in tokens], pa.int64()),
                "tokens": pa.array(tokens, pa.list_(pa.uint32())).cast(pa.list_(pa.int64())),
            }
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian 32-bit integers) and tokens."""
    stored = spark.read.parquet(folder)
    kind = stored.schema["doc_id"].dataType.simpleString()
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    ahead = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("before"))
    rows = stored.mapInArrow(
        _read_back, f"doc_id {kind}, file int, first bigint, n_tokens bigint, ids_crc32 bigint, tokens array<bigint>"
    )
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", "tokens"
    )


def token_stream(spark: SparkSession, location: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Place, number and checksum of every stored document's ids in new token files."""
    folder = fresh_dir(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{location}/documents.parquet"), folder, tokenizer_file, end_id)
    return read_token_files(spark, folder).drop("tokens")
