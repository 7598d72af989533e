"""Removal of passages that an earlier document holds, to the byte.

Every position of every text starts a string of ``length`` bytes; a string that also
starts in a document with a smaller id is removed wherever it covers text. Strings are
ranked by prefix doubling: ranks of half the length are paired with the rank half a
length further on, and positions whose rank is unique drop out before.

The first ranking looks at sampled positions only. Of all half-length strings inside one
full-length string, the one with the smallest hash is its anchor. Equal strings have equal
anchors, so a string whose anchor occurs in one document only is unique. Neighbouring
strings mostly share an anchor and form a run. Three rankings follow each other:

1. anchors: runs with an anchor of their own drop out;
2. whole runs: a run that an earlier document holds is removed as a whole. A first
   occurrence drops out too, unless other runs share its anchor;
3. the single strings of the runs that are left.

Documents are dealt into blocks of bounded size by ranges of their id, packed and stored
once. A block sends each distinct rank once, so a passage that many documents share stays
small, and gets one byte back for it. After the first ranking only the stretches of text
around undecided runs move on.

NULL and texts below ``length`` bytes lose nothing. Texts with equal ids do not remove
each other's passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.llm.kernels import BYTE_VALUES, mix, span_hashes, text_chunks
from loamlens.llm.pieces import ragged
from loamlens.session import fresh_dir

BLOCK_BYTES = 16 << 20
EARLIER, ELSEWHERE, CONTESTED = 1, 2, 4


def _half_ranks(data: np.ndarray, half: int) -> np.ndarray:
    """Rank (a hash) of the ``half`` bytes from each position."""
    at = np.arange(max(len(data) - half + 1, 0))
    return span_hashes(BYTE_VALUES[data], at, at + half)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, number of strings and anchor of each run of strings with one anchor."""
    half = length // 2
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    low = (_half_ranks(data, half) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data) - half + 1, dtype=np.uint64)
    width, wanted = 1, length - half + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    per_text = np.maximum(np.diff(offsets) - length + 1, 0)
    at = ragged(offsets[:-1], per_text)
    anchor = anchor[at]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1))[: len(at)])
    return at[first], np.diff(np.append(first, len(at))), anchor[first]


class _Block:
    """The texts of a block and their runs that are still undecided."""

    def __init__(self, table: pa.Table, length: int):
        if "packed" in table.column_names:
            table = pa.concat_tables([pa.ipc.open_stream(p.as_buffer()).read_all() for p in table["packed"]]).sort_by("doc_id")
        self.ids, self.length = table["doc_id"].to_numpy(), length
        self.texts = table["text"].combine_chunks() if len(table) else pa.array([], pa.binary())
        self.begins = table["begin"].to_numpy().astype(np.int64) if "begin" in table.column_names else np.zeros(len(table), np.int64)
        if "runs" in table.column_names:
            runs = [np.frombuffer(r.as_buffer(), np.int32).reshape(-1, 3).T for r in table["runs"]]
            self.sizes = np.array([r.shape[1] for r in runs], np.int64)
            self.runs = np.concatenate(runs, 1).astype(np.int64) if runs else np.zeros((3, 0), np.int64)
        else:
            self.sizes, parts = np.zeros(len(table), np.int64), [np.zeros((3, 0), np.int64)]
            for low, high, data, offsets in text_chunks(self.texts):
                runs = np.stack(_runs(data, offsets, length))
                owner = np.searchsorted(offsets, runs[0], "right") - 1
                self.sizes[low:high] = np.bincount(owner, minlength=high - low)
                runs[::2] -= offsets[owner]
                parts.append(runs)
            self.runs = np.concatenate(parts, 1)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def _each_chunk(self, ranks: Callable) -> np.ndarray:
        cuts, out = np.concatenate([[0], np.cumsum(self.sizes)]), []
        for low, high, data, offsets in text_chunks(self.texts):
            part = slice(cuts[low], cuts[high])
            begin = offsets[self.owner[part] - low]
            out.append(ranks(data, self.runs[0, part] + begin, self.runs[1, part], self.runs[2, part] + begin))
        return np.concatenate(out) if out else np.zeros(0, np.uint64)

    def anchors(self) -> np.ndarray:
        half = self.length // 2
        return self._each_chunk(lambda data, at, n, anchor: span_hashes(BYTE_VALUES[data], anchor, anchor + half))

    def whole_runs(self) -> np.ndarray:
        return self._each_chunk(lambda data, at, n, anchor: span_hashes(BYTE_VALUES[data], at, at + n - 1 + self.length))

    def strings(self) -> np.ndarray:
        """Ranks of all single strings: pairs of half-length ranks."""

        def ranks(data: np.ndarray, at: np.ndarray, n: np.ndarray, anchor: np.ndarray) -> np.ndarray:
            half, each = _half_ranks(data, self.length // 2), ragged(at, n)
            return mix(half[each] * np.uint64(0x9E3779B97F4A7C15) + half[each + self.length - self.length // 2])

        return self._each_chunk(ranks)

    def questions(self, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct ranks of this block (and second ranks, if runs are ranked); for each run
        or string its question; and whether this block itself holds an earlier one."""
        first = self.strings() if step == 3 else self.anchors()
        second = self.whole_runs() if step == 2 else np.zeros(0, np.uint64)
        ids = self.ids[self.owner if step < 3 else np.repeat(self.owner, self.runs[1])]
        order = np.lexsort((ids, second, first)) if step == 2 else np.lexsort((ids, first))
        changed = first[order][1:] != first[order][:-1]
        if step == 2:
            changed |= second[order][1:] != second[order][:-1]
        begins = np.flatnonzero(np.append(True, changed)[: len(order)])
        question = np.empty(len(order), np.int64)
        question[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))
        least = ids[order][begins]
        rows = [first[order][begins]]
        if step == 2:
            rows.append(second[order][begins])
        here = ids > least[question]
        if step == 1:  # an anchor in two texts of the block is repeated for both
            here = (np.bincount(question[here], minlength=len(begins)) > 0)[question]
        return np.stack(rows), question, here


def _judge(key: tuple, table: pa.Table) -> pa.Table:
    """Compare the ranks that all blocks sent to one bucket; one byte for each."""
    parts = [np.frombuffer(r.as_buffer(), np.uint64).reshape(w.as_py(), -1) for r, w in zip(table["ranks"], table["width"])]
    sizes, ranks = [p.shape[1] for p in parts], np.concatenate(parts, 1)
    first, second, block = ranks[0], ranks[-1], np.repeat(table["block"].to_numpy(), sizes)
    order = np.lexsort((block, second, first) if len(ranks) > 1 else (block, first))
    first, second, block = first[order], second[order], block[order]
    other = first[1:] != first[:-1]
    begins = np.flatnonzero(np.append(True, other | (second[1:] != second[:-1])))
    counts = np.diff(np.append(begins, len(order)))
    kinds = np.unique(np.concatenate([[0], np.cumsum(other)])[begins], return_counts=True)[1]
    answer = np.where(block > np.repeat(block[begins], counts), EARLIER, 0) | np.where(np.repeat(counts, counts) > 1, ELSEWHERE, 0)
    answer |= np.where(np.repeat(np.repeat(kinds, kinds), counts) > 1, CONTESTED, 0)
    out = np.empty(len(order), np.uint8)
    out[order] = answer
    answers = pa.array([a.tobytes() for a in np.split(out, np.cumsum(sizes)[:-1])], pa.binary())
    return pa.table({"block": table["block"], "bucket": table["bucket"], "answers": answers})


def _stretches(block: _Block, keep: np.ndarray) -> list[tuple]:
    """The parts of the texts around the runs to keep: id, begin, text and its runs."""
    (at, n, anchor), owner = block.runs[:, keep], block.owner[keep]
    if not len(at):
        return []
    end = at + n - 1 + block.length
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (at[1:] > end[:-1])))
    last = np.append(first[1:], len(at)) - 1
    out = []
    for a, b in zip(first, last + 1):
        runs = np.stack([at[a:b] - at[a], n[a:b], anchor[a:b] - at[a]], 1).astype(np.int32)
        text = block.texts[int(owner[a])].as_buffer()[int(at[a]) : int(end[b - 1])]
        out.append((int(block.ids[owner[a]]), int(block.begins[owner[a]] + at[a]), text.to_pybytes(), runs.tobytes(), None))
    return out


def _ranked(blocks: DataFrame, step: int, length: int, buckets: int) -> DataFrame:
    """One ranking: blocks ask, buckets of ranks judge, blocks apply the answers.

    Returns undecided stretches (with runs) and removed spans (without).
    """

    def dealt(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = (mix(rows[0]) % np.uint64(buckets)).astype(np.int64)
        return np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        rows, _, _ = _Block(table, length).questions(step)
        order, counts = dealt(rows)
        used, rows = np.flatnonzero(counts), rows[:, order]
        cuts = np.concatenate([[0], np.cumsum(counts)])
        return pa.table(
            {
                "block": pa.array(np.full(len(used), key[0].as_py()), pa.int32()),
                "bucket": pa.array(used, pa.int32()),
                "width": pa.array(np.full(len(used), len(rows)), pa.int32()),
                "ranks": pa.array([rows[:, cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()),
            }
        )

    def apply(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length)
        rows, question, here = block.questions(step)
        order, _ = dealt(rows)
        answer = np.empty(len(order), np.uint8)
        answer[order] = np.frombuffer(b"".join(answers.sort_by("bucket")["answers"].to_pylist()), np.uint8)
        answer = answer[question]
        at, n, _ = block.runs
        owner = block.owner
        if step == 3:
            at, owner, n = ragged(at, n), np.repeat(owner, n), np.ones(len(answer), np.int64)
        gone = np.zeros(len(answer), bool) if step == 1 else here | ((answer & EARLIER) > 0)
        out = []
        if step < 3:
            out = _stretches(block, here | ((answer & ELSEWHERE) > 0) if step == 1 else ~gone & ((answer & CONTESTED) > 0))
        owner, spans = owner[gone], np.stack([at, at + n - 1 + length], 1)[gone] + block.begins[owner[gone], None]
        cuts = np.searchsorted(owner, np.arange(len(block.ids) + 1))
        for i in np.unique(owner):
            out.append((int(block.ids[i]), 0, b"", None, spans[cuts[i] : cuts[i + 1]].astype(np.int32).tobytes()))
        kinds = {"doc_id": pa.int64(), "begin": pa.int32(), "text": pa.binary(), "runs": pa.binary(), "spans": pa.binary()}
        columns = {name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(kinds.items())}
        return pa.table({"block": pa.array(np.full(len(out), key[0].as_py()), pa.int32()), **columns})

    asked = blocks.groupBy("block").applyInArrow(ask, "block int, bucket int, width int, ranks binary")
    judged = asked.groupBy("bucket").applyInArrow(_judge, "block int, bucket int, answers binary")
    return (
        blocks.groupBy("block")
        .cogroup(judged.groupBy("block"))
        .applyInArrow(apply, "block int, doc_id bigint, begin int, text binary, runs binary, spans binary")
    )


def _cut(key: tuple, packed: pa.Table, found: pa.Table) -> pa.Table:
    """Merge the spans of each text and drop the bytes under them."""
    spans: dict[int, list[bytes]] = {}
    for doc_id, part in zip(found["doc_id"].to_pylist(), found["spans"].to_pylist()):
        spans.setdefault(doc_id, []).append(part)
    ids, texts, removed = [], [], []
    for part in packed["packed"]:
        table = pa.ipc.open_stream(part.as_buffer()).read_all()
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
            if doc_id in spans:
                data = np.frombuffer(text.as_buffer(), np.uint8)
                starts, ends = np.frombuffer(b"".join(spans[doc_id]), np.int32).reshape(-1, 2).T
                n = len(data) + 1
                covered = np.cumsum(np.bincount(starts, minlength=n)[:n] - np.bincount(ends, minlength=n)[:n]) > 0
                edges = np.flatnonzero(np.diff(np.append(False, covered)))
                ids.append(doc_id)
                texts.append(data[~covered[:-1]].tobytes())
                removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.binary()), "removed": pa.array(removed, kind)})


def _pack(bounds):
    """Deal the texts of each batch to their blocks, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            ids = batch.column(0).fill_null(np.iinfo(np.int64).max)
            batch = pa.RecordBatch.from_pydict({"doc_id": ids, "text": batch.column(1)})
            block = np.searchsorted(bounds.value, ids.to_numpy())
            used, packed = np.unique(block), []
            for b in used:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                    stream.write_batch(batch.take(pa.array(np.flatnonzero(block == b))))
                packed.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_pydict({"block": pa.array(used, pa.int32()), "packed": pa.array(packed, pa.binary())})

    return run


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut every string of ``length`` bytes that a document with a smaller id holds.

    Returns the documents that lose something: doc_id, text (the bytes that are left,
    which may begin or end inside a character) and removed (start and end of each removed
    stretch, in bytes of the original). All other documents keep their whole text. Ids are
    whole numbers; NULL ids come last.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "passages")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.encode(text, "utf-8").alias("text"))
    rows = rows.where(F.octet_length("text") >= length)
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    blocks = int(total // BLOCK_BYTES) + 1
    ids, shares = docs.select(F.col(doc_id).cast("long").alias("id")), [i / blocks for i in range(1, blocks)]
    bounds = ids.approxQuantile("id", shares, 0.1 / blocks) if shares else []
    bounds = spark.sparkContext.broadcast(np.unique(np.array(bounds, np.int64)))

    # Bucketed by block, the texts need no further shuffle in any of the steps.
    table = f"passages_{folder[-32:]}"
    packed = rows.mapInArrow(_pack(bounds), "block int, packed binary").repartition(blocks, "block")
    packed.write.bucketBy(blocks, "block").option("path", f"{folder}/texts").option("compression", "none").saveAsTable(table)
    texts = state = spark.table(table)
    for step in (1, 2, 3):
        _ranked(state, step, length, blocks).write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}").where("runs is not null").drop("spans")
    spans = spark.read.parquet(f"{folder}/2", f"{folder}/3").where("spans is not null").select("block", "doc_id", "spans")
    return (
        texts.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(_cut, "doc_id bigint, text binary, removed array<struct<start:int,end:int>>")
    )


def unrepeated_documents(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every stored document without the passages of earlier ones."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    body = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("whole"))
    cut = remove_repeated_passages(docs).select(
        "doc_id",
        F.octet_length("text").alias("left"),
        F.size("removed").cast("long").alias("spans"),
        F.sha2("text", 256).alias("rest"),
    )
    return whole.join(cut.dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept_sha256"),
    )
