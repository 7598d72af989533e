"""Document quality from a factorisation machine.

Features are hashed words (weighted by their share of the text), statistics of the
text's structure, and the declared length. The machine weighs each feature and each
pair of features; a pair's weight is the inner product of two short vectors, and the sum
over all pairs comes from sums and sums of squares, in time linear in the features.

Scoring runs over Arrow batches. NULL counts as an empty text; it has structure
features only and gets a score like any other text. A missing declared length is read
as 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.llm.kernels import FOLDED_VALUES, WORD_BYTE, span_hashes, text_chunks, word_spans
from loamlens.llm.toxicity import held_out

WORD_BUCKETS = 1 << 14
STRUCTURE = (
    "bias", "upper", "digit", "mark", "space", "line", "wide", "word length", "long words", "distinct words",
    "repeated pairs", "bytes", "declared length", "marks without space", "one-letter words", "commonest word",
)


def features(
    data: np.ndarray, offsets: np.ndarray, declared: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word buckets of every text (row, bucket, weight) and its structure."""
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(FOLDED_VALUES[data], starts, ends)
    count = np.maximum(np.bincount(rows, minlength=n), 1)
    lengths = ends - starts
    keys, often = np.unique(rows * WORD_BUCKETS + (words >> np.uint64(50)).astype(np.int64), return_counts=True)
    of, bucket = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    pairs = (words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(24)
    inside = rows[1:] == rows[:-1]
    pairs = np.unique((rows[:-1][inside].astype(np.uint64) << np.uint64(40)) | pairs[inside])
    commonest = np.zeros(n)
    np.maximum.at(commonest, of, often / count[of])
    marks = ~WORD_BYTE[data] & (data > 32)
    structure = np.stack(
        [
            np.ones(n),
            3 * share((data >= 65) & (data <= 90)),
            5 * share((data >= 48) & (data <= 57)),
            5 * share(marks),
            3 * share(data == 32),
            20 * share(data == 10),
            share(data >= 128),
            np.bincount(rows, lengths, n) / count / 10,
            np.bincount(rows, lengths > 12, n) / count * 3,
            np.bincount(of, minlength=n) / count,
            1 - np.bincount((pairs >> np.uint64(40)).astype(np.int64), minlength=n) / np.maximum(count - 1, 1),
            np.log1p(size) / 10,
            np.log1p(np.maximum(declared, 0)) / 10,
            10 * share(marks & np.append(marks[1:], False)),
            np.bincount(rows, lengths == 1, n) / count * 3,
            commonest,
        ],
        axis=1,
    )
    return of, bucket, np.sqrt(often / count[of]), structure


@dataclass(frozen=True)
class FactorisationMachine:
    """Linear weights and factor vectors of all features, structure features first."""

    weights: np.ndarray
    factors: np.ndarray

    def margins(self, of: np.ndarray, bucket: np.ndarray, weight: np.ndarray, structure: np.ndarray) -> np.ndarray:
        """Log odds of each text: linear terms plus half of (squared sums - sums of squares)."""
        n, m = structure.shape
        linear = structure @ self.weights[:m] + np.bincount(of, weight * self.weights[m + bucket], n)
        for column in self.factors.T:
            v = weight * column[m + bucket]
            sums = structure @ column[:m] + np.bincount(of, v, n)
            linear += (sums**2 - (structure**2) @ (column[:m] ** 2) - np.bincount(of, v * v, n)) / 2
        return linear


def fit(
    of: np.ndarray, bucket: np.ndarray, weight: np.ndarray, structure: np.ndarray, label: np.ndarray,
    rank: int = 4, epochs: int = 15, rate: float = 0.05, ridge: float = 1e-4, seed: int = 0,
) -> FactorisationMachine:
    """Train by Adagrad on shuffled batches of texts. ``of`` must be sorted."""
    n, m = structure.shape
    random = np.random.default_rng(seed)
    table = np.concatenate([np.zeros((m + WORD_BUCKETS, 1)), random.normal(0, 0.02, (m + WORD_BUCKETS, rank))], 1)
    history = np.full_like(table, 1e-6)
    bounds = np.searchsorted(of, np.arange(n + 1))
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(n), max(1, n // 128)):
            sizes = bounds[chosen + 1] - bounds[chosen]
            at = np.repeat(bounds[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row = np.concatenate([np.repeat(np.arange(len(chosen)), sizes), np.repeat(np.arange(len(chosen)), m)])
            feature = np.concatenate([m + bucket[at], np.tile(np.arange(m), len(chosen))])
            x = np.concatenate([weight[at], structure[chosen].ravel()])
            used, feature = np.unique(feature, return_inverse=True)
            own = table[used]
            v = own[feature, 1:] * x[:, None]
            sums = np.stack([np.bincount(row, v[:, f], len(chosen)) for f in range(rank)], 1)
            squares = np.bincount(row, (v * v).sum(1), len(chosen))
            margin = np.bincount(row, own[feature, 0] * x, len(chosen)) + ((sums**2).sum(1) - squares) / 2
            slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[chosen]) / len(chosen)
            each = (slope[row] * x)[:, None]
            parts = np.concatenate([each, each * (sums[row] - v)], 1)
            gradient = np.stack([np.bincount(feature, parts[:, f], len(used)) for f in range(rank + 1)], 1) + ridge * own / len(chosen)
            history[used] += gradient**2
            table[used] = own - rate * gradient / np.sqrt(history[used])
    return FactorisationMachine(table[:, 0].copy(), table[:, 1:].copy())


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[int, int, tuple]]:
    """Features of about a megabyte of texts at a time; columns: text, declared length."""
    declared = pc.fill_null(batch.column(1).cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False)
    for low, high, data, offsets in text_chunks(batch.column(0)):
        yield low, high, features(data, offsets, declared[low:high])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, (of, bucket, weight, structure) in _batches(batch):
            cuts = np.searchsorted(of, np.arange(high - low + 1))
            parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pydict(
                {
                    "label": batch.column(2).slice(low, high - low),
                    "bucket": pa.array([bucket[p].astype(np.int16).tobytes() for p in parts], pa.binary()),
                    "weight": pa.array([weight[p].astype(np.float32).tobytes() for p in parts], pa.binary()),
                    "structure": pa.array([s.tobytes() for s in structure], pa.binary()),
                }
            )


def learn_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", length: str = "n_chars",
    label: str = "quality", sample: int = 6_000,
) -> FactorisationMachine:
    """Fit a machine to the labelled documents.

    Uses at most ``sample`` labelled rows, chosen by a hash of their id; only their
    features reach the driver. Without labelled rows every text scores one half.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(length).alias("length")).join(chosen, "doc_id")
    found: pd.DataFrame = (
        rows.select("text", "length", "label")
        .mapInArrow(_feature_rows, "label int, bucket binary, weight binary, structure binary")
        .toPandas()
    )
    if not len(found):
        size = len(STRUCTURE) + WORD_BUCKETS
        return FactorisationMachine(np.zeros(size), np.zeros((size, 1)))
    bucket, weight = b"".join(found["bucket"]), b"".join(found["weight"])
    return fit(
        np.repeat(np.arange(len(found)), found["bucket"].map(len).to_numpy() // 2),
        np.frombuffer(bucket, np.int16).astype(np.int64),
        np.frombuffer(weight, np.float32).astype(float),
        np.frombuffer(b"".join(found["structure"])).reshape(len(found), -1),
        found["label"].to_numpy(float),
    )


def score_quality(
    docs: DataFrame, machine: FactorisationMachine, doc_id: str = "doc_id", text: str = "text", length: str = "n_chars"
) -> DataFrame:
    """Per document: doc_id, and score, the probability that its quality is high."""
    shared = docs.sparkSession.sparkContext.broadcast((machine.weights, machine.factors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = FactorisationMachine(*shared.value)
        for batch in batches:
            for low, high, found in _batches(batch):
                score = 1 / (1 + np.exp(-np.clip(own.margins(*found), -30, 30)))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(2).slice(low, high - low), "score": pa.array(score)})

    return docs.select(text, length, doc_id).mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every stored document, learned on two thirds of the labels."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet").where(~held_out("doc_id", 3, 1))
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
