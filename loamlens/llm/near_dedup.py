"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of shingles (runs of five words). A shingle's weight is
its frequency in the document times the rarity of its words in the corpus. Improved
consistent weighted sampling draws samples on which two documents agree with a
probability equal to their weighted Jaccard similarity. Samples are grouped in bands;
documents that share a band are candidates, and the similarity of their texts decides.

Large groups of near copies never produce all their pairs. Texts with the same words are reduced to
one before sampling. In a band's bucket each document is compared with the first
document, and documents that this leaves in different groups are compared with their
neighbours in the order of their other bands. Groups are connected components.

Buckets that still hold several groups, such as texts made from one template, are looked
at by shingle. Two similar texts share one of their rarest shingles, in an order that is
the same for all texts. Among the texts that share such a shingle, each is compared with
the one that has the least text of its own, which is closest to a common template, and
with its neighbours. Two texts that alone share an edit always meet, and the comparisons
grow with the texts, not with their pairs.

Texts edited in the same places with different words share no rare shingle, but they lack
the same part of the template. What each text lacks of its centre is therefore sampled in
bands too. Texts of one template may be barely more alike than the rest of their family,
while the parts that they lack have either much in common or next to nothing.

A document without words (NULL or empty text) is a group of its own. Rows that repeat
an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.llm.components import components
from loamlens.llm.kernels import mix, shingle_hashes, span_hashes, text_chunks, word_hashes
from loamlens.operators.maintenance import consecutive_ids
from loamlens.session import fresh_dir

WIDTH = 5
BANDS, ROWS = 14, 4
WORD_BUCKETS = 1 << 16
GAP_BANDS, GAP_ROWS = 20, 3
SHINGLE_BITS = 18
# How far a word's rarity can move its weight. Text shared by a large group of near
# copies is common by that fact alone; unbounded weights would let the few edited words
# outweigh it and split the group.
RARITY = 0.25


def _gamma_quantiles(n: int) -> np.ndarray:
    """n equally likely values of the Gamma(2, 1) distribution."""
    x = np.geomspace(1e-5, 60, 200_000)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word bucket, summed over the task."""
    total = np.zeros(WORD_BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            words, rows = word_hashes(data, offsets)
            seen = np.unique(rows * WORD_BUCKETS + (words >> np.uint64(48)).astype(np.int64))
            total += np.bincount(seen % WORD_BUCKETS, minlength=WORD_BUCKETS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})


def word_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Thousandths of full weight for each of the 65,536 word buckets, from the number of
    documents that hold such words."""
    counts = docs.select(text).mapInArrow(_word_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()
    n = max(docs.count(), 2)
    rarity = np.full(WORD_BUCKETS, 1000, np.int64)
    share = np.clip(np.log(n / counts["n"].to_numpy(float)) / np.log(n), 0, 1)
    rarity[counts["bucket"]] = np.round(1000 * (1 - RARITY + RARITY * share))
    return rarity


def weighted_shingles(words: np.ndarray, rows: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: hash, weight and row, ordered by row and hash."""
    shingles, starts = shingle_hashes(words, rows, WIDTH)
    rows = rows[starts]
    sums = np.concatenate([[0], np.cumsum(rarity[(words >> np.uint64(48)).astype(np.int64)])])
    ends = np.minimum(starts + WIDTH, len(words))
    short = np.flatnonzero(np.append(rows[1:] != rows[:-1], True) & np.append(True, rows[1:] != rows[:-1]))
    ends[short] = np.append(starts[1:], len(words))[short]  # a row's only shingle may have fewer words
    rare = (sums[ends] - sums[starts]) / (1000 * np.maximum(ends - starts, 1))
    order = np.lexsort((shingles, rows))
    shingles, rows, rare = shingles[order], rows[order], rare[order]
    first = np.flatnonzero(np.append(True, (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)])
    often = np.diff(np.append(first, len(rows)))
    return shingles[first], (1 + np.log(often)) * rare[first], rows[first]


def _samples(shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of BANDS * ROWS samples per document (shingles[bounds[i]:bounds[i+1]]).

    The smallest value of a sample is drawn from the shingle and its weight step alone,
    so it stands for both.
    """
    steps, scores = _gamma_quantiles(1 << 12).astype(np.float32), np.log(_gamma_quantiles(1 << 16)).astype(np.float32)
    logs = np.log(weights).astype(np.float32)
    out = np.empty((len(bounds), BANDS * ROWS), np.float32)
    for k, factor in enumerate(mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)):
        x = shingles * factor
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        step = steps[x >> np.uint64(52)]
        shift = ((x >> np.uint64(36)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        score = scores[(x >> np.uint64(20)) & np.uint64(0xFFFF)]
        out[:, k] = np.minimum.reduceat(score - step * (np.floor(logs / step + shift) - shift + 1), bounds)
    return out.view(np.int32)


def _sketches(rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in text_chunks(batch.column(1)):
                words, rows = word_hashes(data, offsets)
                if not len(words):
                    continue
                found, starts = np.unique(rows, return_index=True)
                ends = np.append(starts[1:], len(words))
                shingles, weights, of = weighted_shingles(words, rows, rarity.value)
                samples = _samples(shingles, weights, np.searchsorted(of, found))
                bands = samples.reshape(len(found), BANDS, ROWS).astype(np.uint64)
                keys = np.arange(BANDS, dtype=np.uint64)[None, :]
                for i in range(ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0).take(pa.array(found + low)),
                        "words_a": pa.array(span_hashes(words, starts, ends).view(np.int64)),
                        "words_b": pa.array(span_hashes(mix(words), starts, ends).view(np.int64)),
                        "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                        "samples": pa.array([s.tobytes() for s in samples], pa.binary()),
                    }
                )

    return run


def _alike(least: float):
    """Pairs that agree on enough samples to be worth a comparison of their texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[x]), np.int32).reshape(len(batch), -1) for x in ("sa", "sb"))
                yield batch.loc[(a == b).mean(axis=1) >= least, ["a", "b"]]

    return run


def _shingles_of(text: bytes, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of one text, in ascending order, and their weights."""
    data = np.frombuffer(text, np.uint8)
    return weighted_shingles(*word_hashes(data, np.array([0, len(data)])), rarity)[:2]


def _similar(rarity, threshold: float):
    """Pairs whose texts have at least the given Jaccard similarity, weighted or not:
    rare words in the edited places should not part texts that agree elsewhere."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for batch in batches:
            kept = []
            for row in batch.itertuples(index=False):
                if row.b != last:
                    last, known = row.b, _shingles_of(row.tb, rarity.value)
                (ha, wa), (hb, wb) = _shingles_of(row.ta, rarity.value), known
                _, ia, ib = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
                common = np.minimum(wa[ia], wb[ib]).sum()
                weighted = common / (wa.sum() + wb.sum() - common)
                kept.append(max(weighted, len(ia) / (len(ha) + len(hb) - len(ia))) >= threshold)
            yield batch.loc[np.array(kept, bool), ["a", "b"]]

    return run


def _text_shingles(column: pa.Array, rarity: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row of each chunk of a text column, then its shingles, weights and rows."""
    for low, _, data, offsets in text_chunks(column):
        words, rows = word_hashes(data, offsets)
        if len(words):
            yield low, *weighted_shingles(words, rows, rarity)


def _shingle_counts(rarity):
    """Texts per shingle bucket, summed over the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SHINGLE_BITS, np.int64)
        for batch in batches:
            for _, shingles, _, _ in _text_shingles(batch.column(0), rarity.value):
                total += np.bincount((shingles >> np.uint64(64 - SHINGLE_BITS)).astype(np.int64), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    return run


def _rarest(rarity, counts, threshold: float):
    """The shingles of each text that can be the rarest one it shares with a similar text.

    What two texts share lies at or after that shingle in the order of rarity, and is at
    least ``threshold`` of either text, by count or by weight. ``own`` is the number of a
    text's shingles that no other text seems to have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, shingles, weights, rows in _text_shingles(batch.column(2), rarity.value):
                often = counts.value[(shingles >> np.uint64(64 - SHINGLE_BITS)).astype(np.int64)]
                order = np.lexsort((shingles, often, rows))
                shingles, weights = shingles[order], weights[order]
                own = np.bincount(rows, often == 1)
                starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                lengths = np.diff(np.append(starts, len(rows)))
                left = np.zeros(len(rows))
                for sizes in (np.ones(len(rows)), weights):
                    before = np.cumsum(sizes) - sizes
                    whole = np.repeat(np.add.reduceat(sizes, starts), lengths)
                    left = np.maximum(left, 1 - (before - np.repeat(before[starts], lengths)) / whole)
                kept = np.flatnonzero(left >= threshold - 1e-9)
                of = pa.array(rows[kept] + low)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0).take(of),
                        "part": batch.column(1).take(of),
                        "shingle": pa.array(shingles[kept].view(np.int64)),
                        "own": pa.array(own[rows[kept]].astype(np.int32)),
                    }
                )

    return run


def _gap_bands(rarity):
    """Bands of samples from the shingles that a text lacks of its centre (b)."""
    factors = mix(np.arange(1, GAP_BANDS * GAP_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for batch in batches:
            ids, found = [], []
            for row in batch.itertuples(index=False):
                if row.b != last:
                    last, known = row.b, _shingles_of(row.tb, rarity.value)[0]
                gap = np.setdiff1d(known, _shingles_of(row.ta, rarity.value)[0], assume_unique=True)
                if len(gap):
                    least = np.array([mix(gap * factor).min() for factor in factors]).reshape(GAP_BANDS, GAP_ROWS)
                    keys = np.arange(GAP_BANDS, dtype=np.uint64)
                    for i in range(GAP_ROWS):
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, i])
                    ids.append(row.a)
                    found.append(keys.view(np.int64))
            if ids:  # an empty column of lists has no type that Arrow could read
                yield pd.DataFrame({"a": ids, "bands": found})

    return run


def _gap_pairs(texts: DataFrame, centres: DataFrame, rarity, stored) -> DataFrame:
    """Pairs of texts that lack similar parts of one centre (centres: a, b)."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    bodies = texts.select("doc_id", "text")
    both = centres.join(bodies.toDF("a", "ta").hint("merge"), "a").join(bodies.toDF("b", "tb").hint("merge"), "b")
    gaps = stored(both.select("a", "b", "ta", "tb").mapInPandas(_gap_bands(rarity), f"a {kind}, bands array<bigint>"), "gaps")
    around = F.transform(
        F.sequence(F.lit(0), F.lit(GAP_BANDS - 1)),
        lambda i: F.struct(F.get("bands", i).alias("band"), F.get("bands", (i + 1) % GAP_BANDS).alias("next")),
    )
    buckets = gaps.select("a", F.inline(around))
    shared = buckets.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = consecutive_ids(buckets.join(shared, "band"), ["band", "next", "a"], "place")
    following = members.select("band", (F.col("place") - 1).alias("place"), F.col("a").alias("b"))
    beside = members.select("band", "place", "a").join(following, ["band", "place"])
    return members.select("a", "b").union(beside.select("a", "b")).where("a <> b")


def _rare_pairs(texts: DataFrame, rarity, threshold: float, stored) -> DataFrame:
    """Pairs of texts (doc_id, part, text) from different parts that can be similar."""
    spark, kind = texts.sparkSession, texts.schema["doc_id"].dataType.simpleString()
    found = texts.select("text").mapInArrow(_shingle_counts(rarity), "bucket bigint, n bigint")
    found = found.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SHINGLE_BITS, np.int64)
    counts[found["bucket"]] = found["n"]
    rarest = _rarest(rarity, spark.sparkContext.broadcast(counts), threshold)
    rare = stored(texts.mapInArrow(rarest, f"doc_id {kind}, part {kind}, shingle bigint, own int"), "rare-shingles")
    groups = rare.groupBy("shingle").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.min(F.struct("own", "doc_id")).alias("centre")
    )
    groups = groups.where("low <> high").select("shingle", "centre")
    shared = stored(rare.join(groups, "shingle"), "shared-shingles")
    pairs = shared.select(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b")).distinct()
    centres = shared.groupBy(F.col("doc_id").alias("a")).agg(F.min("centre").alias("centre")).select("a", "centre.doc_id")
    placed = consecutive_ids(shared.select("shingle", "own", "doc_id"), ["shingle", "own", "doc_id"], "place")
    following = placed.select("shingle", (F.col("place") - 1).alias("place"), F.col("doc_id").alias("b"))
    beside = placed.withColumnRenamed("doc_id", "a").join(following, ["shingle", "place"]).select("a", "b")
    parts = texts.select("doc_id", "part")
    pairs = pairs.union(beside.distinct()).union(_gap_pairs(texts, centres.toDF("a", "b"), rarity, stored)).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = pairs.join(parts.toDF("a", "part_a"), "a").join(parts.toDF("b", "part_b"), "b").where("part_a <> part_b")
    return stored(pairs.select("a", "b"), "rare-pairs")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Group documents whose weighted Jaccard similarity reaches ``threshold``.

    Returns doc_id and group_id, the smallest doc_id of the group, for every document.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    folder = fresh_dir(spark, "near-duplicates")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rarity = spark.sparkContext.broadcast(word_rarity(docs))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(
        docs.mapInArrow(
            _sketches(rarity), f"doc_id {kind}, words_a bigint, words_b bigint, bands array<bigint>, samples binary"
        ),
        "sketches",
    )
    first = sketches.groupBy("words_a", "words_b").agg(F.min("doc_id").alias("id"))
    texts = stored(
        sketches.join(first.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts"
    )

    # Members of buckets with company, in the order of the bucket's next two bands.
    around = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.struct(
            F.get("bands", i).alias("band"),
            F.get("bands", (i + 1) % BANDS).alias("next"),
            F.get("bands", (i + 2) % BANDS).alias("after"),
        ),
    )
    buckets = texts.select("doc_id", F.inline(around))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = consecutive_ids(buckets.join(shared, "band"), ["band", "next", "after", "doc_id"], "place")
    leaders = members.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    following = members.select(F.col("band"), (F.col("place") - 1).alias("place"), F.col("doc_id").alias("a"))
    neighbours = members.select("band", "place", F.col("doc_id").alias("b")).join(following, ["band", "place"]).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )

    def promising(pairs: DataFrame, name: str) -> DataFrame:
        samples = texts.select("doc_id", "samples")
        pairs = pairs.where("a <> b").distinct()
        pairs = pairs.join(samples.toDF("a", "sa"), "a").join(samples.toDF("b", "sb"), "b")
        return stored(pairs.mapInPandas(_alike(threshold - 0.3), f"a {kind}, b {kind}"), name)

    by_leader, by_neighbour = promising(leaders, "leader-pairs"), promising(neighbours, "neighbour-pairs")
    # The only shuffle of all texts: it keeps those of promising pairs and larger buckets. The merge hint keeps its plan
    # the same at every size.
    ids = by_leader.union(by_neighbour).select(F.explode(F.array("a", "b")).alias("doc_id"))
    ids = ids.union(members.where("n > 2").select("doc_id")).distinct()
    bodies = docs.join(ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    bodies = stored(bodies.select("doc_id", F.encode("text", "utf-8").alias("text")), "promising-texts")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.join(bodies.toDF("a", "ta").hint("merge"), "a").join(bodies.toDF("b", "tb").hint("merge"), "b")
        similar = both.select("a", "b", "ta", "tb").mapInPandas(_similar(rarity, threshold), f"a {kind}, b {kind}")
        return stored(similar, name)

    links = verified(by_leader, "leader-links")
    groups = components(links)
    apart = (
        by_neighbour.join(groups.toDF("a", "a_group"), "a", "left")
        .join(groups.toDF("b", "b_group"), "b", "left")
        .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b"))
        .select("a", "b")
    )
    links = links.union(verified(apart, "neighbour-links"))
    groups = components(links)

    # A bucket's first document has met all others; these may not have met each other.
    others = members.where("n > 2 and doc_id <> leader").join(groups.toDF("doc_id", "component"), "doc_id", "left")
    others = others.select("band", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    mixed = others.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    unsettled = others.join(mixed, "band", "left_semi").select("doc_id", "part").distinct()
    unsettled = stored(unsettled.join(bodies.hint("merge"), "doc_id").select("doc_id", "part", "text"), "unsettled-texts")
    groups = components(links.union(verified(_rare_pairs(unsettled, rarity, threshold, stored), "rare-links")))

    same = sketches.select("doc_id", "words_a", "words_b").join(first, ["words_a", "words_b"]).select("doc_id", "id")
    found = same.join(groups, F.col("id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "id").alias("group_id"))
    return docs.select("doc_id").join(found.distinct(), "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id")
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(spark.read.parquet(f"{location}/documents.parquet"))
