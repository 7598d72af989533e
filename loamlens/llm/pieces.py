"""SentencePiece encoding with the n best segmentations, and exact decoding.

The lattice of a text has an edge for every vocabulary piece that matches. The forward
Viterbi pass gives the best score from the start to each place; searching backwards from
the end, that score is the exact remaining cost, so A* yields segmentations in order,
best first.

No piece crosses from a word to the space behind it. The lattice therefore falls into
independent words, each distinct word is solved once per block of text, and a text's n best
segmentations differ from the best one in the n-1 words that are cheapest to change. Long
stretches without spaces also fall apart wherever no piece of the vocabulary matches across.

Texts are handled as bytes. A byte without a piece becomes a byte token, so decoding
returns every text exactly. NULL and empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loamlens.llm.kernels import BYTE_VALUES, span_hashes, text_chunks

SPACE = 32
# Words of more bytes are searched for places where they fall apart.
LONG = 48
# Bytes of text that a worker segments at a time.
BLOCK_BYTES = 1 << 19
NOTHING = np.float32(-np.inf)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of many runs, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (a space stands for the word mark), their scores, and a trie:
    ``steps`` are node * 256 + byte, ``children`` the nodes they lead to, and ``ends`` the
    piece that ends in each node, or -1."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    children: np.ndarray
    ends: np.ndarray

    def table(self) -> np.ndarray:
        dense = np.zeros(len(self.ends) * 256, np.int32)
        dense[self.steps] = self.children
        return dense


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model.

    Models of merged pairs store merge ranks in place of log probabilities. Such scores
    (all whole numbers) become those of Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(n)])
    pieces, byte_ids, nodes, ends = [], np.zeros(256, np.int32), {}, [-1]
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if np.array_equal(scores[plain], np.round(scores[plain])):
        scores[plain] = -np.log(np.arange(len(plain)) + 10.0) - np.log(np.log(len(plain) + 10.0))
    for i in range(n):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(name[3:5], 16)]))
            byte_ids[pieces[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            pieces.append(name.replace("▁", " ").encode())
            node = 0
            for byte in pieces[-1]:
                node = nodes.setdefault(node * 256 + byte, len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = i
    scores[byte_ids] = scores[plain].min() - 10
    return Vocabulary(
        pieces, scores.astype(np.float32), byte_ids, np.fromiter(nodes, np.int64), np.fromiter(nodes.values(), np.int32), np.array(ends, np.int32)
    )


def matches(vocabulary: Vocabulary, table: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
    """All pieces that match inside the words ``data`` consists of: length, places, ids."""
    stop = np.repeat(starts + sizes, sizes)
    at, node, size = np.arange(len(data)), np.zeros(len(data), np.int64), 0
    while len(at):
        node, size = table[node * 256 + data[at + size]].astype(np.int64), size + 1
        at, node = at[node > 0], node[node > 0]
        piece = vocabulary.ends[node]
        if (piece >= 0).any():
            yield size, at[piece >= 0], piece[piece >= 0]
        more = at + size < stop[at]
        at, node = at[more], node[more]


def _seams(vocabulary: Vocabulary, table: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places inside long words that no piece crosses."""
    long = sizes > LONG
    starts, sizes = starts[long], sizes[long]
    where = ragged(starts, sizes)
    own = data[where]
    crossing = np.zeros(len(own) + 1, np.int64)
    for size, at, _ in matches(vocabulary, table, own, np.cumsum(sizes) - sizes, sizes):
        np.add.at(crossing, at + 1, 1)
        np.add.at(crossing, at + size, -1)
    return where[np.cumsum(crossing)[:-1] == 0]


class Lattice:
    """All words of one block of text: ``data`` holds their bytes, word i is
    data[starts[i]:starts[i+1]]. Words must be ordered from long to short."""

    def __init__(self, vocabulary: Vocabulary, table: np.ndarray, data: np.ndarray, starts: np.ndarray):
        self.starts, self.sizes = starts[:-1], np.diff(starts)
        self.ids: dict[int, np.ndarray] = {}
        self.scores: dict[int, np.ndarray] = {}
        self._match(vocabulary, table, data)
        n = len(self.sizes)
        # Word i has sizes[i] + 1 places; place p of it has index first[i] + p.
        self.first = self.starts + np.arange(n)
        self.forward = np.full(len(data) + n, NOTHING)
        self.forward[self.first] = 0
        self.backward = np.full(len(data) + n, NOTHING)
        self.backward[self.first + self.sizes] = 0
        self.last = np.zeros(len(data) + n, np.int16)
        lengths = sorted(self.ids)
        alive = np.searchsorted(-self.sizes, -np.arange(1, self.sizes.max() + 1), "right")
        for p, m in enumerate(alive, 1):
            to, place = self.first[:m] + p, self.starts[:m] + p
            back = self.first[:m] + self.sizes[:m] - p
            for size in lengths:
                if size > p:
                    break
                score = self.forward[to - size] + self.scores[size][place - size]
                better = score > self.forward[to]
                self.forward[to[better]], self.last[to[better]] = score[better], size
                score = self.backward[back + size] + self.scores[size][back - np.arange(m)]
                self.backward[back] = np.maximum(self.backward[back], score)

    def _match(self, vocabulary: Vocabulary, table: np.ndarray, data: np.ndarray) -> None:
        def add(size: int, at: np.ndarray, ids: np.ndarray) -> None:
            if size not in self.ids:
                self.ids[size], self.scores[size] = np.zeros(len(data), np.int32), np.full(len(data), NOTHING)
            self.ids[size][at], self.scores[size][at] = ids, vocabulary.scores[ids]

        add(1, np.arange(len(data)), vocabulary.byte_ids[data])
        for size, at, ids in matches(vocabulary, table, data, self.starts, self.sizes):
            add(size, at, ids)

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all words one after the other, the number per word, the score per
        word, and how much worse each word's second segmentation is."""
        tokens = np.full(int(self.sizes.sum()), -1, np.int32)
        taken = np.zeros(len(tokens), np.int16)
        word, left = np.arange(len(self.sizes)), self.sizes.copy()
        while len(word):
            size = self.last[self.first[word] + left[word]].astype(np.int64)
            left[word] -= size
            taken[self.starts[word] + left[word]] = size
            word = word[left[word] > 0]
        total = self.forward[self.first + self.sizes]
        gap = np.full(len(tokens), np.inf, np.float32)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = np.arange(len(tokens)) + owner
        for size, ids in self.ids.items():
            own = taken == size
            tokens[own] = ids[own]
            at = np.flatnonzero((self.scores[size] > NOTHING) & ~own)
            through = self.forward[place[at]] + self.scores[size][at] + self.backward[place[at] + size]
            gap[at] = np.minimum(gap[at], total[owner[at]] - through)
        counts = np.add.reduceat((tokens >= 0).astype(np.int64), self.starts)
        return tokens[tokens >= 0], counts, total, np.minimum.reduceat(gap, self.starts)

    def n_best(self, word: int, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """Up to n segmentations of a word, best first, by A* from its end."""
        start, first, size = int(self.starts[word]), int(self.first[word]), int(self.sizes[word])
        reach = self.forward[first : first + size + 1].tolist()
        into: list[list[tuple[int, float, int]]] = [[] for _ in range(size + 1)]
        for length, ids in self.ids.items():
            for p, score in enumerate(self.scores[length][start : start + size - length + 1].tolist()):
                if score > NOTHING:
                    into[p + length].append((p, score, int(ids[start + p])))
        found: list[tuple[float, tuple[int, ...]]] = []
        # A path is a chain of (piece, rest). The n best pass each place at most n times.
        queue, passed, turn = [(-reach[size], 0, size, 0.0, None)], [0] * (size + 1), itertools.count(1)
        while queue and len(found) < n:
            _, _, place, score, path = heapq.heappop(queue)
            if place == 0:
                pieces = []
                while path:
                    pieces.append(path[0])
                    path = path[1]
                found.append((score, tuple(pieces)))
            elif passed[place] < n:
                passed[place] += 1
                for before, own, piece in into[place]:
                    heapq.heappush(queue, (-(reach[before] + score + own), next(turn), before, score + own, (piece, path)))
        return found


def _alternatives(lattice: Lattice, words: np.ndarray, gaps: np.ndarray, ends: np.ndarray, counts: np.ndarray, n: int, known: dict) -> list:
    """The next best segmentations of one text as changes to its best one."""
    near = np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) >= n else np.arange(len(gaps))
    sums: list[tuple[float, tuple]] = [(0.0, ())]
    for i in sorted(near[np.isfinite(gaps[near])].tolist()):
        word = int(words[i])
        if word not in known:
            known[word] = lattice.n_best(word, n)
        options, begin = known[word], int(ends[i] - counts[i])
        sums = heapq.nsmallest(
            n,
            [
                (loss + options[0][0] - score, (*changes, (begin, int(ends[i]), path)) if k else changes)
                for loss, changes in sums
                for k, (score, path) in enumerate(options)
            ],
        )
    return [
        {"loss": loss, "changes": [{"start": a, "end": b, "tokens": list(path)} for a, b, path in changes]}
        for loss, changes in sums[1:]
    ]


def _segment(vocabulary: Vocabulary, table: np.ndarray, data: np.ndarray, offsets: np.ndarray, n: int) -> tuple:
    """Tokens of all texts one after the other, and per text their number, the score and
    the alternatives."""
    texts = len(offsets) - 1
    alternatives: list[list] = [[] for _ in range(texts)]
    rows = np.flatnonzero(np.diff(offsets))
    if not len(rows):
        return np.zeros(0, np.int32), np.zeros(texts), np.zeros(texts), alternatives
    data = np.insert(data, offsets[rows], SPACE)
    begins = offsets[rows] + np.arange(len(rows))
    opens = data == SPACE
    opens[1:] &= data[:-1] != SPACE
    opens[begins] = True
    starts = np.flatnonzero(opens)
    opens[_seams(vocabulary, table, data, starts, np.diff(np.append(starts, len(data))))] = True
    starts = np.flatnonzero(opens)
    sizes = np.diff(np.append(starts, len(data)))
    # Solve each distinct word once, long words first.
    _, some, word = np.unique(span_hashes(BYTE_VALUES[data], starts, starts + sizes), return_index=True, return_inverse=True)
    order = np.argsort(-sizes[some], kind="stable")
    some, word = some[order], np.argsort(order)[word]
    own = data[ragged(starts[some], sizes[some])]
    lattice = Lattice(vocabulary, table, own, np.concatenate([[0], np.cumsum(sizes[some])]))
    pieces, per_word, scores, gaps = lattice.best()
    per = per_word[word]
    tokens = pieces[ragged((np.cumsum(per_word) - per_word)[word], per)]
    row = rows[np.searchsorted(begins, starts, "right") - 1]
    if n > 1:
        cuts, known = np.searchsorted(row, np.arange(texts + 1)), {}
        for i in rows:
            part = slice(cuts[i], cuts[i + 1])
            alternatives[i] = _alternatives(lattice, word[part], gaps[word[part]], np.cumsum(per[part]), per[part], n, known)
    return tokens, np.bincount(row, per, texts), np.bincount(row, scores[word], texts), alternatives


def _encode(shared, n: int):
    change = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("tokens", pa.list_(pa.int32()))])
    kind = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(change))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*shared.value)
        table = vocabulary.table()
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1), BLOCK_BYTES):
                tokens, counts, scores, alternatives = _segment(vocabulary, table, data, offsets, n)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0).slice(low, high - low),
                        "tokens": pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)),
                        "score": pa.array(scores.astype(float)),
                        "alternatives": pa.array(alternatives, kind),
                    }
                )

    return run


ENCODED = (
    "tokens array<int>, score double, "
    "alternatives array<struct<loss:double,changes:array<struct<start:int,end:int,tokens:array<int>>>>>"
)


def encode(docs: DataFrame, model_file: str, n_best: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Segment texts into the pieces of a SentencePiece model.

    Returns doc_id, tokens (the best segmentation), score (its log probability) and
    alternatives: the next ``n_best`` - 1 segmentations, each with the loss in score and
    the runs of tokens to replace.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vars(load_vocabulary(model_file)).values()))
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(_encode(vocabulary, n_best), f"doc_id {kind}, {ENCODED}")


def _decode(vocabulary, tokens: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Vocabulary(*vocabulary.value).pieces
        sizes, data = np.array([len(p) for p in pieces]), np.frombuffer(b"".join(pieces), np.uint8)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(tokens))
            texts = []
            for i in range(0, len(column), 256):
                part = column.slice(i, 256)
                ids = part.flatten().to_numpy()
                cuts = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy())])
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])[cuts]
                whole = data[ragged(starts[ids], sizes[ids])].tobytes()
                texts += [whole[a + 1 : b].decode() for a, b in zip(ends, ends[1:])]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return run


def decode(encoded: DataFrame, model_file: str, tokens: str = "tokens") -> DataFrame:
    """Add ``text``, the exact text that the tokens were made from."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tuple(vars(load_vocabulary(model_file)).values()))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(vocabulary, tokens), f"{fields}, text string")


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokens and alternatives of each document, with the checksum of the text that the
    tokens decode to. One worker does both, so that a core holds one vocabulary."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vars(load_vocabulary(model_file)).values()))
    there, back = _encode(vocabulary, 4), _decode(vocabulary, "tokens")
    kind = docs.schema["doc_id"].dataType.simpleString()
    both = docs.select("doc_id", "text").mapInArrow(lambda batches: back(there(batches)), f"doc_id {kind}, {ENCODED}, text string")
    return both.select(
        "doc_id", F.size("tokens").alias("n_tokens"), "score", "tokens", "alternatives", F.crc32("text").alias("text_crc32")
    )


def encoded_documents(spark: SparkSession, location: str, model_file: str | None = None) -> DataFrame:
    """Every stored document as tokens."""
    return tokenized(spark.read.parquet(f"{location}/documents.parquet"), model_file or default_model())
