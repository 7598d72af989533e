"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters and digits standing for
letters disappear, and everything else becomes a space. An Aho-Corasick automaton
then finds all lexicon terms in one pass. Terms inside an exception phrase do not
count. The sum of the terms' weights is normalised by the text's length and turned into
a probability.

The lexicon and the probability are learned from labelled texts. A term is a whole word
or the beginning of a word, which catches inflected forms.

NULL counts as an empty text, which gets the score of a text without any term.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters of other scripts, digits and signs that are used in place of Latin letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ԁ": "d", "ո": "n",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
# Harmless phrases that contain an insult.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown")


class _Folding(dict):
    """Translation table for str.translate, filled on demand."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        base = unicodedata.normalize("NFKD", LOOKALIKES.get(char.lower(), char))[:1].lower()
        self[code] = out = LOOKALIKES.get(base, base) if base.isalnum() or char in LOOKALIKES else " "
        return out


FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text's folded words, with a space before and after each."""
    return f" {' '.join((text or '').translate(FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded terms, exception phrases, and the two numbers that turn a
    normalised sum into a probability. A term starts with a space; one that also ends
    with a space is a whole word."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        if len(found):
            found.make_automaton()
        return found

    def density(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        """Sum of the weights found, per fourth root of the text's hundreds of words."""
        text = fold(text)
        hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(text)] if len(automaton) else []
        excused = [(start, end) for start, end, weight in hits if weight is None]
        total = sum(w for s, e, w in hits if w is not None and not any(a <= s and e <= b for a, b in excused))
        return total / (1 + text.count(" ") / 100) ** 0.25

    def probability(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * density + self.offset))))


def _terms(text: str) -> set[str]:
    """Whole words of four letters or more, and their first four to seven letters."""
    words = {w for w in fold(text).split() if len(w) > 3}
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(4, min(len(w), 7) + 1)}


def _term_counts(among: frozenset[str] | None = None):
    """Number of the task's texts that hold each term (of a given set)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(_terms(text) if among is None else _terms(text) & among)
        yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    return run


def _densities(lexicon: Lexicon):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame(
                {"label": batch["label"], "density": [lexicon.density(t, automaton) for t in batch["text"]]}
            )

    return run


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = 20_000,
    least_share: float = 0.01,
    evidence: float = 15.0,
) -> Lexicon:
    """Learn terms and weights from the labelled documents.

    Uses at most ``sample`` labelled rows, chosen by a hash of their id. A term needs
    ``least_share`` of the toxic texts (three at least), must be ten times as frequent
    there as in the others, and its log odds times the texts that hold it must reach
    ``evidence``: with few labels, rare words part the classes by chance. Without toxic
    texts the lexicon is empty.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(chosen, "doc_id")
    rows = rows.dropDuplicates(["text"]).select("text", "label").repartition(docs.sparkSession.sparkContext.defaultParallelism)
    rows = rows.checkpoint()

    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic:
        return Lexicon({})
    def counts(of: int, among: frozenset[str] | None = None) -> DataFrame:
        found = rows.where(F.col("label") == of).select("text").mapInPandas(_term_counts(among), "term string, n bigint")
        return found.groupBy("term").agg(F.sum("n").alias("n"))

    frequent = {r["term"]: r["n"] for r in counts(1).where(F.col("n") >= max(3, least_share * toxic)).collect()}
    harmless = dict.fromkeys(frequent, 0) | {r["term"]: r["n"] for r in counts(0, frozenset(frequent)).collect()}
    odds = {t: math.log((k + 0.5) / (toxic + 1)) - math.log((harmless[t] + 0.5) / (clean + 1)) for t, k in frequent.items()}
    # Of a word and its beginnings, the strongest stands for all; of equals, the longest.
    weights: dict[str, float] = {}
    taken: set[str] = set()
    strong = [t for t in odds if odds[t] > math.log(10) and odds[t] * frequent[t] >= evidence]
    for term in sorted(strong, key=lambda t: (-odds[t] * frequent[t], -len(t), t)):
        stem = term.rstrip()
        if term not in taken and not any(stem[:i] in weights for i in range(5, len(stem) + 1)):
            weights[term] = odds[term]
            taken |= {stem[:i] for i in range(5, len(stem) + 1)}

    lexicon = Lexicon(weights)
    points = rows.mapInPandas(_densities(lexicon), "label int, density double").toPandas()
    slope, offset = _logistic(points["density"].to_numpy(), points["label"].to_numpy())
    return Lexicon(weights, EXCEPTIONS, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression, by Newton's method."""
    features, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (p - y) + ridge * beta
        beta -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """The probability that a text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([lexicon.probability(lexicon.density(t, automaton)) for t in texts], dtype=float)

    return score(text)


def held_out(doc_id: str, folds: int, fold_number: int) -> Column:
    """True for the documents that learning must not see."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold_number


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every stored document, learned on four fifths of the labels."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet").where(~held_out("doc_id", 5, 0))
    scores = docs.select("doc_id", toxicity("text", learn_lexicon(docs, labels)).alias("score"))
    return scores.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
