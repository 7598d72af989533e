"""Removal of sentences, lines or paragraphs that occurred before, anywhere in the corpus.

Each document is split into units; a unit's digest ignores case and white space. Sentences as
units also find passages that begin and end inside a line.
Digests are grouped over all documents, the earliest occurrence stays and the others
are cut out. Removed parts keep their offsets in the original text.

A NULL text is read as empty. Blank units always stay. A caller can also exempt units of
fewer than ``min_words`` words; words are counted by white space, so in scripts without
it a whole paragraph is one word. Rows that repeat an id hold the same
occurrences, so they keep the same units.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlens.session import fresh_dir


LINES = "\n"
PARAGRAPHS = "\n\n"
# Line ends, and spaces behind the end of a sentence.
SENTENCES = "\n|(?<=[.!?。！？]) "


def _passages(units: list[str], separators: list[str], repeated: list[int], least: int) -> Iterator[int]:
    """The repeated units to cut: stretches of ``least`` characters or more, and whole lines."""
    ends = [*separators, "\n"]  # what follows each unit; a space is inside a line
    low = 0
    for k in range(1, len(repeated) + 1):
        if k < len(repeated) and repeated[k] == repeated[k - 1] + 1:
            continue
        stretch, low = repeated[low:k], k
        if sum(len(units[i]) for i in stretch) >= least:
            yield from stretch
            continue
        line: list[int] = []
        for i in stretch:
            if line or i == 0 or ends[i - 1] != " ":
                line.append(i)
            if ends[i] != " ":
                yield from line
                line = []


def _cut(separator: str, least: int):
    parts = re.compile(f"({separator})")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, spans = [], []
            for text, positions in zip(batch["text"], batch["positions"]):
                if positions is None:
                    texts.append(text)
                    spans.append([])
                    continue
                found = parts.split(text)
                gone = set(_passages(found[::2], found[1::2], sorted(positions), least))
                kept, removed, start, before = [], [], 0, ""
                # Units and what separates them take turns; a unit keeps the separator before it.
                for i, part in enumerate(found):
                    if i % 2:
                        before = part
                    elif i // 2 in gone:
                        removed.append({"start": start, "end": start + len(part)})
                    else:
                        kept.append(before + part if kept else part)
                    start += len(part)
                texts.append("".join(kept))
                spans.append(removed)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "text": texts,
                    "n_removed": [len(s) for s in spans],
                    "removed_chars": [sum(x["end"] - x["start"] for x in s) for s in spans],
                    "removed": spans,
                }
            )

    return cut


def remove_repeated_units(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    rank: str | None = None,
    separator: str = LINES,
    min_words: int = 1,
    least_inside: int = 200,
) -> DataFrame:
    """Cut every unit whose normalised text occurred earlier by (``rank``, position).

    ``rank`` names the column that orders documents (default: the id). ``separator`` is the
    pattern between units: LINES, PARAGRAPHS, SENTENCES or another. Repeated lines are cut
    whatever their length. Repeated sentences that leave a part of their line standing are
    cut in stretches of ``least_inside`` characters or more, as short ones are common by
    chance and their loss would leave gaps in sound text. Returns per document:
    doc_id, text (what is left), n_removed (units), removed_chars, and removed (start and end
    of each cut unit, in characters of the original text). An empty table gives no rows.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    units = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(rank or doc_id).alias("rank"), F.posexplode(F.split(body, separator, -1))
    ).withColumn("unit", F.trim(F.regexp_replace(F.lower("col"), r"\s+", " ")))
    long_enough = F.length("unit") - F.length(F.replace("unit", F.lit(" "), F.lit(""))) >= min_words - 1
    folder = fresh_dir(spark, "unit-digests")
    units.where(long_enough & (F.col("unit") != "")).select(
        "doc_id", F.struct("rank", "doc_id", "pos").alias("place"), F.unhex(F.md5("unit")).alias("digest")
    ).write.parquet(folder)
    units = spark.read.parquet(folder)

    repeated = units.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = units.join(repeated, "digest").where(~F.col("place").eqNullSafe(F.col("first")))
    cuts = later.groupBy("doc_id").agg(F.collect_set("place.pos").alias("positions"))
    bodies = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"))
    return (
        bodies.join(cuts, "doc_id", "left")
        .select("doc_id", "text", "positions")
        .mapInPandas(
            _cut(separator, least_inside),
            f"doc_id {docs.schema[doc_id].dataType.simpleString()}, text string, n_removed int, "
            "removed_chars int, removed array<struct<start:int,end:int>>",
        )
    )


def repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """All stored documents without the sentences and lines that occurred before."""
    return remove_repeated_units(spark.read.parquet(f"{location}/documents.parquet"), separator=SENTENCES)
