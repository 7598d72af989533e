"""Packs conversations into token sequences that hold shared beginnings once.

Conversations that start with the same turns share them, as in a prefix tree. The
tree's turns are written in depth-first order, each one once, as a segment: its place in
the packed sequence, its tokens, the position id of its first token, and the intervals
of the sequence that its tokens attend to besides their own segment (the turns before
it). A trainer can run the sequence in one pass and every token sees exactly its own
conversation.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. These marks are special tokens.
A backslash inside role and text breaks up anything that looks like one, and reading
removes it. The loss mask covers the texts of the assistant.

NULL roles and texts are read as empty; turns without a number come first; rows with the
same number are ordered by role and text, repeated rows included. Rows with a NULL
conversation id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loamlens.llm.kernels import broadcast_file
from loamlens.operators.maintenance import consecutive_ids
from loamlens.session import fresh_dir

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\\||\\\\", lambda found: "<|" if found[0] == "<\\|" else "\\", text)


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(list(MARKS))
    return tokenizer


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per conversation, one digest for each of its beginnings, and its written turns."""
    for batch in batches:
        paths, written = [], []
        for turns in batch["turns"]:
            digest, path, lines = b"", [], []
            for turn in turns:
                lines.append(f"{TURN}{escape(turn['role'])}{TEXT}{escape(turn['text'])}{END}")
                digest = blake2b(digest + lines[-1].encode(), digest_size=16).digest()
                path.append(digest)
            paths.append(path)
            written.append(lines)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "written": written})


def _encode(definition):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition.value.decode())
        text, end = (tokenizer.token_to_id(x) for x in (TEXT, END))
        for batch in batches:
            tokens = [x.ids for x in tokenizer.encode_batch(list(batch["written"]), add_special_tokens=False)]
            trained = batch["written"].str.startswith(f"{TURN}assistant{TEXT}")
            yield pd.DataFrame(
                {
                    "node": batch["node"],
                    "tokens": tokens,
                    "size": [len(x) for x in tokens],
                    "loss_from": [x.index(text) + 1 if t else 0 for x, t in zip(tokens, trained)],
                    "loss_to": [x.index(end) if t else 0 for x, t in zip(tokens, trained)],
                }
            )

    return run


def _attention(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Position ids and attention intervals of the turns that a conversation adds."""
    for batch in batches:
        out = []
        for place, turns in zip(batch["place"], batch["turns"]):
            position, seen = 0, []
            for turn in turns:
                start, end = turn["start"], turn["start"] + turn["size"]
                if turn["owner"] == place:
                    out.append((turn["node"], position, [dict(x) for x in seen]))
                if seen and seen[-1]["end"] == start:
                    seen[-1]["end"] = end
                else:
                    seen.append({"start": start, "end": end})
                position += turn["size"]
        yield pd.DataFrame(out, columns=["node", "position", "attends"])


@dataclass(frozen=True)
class PackedConversations:
    """``segments``: start, position, attends, tokens, loss_from, loss_to (loss mask as
    token offsets in the segment). ``conversations``: conv_id and segments, the starts of
    its turns in order."""

    segments: DataFrame
    conversations: DataFrame


def pack(conversations: DataFrame, tokenizer_file: str) -> PackedConversations:
    """Write ``conversations`` (conv_id, turn, role, text) as one packed token sequence.

    ``tokenizer_file`` is the JSON definition of a byte-level tokenizer.
    """
    spark = conversations.sparkSession
    folder = fresh_dir(spark, "packed-conversations")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    definition = broadcast_file(spark, tokenizer_file)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    paths = whole.mapInPandas(_paths, f"conv_id {kind}, path array<binary>, written array<string>")
    # In the order of their paths, conversations with a common beginning are neighbours,
    # and the first of them that holds a turn writes it.
    ordered = consecutive_ids(paths, ["path", "conv_id"], "place")
    turns = ordered.select("conv_id", "place", F.posexplode(F.arrays_zip("path", "written")).alias("depth", "turn")).select(
        "conv_id", "place", "depth", F.col("turn.path").alias("node"), F.col("turn.written").alias("written")
    )
    nodes = turns.groupBy("node").agg(F.min(F.struct("place", "depth", "written")).alias("first"))
    nodes = nodes.select("node", F.col("first.place").alias("owner"), "first.depth", "first.written")
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    encoded = nodes.select("node", "written").mapInPandas(
        _encode(definition), "node binary, tokens array<int>, size bigint, loss_from int, loss_to int"
    )
    encoded.write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")

    # Depth-first order and the running number of tokens before each turn.
    sized = nodes.drop("written").join(tokens.select("node", "size"), "node")
    sized = consecutive_ids(sized, ["owner", "depth"], "order").withColumn("block", F.floor(F.col("order") / 100_000))
    within = Window.partitionBy("block").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sized.groupBy("block").agg(F.sum("size").alias("total"))
    blocks = blocks.select("block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = sized.join(blocks, "block").select(
        "node", "owner", "size", (F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("start")
    )
    placed.write.parquet(f"{folder}/places")
    placed = spark.read.parquet(f"{folder}/places")

    steps = turns.select("conv_id", "place", "depth", "node").join(placed, "node")
    routes = steps.groupBy("place", "conv_id").agg(
        F.sort_array(F.collect_list(F.struct("depth", "start", "size", "owner", "node"))).alias("turns")
    )
    routes.write.parquet(f"{folder}/routes")
    routes = spark.read.parquet(f"{folder}/routes")
    attention = routes.where(F.element_at("turns", -1)["owner"] == F.col("place")).select("place", "turns").mapInPandas(
        _attention, "node binary, position bigint, attends array<struct<start:bigint,end:bigint>>"
    )
    segments = placed.join(attention, "node").join(tokens.drop("size"), "node")
    segments.select("start", "position", "attends", "tokens", "loss_from", "loss_to").write.parquet(f"{folder}/segments")
    routes.select("conv_id", F.col("turns.start").alias("segments")).write.parquet(f"{folder}/conversations")
    return PackedConversations(
        spark.read.parquet(f"{folder}/segments"), spark.read.parquet(f"{folder}/conversations")
    )


def unpack(packed: PackedConversations, tokenizer_file: str) -> DataFrame:
    """Read conversations back from their tokens.

    Returns conv_id, turns (role and text), trained (the texts under the loss mask, in
    order) and formatted_chars (length of the written conversation).
    """
    spark = packed.segments.sparkSession
    kind = packed.conversations.schema["conv_id"].dataType.simpleString()
    definition = broadcast_file(spark, tokenizer_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition.value.decode())

        def decode(tokens) -> str:
            return tokenizer.decode([int(t) for t in tokens], skip_special_tokens=False)

        for batch in batches:
            turns, trained, sizes = [], [], []
            for segments in batch["segments"]:
                texts = [decode(s["tokens"]) for s in segments]
                parts = [re.fullmatch(r"<\|turn\|>(.*?)<\|text\|>(.*)<\|end\|>", t, re.S).groups() for t in texts]
                turns.append([{"role": unescape(role), "text": unescape(text)} for role, text in parts])
                masked = [s["tokens"][s["loss_from"] : s["loss_to"]] for s in segments if s["loss_to"]]
                trained.append([unescape(decode(m)) for m in masked])
                sizes.append(sum(map(len, texts)))
            yield pd.DataFrame({"conv_id": batch["conv_id"], "turns": turns, "trained": trained, "formatted_chars": sizes})

    steps = packed.conversations.select("conv_id", F.posexplode("segments").alias("depth", "start"))
    whole = steps.join(packed.segments.select("start", "tokens", "loss_from", "loss_to"), "start").groupBy("conv_id")
    whole = whole.agg(F.sort_array(F.collect_list(F.struct("depth", "tokens", "loss_from", "loss_to"))).alias("segments"))
    return whole.mapInPandas(
        run, f"conv_id {kind}, turns array<struct<role:string,text:string>>, trained array<string>, formatted_chars bigint"
    )


def digests(read: DataFrame) -> DataFrame:
    """Checksums of conversations read back, for comparison with their source."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
