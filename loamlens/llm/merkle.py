"""A tamper-evident manifest: one hash tree over a dataset, with a proof for every row.

Rows are leaves, in the order of a key within their part (such as a language). Eight
neighbouring nodes become the children of one parent until a part has a single node, its
subroot; the subroots grow into the root in the same way. A row's proof holds its siblings
on the way up, so whoever has the root can check a single row without the rest of the data.

Each level is one window: lag and lead columns at fixed offsets hold a node's neighbours,
masked by its slot and the length of its run, and first children make the parents. Windows
cover blocks of 4,096 nodes, not parts, so a part that holds most rows is spread over all
tasks. Proofs are put together from the top down.

Digests are lowercase hex SHA-256. NULL is a part of its own and comes first. Repeated rows
are separate leaves. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamlens.operators.maintenance import consecutive_ids
from loamlens.session import fresh_dir

FANOUT = 8
BLOCK = FANOUT**4


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values. Each enters as its length in bytes, a colon and its text,
    or as a dash if it is NULL, so no two different rows hash the same input."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``: the digests of the other children of a node's parent."""
    near = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(near)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < run, F.lead("digest", k).over(near)) for k in range(1, FANOUT)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _grow(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``leaves`` (tree, place from 0, size of the tree, digest, row).

    Returns tree, place and row of the leaves with ``top`` (digest of their tree's last node)
    and ``path`` (siblings from the leaf upwards), and the last node of each tree.
    """
    spark = leaves.sparkSession
    size = leaves.agg(F.max("size")).first()[0] or 1
    levels = []
    while size > 1:
        _with_siblings(leaves).write.parquet(f"{folder}/level-{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/level-{len(levels)}"))
        # A tree that is down to one node waits for the others.
        parent = F.when(F.col("size") > 1, F.sha2(F.concat("left", "digest", "right"), 256)).otherwise(F.col("digest"))
        leaves = levels[-1].where(F.col("place") % FANOUT == 0).select(
            "tree",
            F.floor(F.col("place") / FANOUT).alias("place"),
            F.ceil(F.col("size") / FANOUT).alias("size"),
            parent.alias("digest"),
            F.lit(None).cast("int").alias("row"),
        )
        size = -(-size // FANOUT)
    tops = leaves.select("tree", F.col("digest").alias("top"))
    none = F.array().cast("array<struct<left:string,right:string>>")
    found = leaves.select("tree", "place", F.col("digest").alias("top"), none.alias("path"), "row")
    for level in reversed(levels):
        above = found.select("tree", F.col("place").alias("above"), "top", F.col("path").alias("rest"))
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(none)
        found = (
            level.withColumn("above", F.floor(F.col("place") / FANOUT))
            .join(above, ["tree", "above"])
            .select("tree", "place", "top", F.concat(own, "rest").alias("path"), "row")
        )
    return found, tops


def manifest(leaves: DataFrame, part: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have their digest in ``leaf``.

    ``path`` lists, from the leaf to the root, the joined digests of the siblings to the left
    and to the right. Rows should be narrow, as they are sorted; columns named subroot, root
    or path are replaced.
    """
    spark = leaves.sparkSession
    folder = fresh_dir(spark, "hash-tree")
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    ranked = consecutive_ids(leaves.select(*kept), [part, order, leaf], "_rank", start=-1)
    parts = ranked.groupBy(F.col(part).alias("_part")).agg(F.min("_rank").alias("_tree"), F.count("*").alias("_size"))
    placed = ranked.join(parts, F.col(part).eqNullSafe(F.col("_part"))).withColumn("_place", F.col("_rank") - F.col("_tree"))
    row = F.struct(*[F.col(c) for c in kept]).alias("row")
    nodes = placed.select(*[F.col(f"_{c}").alias(c) for c in ("tree", "place", "size")], F.col(leaf).alias("digest"), row)
    nodes.write.parquet(f"{folder}/leaves")
    found, subroots = _grow(spark.read.parquet(f"{folder}/leaves"), f"{folder}/parts")

    subroots.write.parquet(f"{folder}/subroots")
    subroots = consecutive_ids(spark.read.parquet(f"{folder}/subroots"), ["tree"], "place", start=-1)
    joints = subroots.select(
        F.lit(0).cast("bigint").alias("tree"),
        "place",
        F.lit(subroots.count()).alias("size"),
        F.col("top").alias("digest"),
        F.struct("tree").alias("row"),
    )
    upper, _ = _grow(joints, f"{folder}/root")
    upper = upper.select("row.tree", F.col("top").alias("root"), F.col("path").alias("rest"))
    return found.join(upper, "tree").select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path")
    )


def proof_digest(path: Column) -> Column:
    """One digest of all siblings in a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to; a true row's is the published root."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def tamper_check(spark: SparkSession, location: str) -> DataFrame:
    """The manifest of all stored documents, and what it makes of a copy in which a third of
    the texts have lost their capitals."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    hit = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    altered = F.when(hit, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, altered).alias("seen"))
    found = manifest(leaves, "lang", "doc_id")
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.col("seen"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
