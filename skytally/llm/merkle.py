"""A Merkle manifest of a table: one digest for all of it, and a short proof for each row.

Rows are leaves.  Those of a group, in order of their key, are hashed three
at a time until one digest is left, and the digests of all groups likewise.
A row then proves to belong to the table by the digests beside its way to the
root, without any other row.

A level of the tree needs no join.  In ordered rows, the node of level *k* stands in
the row of its first leaf, and its neighbours ``3 ** k`` and ``2 * 3 ** k`` rows
away: fixed offsets of lag and lead.  The windows hold ``BLOCK`` rows at most,
whatever the size of a group; the top nodes of the blocks are rows of a new,
far smaller table for which the same is done again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.sizing import sized_broadcast
from skytally.session import work_path

LEVELS = 7
BLOCK = 3**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SIDE = "struct<left:string,right:string>"
SENT = 64 * 1024 * 1024  # bytes of a table of groups or blocks, by a low estimate of its rows, that goes to all tasks


def leaf_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns.values()]), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos`` in the node's tree (from 0) and ``n``, the tree's number of nodes.

    Nodes are dealt out by ranges, so a large tree fills many tasks.  A row's
    place is that in its part plus the sizes of the tree's earlier parts.
    """
    path = work_path(nodes.sparkSession, "merkle-ordered")
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    ordered = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"),
                         F.sum("size").over(tree).alias("n"))
    return ordered.join(sized_broadcast(parts, SENT), ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``path``, the nodes beside each node's way up, and ``top``, the root of its tree."""
    spark = nodes.sparkSession
    block = Window.partitionBy("tree", "block").orderBy("pos")
    rows = nodes.withColumn("block", F.floor(F.col("pos") / BLOCK)).withColumn("up", F.col("node"))
    for level in range(LEVELS):
        step = 3**level
        rows = rows.select("*", F.lag("up", 2 * step).over(block).alias("b2"), F.lag("up", step).over(block).alias("b1"),
                           F.lead("up", step).over(block).alias("a1"), F.lead("up", 2 * step).over(block).alias("a2"))
        slot = F.floor(F.col("pos") / step) % 3
        # a row is masked unless a node of this level starts in it and its tree is that high
        masked = (F.col("pos") % step != 0) | (F.col("n") <= step)
        after = F.concat(F.coalesce("a1", F.lit("")), F.when(slot == 0, F.coalesce("a2", F.lit(""))).otherwise(""))
        side = F.struct(F.when(slot == 0, "").when(slot == 1, F.col("b1")).otherwise(F.concat("b2", "b1")).alias("left"),
                        F.when(slot == 2, "").otherwise(after).alias("right"))
        parent = F.when(F.col("pos") % (3 * step) == 0, F.when(F.col("n") <= step, F.col("up")).otherwise(F.sha2(F.concat("up", after), 256)))
        rows = rows.select(*[c for c in rows.columns if c not in ("up", "b2", "b1", "a1", "a2")],
                           F.when(~masked, side).alias(f"side{level}"), parent.alias("up"))
    sides = [f"side{level}" for level in range(LEVELS)]
    # each leaf takes the sides of its ancestors from the rows in which they start
    rows = rows.select(*nodes.columns, "block", "up", F.filter(F.array(*[F.last(s, True).over(block) for s in sides]), F.isnotnull).alias("path"))
    path = work_path(spark, "merkle-blocks")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    tops = rows.where(F.col("pos") % BLOCK == 0).select("tree", F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("up").alias("node"))
    if tops.where("n > 1").isEmpty():
        tops = tops.select("tree", F.col("pos").alias("block"), F.array().cast(f"array<{_SIDE}>").alias("above"), F.col("node").alias("top"))
    else:
        tops = _climb(tops).select("tree", F.col("pos").alias("block"), F.col("path").alias("above"), "top")
    rows = rows.drop("up").join(sized_broadcast(tops, SENT), ["tree", "block"])
    return rows.withColumn("path", F.concat("path", "above")).drop("block", "above")


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", fields: tuple[str, ...] = FIELDS,
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Digests of every row: ``key``, ``leaf``, ``subroot`` (its group's), ``root`` (the table's) and ``path``.

    ``path`` lists, from the leaf to the root, the digests to the ``left`` and ``right``
    of each node on the way, joined as text.  ``carry`` names further columns to keep.

    Null keys and null groups come first and groups go by their bytes.  Rows that share
    a key are ordered by their digest, so they change no result.  An empty table has no rows and no root.
    """
    leaf = leaf_digest({f: F.col(f) for f in fields})
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.col(key).alias("key"), tree.alias("tree"), leaf.alias("node"), F.struct(*carry, F.lit(0)).alias("carried"))
    leaves = _climb(_numbered(leaves, ["key", "node"]))
    groups = leaves.where("pos = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("top").alias("node"))
    groups = _climb(_numbered(groups, ["group"])).select(F.col("group").alias("tree"), F.col("top").alias("root"), F.col("path").alias("above"))
    return leaves.join(sized_broadcast(groups, SENT), "tree").select(
        F.col("key").alias(key), F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("path"),
        *[F.col("carried")[c].alias(c) for c in carry])


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on the way from a leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def verify_received(rows: DataFrame, received: str = "received_text") -> DataFrame:
    """Check the texts that a recipient got against the manifest of the table.

    ``received`` is the column with the text as it arrived.  Returns ``doc_id``,
    the manifest's digests, ``folded_root`` (from the received row and the
    original siblings) and ``verified``, whether that is the root.
    """
    arrived = leaf_digest({f: F.col(received if f == "text" else f) for f in FIELDS})
    proofs = manifest(rows.withColumn("_arrived", arrived), carry=("_arrived",))
    checked = proofs.withColumn("folded_root", folded(F.col("_arrived"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
