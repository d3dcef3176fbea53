"""Prefix trie of conversations: what they share from their first turn on, with sums over every subtree.

1. A turn is reduced to a digest.  The exclusive-or of the digests up to a turn, each mixed with its place, names the
   node that the turn leads to; one with its own digest taken out again names the parent.  Long conversations are cut
   into blocks of turns, whose sums are put together afterwards, so no conversation has to fit one task.
2. Levels are taken in bands of ``BAND``.  Within a band, every node adds its own values to its ancestors there.
3. A band's root stands for all of its band.  The roots form a trie that is ``BAND`` times less deep and is summed up in the
   same way; the finished totals of a band's roots are then handed to their parents, in the band above.

So a node is copied at most ``BAND`` times, and the number of rounds is the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.session import materialise

BAND = 16
#: Turn numbers that one task orders together, and ids that are joined before they are hashed.
BLOCK_TURNS, BLOCK_IDS = 512, 4096


def _turn_rows(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, last, bytes`` per turn, with the names ``node`` and ``parent`` of the turns up to and before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    t = turns.select(
        F.struct("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block")).alias("part"), "turn",
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))
    blocks = Window.partitionBy("part.conv_id").orderBy(F.col("part.block").asc_nulls_first())
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    everything = blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = materialise(t.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"), F.sum("n").over(everything).alias("total")), "turn-blocks")
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("turn").asc_nulls_first(), "digest"))
    t = t.join(counts, "part").withColumn("depth", F.col("offset") + place)
    t = materialise(t.select("part", "depth", (F.col("depth") == F.col("total")).alias("last"), "bytes",
                             F.xxhash64(F.lit(1), "depth", "digest").alias("a"),
                             F.xxhash64("digest", F.lit(2), "depth").alias("b")), "turn-digests")
    sums = t.groupBy("part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    sums = materialise(sums.select("part", *[F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(f"{x}_before") for x in "ab"]),
                       "block-digests")
    so_far = Window.partitionBy("part").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.join(sums, "part").withColumns({f"{x}_all": F.bit_xor(x).over(so_far).bitwiseXOR(F.col(f"{x}_before")) for x in "ab"})
    return t.select("part.conv_id", "depth", "last", "bytes", F.struct("depth", F.col("a_all").alias("a"), F.col("b_all").alias("b")).alias("node"),
                    F.struct((F.col("depth") - 1).alias("depth"), F.col("a_all").bitwiseXOR(F.col("a")).alias("a"),
                             F.col("b_all").bitwiseXOR(F.col("b")).alias("b")).alias("parent"))


def _sums(values: list[str]) -> list[Column]:
    return [F.sum(v).alias(v) for v in values]


def subtree_sums(paths: DataFrame, own: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, itself included.

    ``paths`` has ``conv_id, depth, node, first``: the nodes on the way of every conversation from depth 0 on, of which
    ``first`` marks one way for each node.  ``own`` has ``node`` and its own ``values``.
    """
    rows = materialise(paths.join(own, "node").select("conv_id", "depth", "node", "first", *values), "paths")
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    if deepest >= BAND:
        band = Window.partitionBy("conv_id", F.floor(F.col("depth") / BAND))
        rooted = rows.withColumn("root", F.min_by("node", "depth").over(band))
        per_root = rooted.where("first").groupBy("root").agg(*_sums(values)).withColumnRenamed("root", "node")
        roots = paths.where(F.col("depth") % BAND == 0).withColumn("depth", F.floor(F.col("depth") / BAND))
        totals = subtree_sums(roots, materialise(per_root, "band-sums"), values)
        # A finished root counts as a value of its parent, the node before it on the same way.
        lower = rows.where(F.col("first") & (F.col("depth") % BAND == 0) & (F.col("depth") > 0)).select(
            "conv_id", (F.col("depth") - 1).alias("depth"), F.col("node").alias("root"))
        parents = rows.select("conv_id", "depth", F.col("node").alias("parent")).join(lower, ["conv_id", "depth"])
        handed = parents.select(F.col("root").alias("node"), "parent").join(totals, "node").groupBy("parent").agg(*_sums(values))
        handed = materialise(handed.select(F.col("parent").alias("node"), *[F.col(v).alias(f"more_{v}") for v in values]), "handed-up")
        rows = rows.join(handed, "node", "left").select(
            "conv_id", "depth", "node", "first", *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values])
    bands = rows.groupBy("conv_id", F.floor(F.col("depth") / BAND).alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "node", "first", *values))).alias("way")).where(F.exists("way", lambda x: x["first"]))
    below = lambda i, v: F.aggregate(F.slice("way", i + 1, BAND), F.lit(0).cast("long"),
                                     lambda s, x: s + F.when(x["first"], x[v]).otherwise(0))
    shares = bands.select(F.inline(F.transform("way", lambda x, i: F.struct(x["node"].alias("node"), *[below(i, v).alias(v) for v in values]))))
    return materialise(shares.groupBy("node").agg(*_sums(values)), "subtree-sums")


def _digests(pieces: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from ``node, block, ids``: the digest of a node's pieces in order, joined by commas.

    A node's pieces stream through one digest, so their number does not matter for memory.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            out = []
            for first_id, depth, ids in zip(batch["first_id"], batch["depth"], batch["ids"], strict=True):
                if (first_id, depth) != node:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = (first_id, depth), hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(out, columns=["first_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["first_id", "depth", "ends_sha256"])

    flat = pieces.select("node.first_id", "node.depth", "block", "ids").repartition("first_id", "depth")
    return (flat.sortWithinPartitions("first_id", "depth", "block").drop("block")
            .mapInPandas(read, "first_id long, depth long, ends_sha256 string")
            .select(F.struct("first_id", "depth").alias("node"), "ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    A node is a sequence of first turns that at least one conversation starts with; the root, at ``depth`` 0, is the empty
    one.  ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id`` the parent's, ``n_convs`` and ``n_children``
    count conversations and children.  Over the node's subtree, ``n_leaves`` counts childless nodes and ``saved_tokens`` adds
    up the bytes of last texts that a cache of shared prefixes saves: all but one of a node's conversations reuse them.
    ``ends_sha256`` digests the ids, in order and joined by commas, of the conversations that end at the node.

    ``conversations`` (``conv_id``) adds conversations without turns.  NULL roles and texts count as empty, and turns are
    ordered by number, NULL first, those with equal numbers in a fixed order of their contents.  Repeated rows are repeated
    turns.  Turns with a NULL ``conv_id`` belong to no conversation and are left out.  Without conversations there is no root.
    """
    rows = materialise(_turn_rows(turns.where("conv_id is not null")), "turn-rows")
    ids = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    starts = ids.join(rows.where("last").select("conv_id", F.lit(False).alias("empty")), "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.coalesce("empty", F.lit(True)).alias("last"), F.lit(0).cast("long").alias("bytes"),
        root.alias("node"), F.lit(None).cast(rows.schema["parent"].dataType).alias("parent"))
    rows = materialise(rows.unionByName(starts), "trie-rows")
    found = materialise(rows.groupBy("node").agg(F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"),
                                                 F.first("bytes").alias("bytes"), F.first("parent").alias("parent")), "nodes")
    children = materialise(found.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "children")
    # From here on, a node's name is its smallest conversation and depth.
    named = F.struct("first_id", F.col("node.depth").alias("depth"))
    parents = found.select(F.col("node").alias("parent"), F.col("first_id").alias("parent_conv_id"))
    nodes = materialise(found.join(children, "node", "left").join(parents, "parent", "left").select(
        named.alias("node"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"), F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves")),
        "named-nodes")
    paths = materialise(rows.join(found.select("node", "first_id"), "node").select(
        "conv_id", "depth", "last", named.alias("node"), (F.col("conv_id") == F.col("first_id")).alias("first")), "named-paths")
    # Only conversations that are the first at some node are needed to know every node's ancestors.
    wanted = materialise(paths.where("first").select("conv_id").distinct(), "first-conversations")
    sums = subtree_sums(paths.join(wanted, "conv_id").drop("last"), nodes.select("node", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])
    pieces = paths.where("last").groupBy("node", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = materialise(_digests(pieces), "ends")
    return (nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(ends, "node", "left")
            .select(F.col("node.first_id").alias("conv_id"), "node.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
