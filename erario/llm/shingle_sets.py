"""Sets of word shingles, and what operators that link equal or similar ones share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from erario.operators.graph import connected_components
from erario.session import materialise

_numbers = np.random.default_rng(20240229)
_word_factors = _numbers.integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums, so that every bit depends on all words."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of up to 8 words: A-Z lower-cased, words split at ASCII white space.

    A text with fewer words than a shingle is one shingle; a NULL text or one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(h) - size + 1, 1)
    total = np.full(n, min(len(h), size), np.uint64)
    for k in range(min(len(h), size)):
        total += h[k:k + n] * _word_factors[k]
    return np.unique(mix(total))


def set_digest(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def bucket_groups(members: DataFrame) -> DataFrame:
    """``node, group`` of the nodes that common keys connect, from ``members`` (``node long, keys array<long>``).

    A key adds stars of edges, never all pairs.  The nodes of one batch that share a key are linked where they are read, and
    only one of them goes on to meet those of other batches, so a frequent key has no more rows than there are batches.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            key = lists.flatten().to_numpy(zero_copy_only=False)
            node = np.repeat(batch.column("node").to_numpy(zero_copy_only=False), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            first = np.r_[True, key[1:] != key[:-1]][:len(key)]
            hub = node[first][np.cumsum(first) - 1]
            # An edge found here needs no key any more; its node's number keeps it away from the frequent ones.  Copies of a
            # text are one node and share all keys, so each edge is sent once.
            linked = node != hub
            src, dst = node[linked], hub[linked]
            order = np.lexsort((dst, src))
            src, dst = src[order], dst[order]
            new = np.r_[True, (src[1:] != src[:-1]) | (dst[1:] != dst[:-1])][:len(src)]
            src, dst = src[new], dst[new]
            key, node = key[first], node[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[key, src]), pa.array(np.r_[node, src]), pa.array(np.r_[node, dst], mask=np.arange(len(key) + len(src)) < len(key))],
                ["key", "node", "hub"])

    rows = members.where("keys is not null").select("node", "keys").mapInArrow(link, "key long, node long, hub long")
    met = F.min(F.when(F.col("hub").isNull(), F.col("node"))).over(Window.partitionBy("key"))
    edges = rows.select(F.col("node").alias("src"), F.coalesce("hub", met).alias("dst")).where("src <> dst")
    return linked_groups(materialise(edges.distinct(), "candidates"))


def linked_groups(edges: DataFrame) -> DataFrame:
    """``node, group`` of all nodes that ``edges`` (``src, dst``) touch; a group is named after its smallest node."""
    touched = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return materialise(connected_components(touched, edges).withColumnRenamed("component", "group"), "groups")


def in_blocks(members: DataFrame, weight: str, limit: int) -> DataFrame:
    """Add ``block, a, b`` to ``members`` (``node, group`` and more): every pair of a group's blocks is a task.

    A group is cut into as many blocks as keep the sum of ``weight`` in each near ``limit``; most groups are one block.
    """
    blocks = materialise(members.groupBy("group").agg(F.ceil(F.sum(weight) / limit).cast("int").alias("n_blocks")), "block-counts")
    return (members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("n_blocks", "other"))


def by_block(rows: DataFrame) -> GroupedData:
    """``rows`` grouped by ``group, a, b``, over all shuffle partitions: comparing takes long for few bytes."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "group", "a", "b").groupBy("group", "a", "b")


def stars(nodes: list[bytes], component: np.ndarray) -> pd.DataFrame:
    """Links from every node to the smallest one of its component."""
    least: dict[int, bytes] = {}
    for node, c in zip(nodes, component, strict=True):
        least[c] = min(node, least.get(c, node))
    return pd.DataFrame([(node, least[c]) for node, c in zip(nodes, component, strict=True) if node != least[c]], columns=["src", "dst"])


def name_components(rows: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for ``rows`` (``doc_id, n_shingles, node``): the smallest id that ``links`` lead to.

    ``classes`` has ``node`` and its smallest ``doc_id``.  Rows without a node are linked with nothing.
    """
    ids = linked_groups(links).join(classes.select("node", "doc_id"), "node")
    smallest = ids.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labels = materialise(ids.join(smallest, "group").select("node", "component_id"), "labels")
    own = classes.select("node", F.col("doc_id").alias("class_id")).join(labels, "node", "left").select(
        "node", F.coalesce("component_id", "class_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "node").join(own, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
