"""Exact similarity join of word sets: group counts in an R-tree bound the overlap, and survivors are verified.

1. Every document's set of word shingles is hashed; documents with equal sets form one class, whatever its size.
2. Sets are dealt into bands of size, a set near a band's end also into the next band, where larger partners are.  There,
   shingles are hashed into more groups than two similar sets can differ in, so at least one group is the same in both.
   Sets that share a group stand in one bucket; buckets only say which sets must meet.
3. Sets that meet are points: the number of shingles in each of some groups.  No overlap exceeds the sum of the smaller
   counts.  An R-tree packs near points together, and two of its nodes whose largest counts leave too small a sum are
   dropped with all that is below them.
4. Texts are read again only for points that are left, and their sets are compared exactly, along the same tree.

No similar pair can be lost, and pairs that others already connect are skipped.  Tasks hold points or shingles up to a
limit; a larger group is cut into blocks, and every pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.shared import corpus_table
from erario.llm.shingle_sets import bucket_groups, by_block, in_blocks, linked_groups, mix, name_components, set_digest, shingles, stars
from erario.session import materialise

SHINGLE_WORDS = 3
#: Shingles per coordinate of a point, about.
PER_COORDINATE = 16
LEAF = 32
#: Bytes of points, and shingles, that one task holds of either block.
BLOCK_BYTES, BLOCK_SHINGLES = 32_000_000, 400_000


@cache
def size_bands(percent: int) -> np.ndarray:
    """Where bands of set sizes start.  A set's similar partners are in its own band or the ones beside it."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * max(1.5, 100 / percent))))
    return np.array(starts)


def group_keys(hashes: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Keys of which two similar sets of this band share at least one.

    Similar sets differ in ``most`` shingles at most, which spoil as many groups.  So a set with more than ``most`` groups of
    two or more shingles shares one of them with every partner.  The few sets with fewer such groups add their smallest
    hashes, of which similar sets share one.
    """
    most = (100 - percent) * (int(size_bands(percent)[band + 1]) - 1) // percent
    if not most:
        return np.empty(0, np.int64)  # only equal sets are similar
    group = hashes % np.uint64(most + 1 + -(-most // 4))
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
    large = np.diff(np.r_[starts, len(order)]) >= 2
    keys = np.add.reduceat(mix(hashes + np.uint64(1))[order], starts)[large] + group[order[starts[large]]]
    if large.sum() <= most:
        keys = np.r_[keys, hashes[:len(hashes) + percent * len(hashes) // -100 + 1]]
    # Mixed before the band is added: sums of small numbers would give other groups of other bands the same keys.
    return mix(mix(keys) + np.uint64(band)).view(np.int64)


def coordinates(hashes: np.ndarray, n: int) -> np.ndarray:
    """The number of shingles in each of ``n`` groups."""
    return np.bincount((hashes >> np.uint64(20)) % np.uint64(n), minlength=n)


def tree_join(points: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, percent: int, similar: Callable[[int, int], bool]) -> np.ndarray:
    """A number for each of ``points``, the same for those that ``similar`` pairs connect.

    Only pairs whose counts allow for the overlap are tried.  If ``blocks`` has two values, only pairs of both are.
    """
    n = len(points)
    height = max(0, int(np.ceil(np.log2(n / LEAF)))) if n else 0
    order, cuts = np.arange(n), [np.array([0, n])]
    for _ in range(height):
        for low, high in pairwise(cuts[-1]):
            own = order[low:high]
            widest = np.argmax(points[own].std(0))
            order[low:high] = own[np.argpartition(points[own, widest], (high - low) // 2)]
        old = cuts[-1]
        cuts.append(np.sort(np.r_[old, (old[:-1] + old[1:]) // 2]))
    two_blocks = len(np.unique(blocks)) == 2

    def enough(bound: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (100 + percent) * bound >= percent * (a + b)

    # From the root down: pairs of nodes whose largest counts allow for the overlap that their smallest sets need.
    left, right, bound = np.zeros(min(n, 1), int), np.zeros(min(n, 1), int), np.zeros(min(n, 1))
    for level, at in enumerate(cuts):
        if level:
            left, right = (np.concatenate([2 * left, 2 * left, 2 * left + 1, 2 * left + 1]),
                           np.concatenate([2 * right, 2 * right + 1, 2 * right, 2 * right + 1]))
            once = left <= right
            left, right = left[once], right[once]
        if not n:
            break
        top, least, most = (f.reduceat(x[order], at[:-1]) for f, x in ((np.maximum, points), (np.minimum, sizes), (np.maximum, sizes)))
        bound = np.concatenate([np.minimum(top[left[k:k + 4096]], top[right[k:k + 4096]]).sum(1) for k in range(0, len(left), 4096)] or [bound[:0]])
        keep = enough(bound, least[left], least[right]) & (100 * most[left] >= percent * least[right]) & (100 * most[right] >= percent * least[left])
        left, right, bound = left[keep], right[keep], bound[keep]

    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    # Leaves with themselves first: most of what is connected is connected there.
    for k in np.lexsort((-bound, left != right)):
        a, b = order[cuts[-1][left[k]]:cuts[-1][left[k] + 1]], order[cuts[-1][right[k]]:cuts[-1][right[k] + 1]]
        of_a, of_b = np.array([root(i) for i in a]), np.array([root(i) for i in b])
        open_pairs = of_a[:, None] != of_b
        if two_blocks:
            open_pairs &= blocks[a][:, None] != blocks[b]
        rows, columns = np.nonzero(open_pairs)
        if not len(rows):
            continue
        shared = np.minimum(points[a][:, None], points[b]).sum(2)[rows, columns]
        kept = np.flatnonzero(enough(shared, sizes[a[rows]], sizes[b[columns]]))
        for p in kept[np.argsort(-shared[kept], kind="stable")]:
            i, j = a[rows[p]], b[columns[p]]
            if root(i) != root(j) and similar(i, j):
                parent[root(j)] = root(i)
    return np.array([root(i) for i in range(n)], int)


def link_sets(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> np.ndarray:
    """A number for each of ``sets``, the same for those that links of 100 * intersection >= percent * union connect."""
    sizes = np.array([len(s) for s in sets])
    points = np.stack([coordinates(s, int(np.clip(sizes.max() // PER_COORDINATE, 16, 1024))) for s in sets])

    def similar(i: int, j: int) -> bool:
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * both >= percent * (sizes[i] + sizes[j] - both)

    return tree_join(points, sizes, blocks, percent, similar)


def similar_sets(docs: DataFrame, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id`` integer, ``text``).

    Documents with 100 * intersection >= percent * union of their sets of three-word shingles are linked, and
    ``component_id`` is the smallest id that links lead to.  Documents without words are linked with nothing, repeated
    rows are equal documents, and other columns are ignored.  A NULL id never names a component unless no linked document
    has an id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    bands = size_bands(percent)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                s = shingles(text, SHINGLE_WORDS)
                if not len(s):
                    rows.append((doc_id, 0, None, None, None, None, None, None))
                    continue
                own = int(np.searchsorted(bands, len(s), side="right")) - 1
                places = [own, own + 1] if 100 * len(s) // percent >= bands[own + 1] else [own]
                in_band = [x for b in places for x in (group_keys(s, b, percent), coordinates(
                    s, max(16, int(bands[b]) // PER_COORDINATE)).astype(np.uint16).tobytes())]
                rows.append((doc_id, len(s), set_digest(s), own, *in_band, *[None] * (4 - len(in_band))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "band", "keys", "point", "next_keys", "next_point"]).astype(
                {"doc_id": "Int64", "band": "Int64"})

    hashed = materialise(texts.mapInPandas(
        describe, "doc_id long, n_shingles long, node binary, band long, keys array<long>, point binary, next_keys array<long>, next_point binary"),
        "word-sets")
    # In the search for candidates a node is a set in a band.  Two nodes with one number would only meet without need.
    node = F.xxhash64("node", "band")
    next_band = hashed.where("next_keys is not null").withColumns({"band": F.col("band") + 1, "keys": F.col("next_keys")})
    groups = bucket_groups(hashed.select(node.alias("node"), "keys").union(next_band.select(node.alias("node"), "keys")))
    classes = materialise(hashed.where("node is not null").groupBy("node").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "n_shingles", "band", "point", "next_point")).alias("first"))
        .select("node", "first.*"), "classes")
    points = classes.select("node", "n_shingles", "band", "point").union(classes.where("next_point is not null").select(
        "node", "n_shingles", F.col("band") + 1, "next_point"))
    points = points.select(node.alias("place"), "node", "band", "n_shingles", "point", (F.octet_length("point") + 100).alias("weight"))
    points = in_blocks(groups.withColumnRenamed("node", "place").join(points, "place").drop("place"), "weight", BLOCK_BYTES)

    def prune(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        # Keys are hashes, so sets of two bands may meet by chance.  Their points have other coordinates.
        for _, same in part.groupby("band"):
            same = same.drop_duplicates("node")
            rows = np.stack([np.frombuffer(p, np.uint16) for p in same["point"]]).astype(np.int64)
            component = tree_join(rows, same["n_shingles"].to_numpy(), same["block"].to_numpy(), percent, lambda i, j: True)
            found.append(stars(list(same["node"]), component))
        return pd.concat(found)

    candidates = materialise(by_block(points).applyInPandas(prune, "src binary, dst binary").distinct(), "near-points")
    wanted = in_blocks(linked_groups(candidates).join(classes.select("node", "doc_id", "n_shingles"), "node"), "n_shingles", BLOCK_SHINGLES)
    # The candidates grow with the corpus, so they are not broadcast: texts move to them in the same way at every size.
    wanted = materialise(wanted.drop("n_shingles").withColumnRenamed("doc_id", "_id"), "wanted").hint("merge")
    with_text = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("node", "group", "block", "a", "b", "text")

    def verify(part: pd.DataFrame) -> pd.DataFrame:
        seen: dict[bytes, tuple[np.ndarray, int]] = {}
        for node, block, text in zip(part["node"], part["block"], part["text"], strict=True):
            # A repeated id may bring other texts along; the digest tells which one is meant.
            if node not in seen and set_digest(s := shingles(text, SHINGLE_WORDS)) == node:
                seen[node] = s, block
        if not seen:
            return stars([], np.empty(0))
        return stars(list(seen), link_sets([s for s, _ in seen.values()], np.array([b for _, b in seen.values()]), percent))

    links = materialise(by_block(with_text).applyInPandas(verify, "src binary, dst binary"), "links")
    return name_components(hashed, classes, links)


def run_similar_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of every document among those that share nine tenths of their shingles."""
    return similar_sets(corpus_table(spark, base_dir, "documents"))
