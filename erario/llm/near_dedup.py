"""Near-duplicate documents: banded MinHash, sequential Bayesian pruning, exact verification.

1. Every document's set of word shingles is hashed; documents with equal sets form one class, whatever its size.
2. Classes whose signatures agree in a band are candidates.  A band's bucket links them in stars, never in all pairs, and
   the connected groups are the only places where similar classes can meet.
3. Short signatures, a byte for each hash value, are compared batch by batch; a pair is dropped once the posterior
   probability that it reaches the threshold falls below ``miss``.  What survives falls into much smaller groups.
4. Only then do texts move.  Survivors are verified on their full sets.  Pairs that are already connected are skipped, and
   only links that connect something new are returned.
5. Documents get the smallest id of what the verified links connect.

Tasks hold a bounded number of signatures or shingles: a larger group is cut into blocks, and every pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import lgamma

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.shared import corpus_table
from erario.llm.shingle_sets import bucket_groups, by_block, in_blocks, linked_groups, name_components, set_digest, shingles, stars
from erario.session import materialise

SHINGLE_WORDS = 5
#: Bands of hash values; a pair at similarity 0.8 shares none of them 5 times in 10,000, one at 0.85 4 times in a million.
BANDS, BAND_ROWS = 32, 7
#: Hash values compared at a time before the posterior is looked at.
BATCH = 32
#: Shingles hashed by all functions in one step; their values fit a processor's cache.
SIGNED_AT_ONCE = 1024
#: Signatures, and shingles, that one task holds of either block.
BLOCK_ROWS, BLOCK_SHINGLES = 20_000, 400_000

_numbers = np.random.default_rng(20240229)
_row_factors = _numbers.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of the hash functions."""
    out = np.full(len(_row_factors), np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), SIGNED_AT_ONCE):
        np.minimum(out, (hashes[start:start + SIGNED_AT_ONCE] * _row_factors[:, None]).min(axis=1), out=out)
    return out


@cache
def least_matches(threshold: float, miss: float, prior: tuple[float, float] = (1.0, 1.0)) -> tuple[int, ...]:
    """After each batch, the fewest equal hash values with which a pair still stands.

    With a beta prior on the similarity, its posterior after m of n equal values is beta as well; a pair is dropped when
    the posterior probability of a similarity of at least ``threshold`` is below ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(BATCH, len(_row_factors) + 1, BATCH):
        for m in range(n + 1):
            a, b = m + prior[0], n - m + prior[1]
            density = np.exp((a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid) + lgamma(a + b) - lgamma(a) - lgamma(b))
            if density[grid >= threshold].sum() / density.sum() >= miss:
                break
        bounds.append(m)
    return tuple(bounds)


def link_survivors(signatures: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, percent: int, miss: float,
                   similar: Callable[[int, np.ndarray], Iterator[int]]) -> np.ndarray:
    """A number for each row of ``signatures``, the same for rows that links connect.

    ``similar`` gets a row and those that survive the comparison with it, and gives back the ones to link.  ``blocks`` tells
    two blocks apart: rows of one block are compared with those of the other, or, if there is only one, with each other.
    """
    # Bytes of different hash values are equal once in 256 times.
    bounds = least_matches(percent / 100 + (1 - percent / 100) / 256, miss)
    component, todo = np.arange(len(signatures)), np.ones(len(signatures), bool)
    two_blocks = len(np.unique(blocks)) == 2
    # The set most like all others first: it usually links a group of copies at once.
    centre = (signatures == _most_frequent(signatures)).sum(1)
    for i in np.argsort(-centre, kind="stable"):
        todo[i] = False
        others = np.flatnonzero(todo & (component != component[i]) & (not two_blocks or blocks != blocks[i]))
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * small >= percent * large]
        equal = np.zeros(len(others), int)
        for k, least in enumerate(bounds):
            if not len(others):
                break
            part = slice(k * BATCH, (k + 1) * BATCH)
            equal += (signatures[others, part] == signatures[i, part]).sum(1)
            others, equal = others[equal >= least], equal[equal >= least]
        if len(others):
            for j in similar(i, others[np.argsort(-equal, kind="stable")]):
                if component[i] != component[j]:
                    component[component == component[j]] = component[i]
    return component


def link_components(sets: list[np.ndarray], blocks: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """A number for each of ``sets``, the same for sets that links of 100 * intersection >= percent * union connect."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes_of = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, bool)

    def similar(i: int, others: np.ndarray) -> Iterator[int]:
        marked[codes_of[i]] = True
        for j in others:
            both = int(marked[codes_of[j]].sum())
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                yield j
        marked[codes_of[i]] = False

    return link_survivors(np.array([short(signature(s)) for s in sets]), sizes, blocks, percent, miss, similar)


def short(signature: np.ndarray) -> np.ndarray:
    """A byte of each hash value."""
    return (signature >> np.uint64(8)).astype(np.uint8)


def _most_frequent(signatures: np.ndarray) -> np.ndarray:
    """The value that most sets share at each place of the signature."""
    ordered = np.sort(signatures, axis=0)
    out = ordered[0].copy()
    for k in range(ordered.shape[1]):
        starts = np.flatnonzero(np.r_[True, ordered[1:, k] != ordered[:-1, k]])
        out[k] = ordered[starts[np.argmax(np.diff(np.r_[starts, len(ordered)]))], k]
    return out


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``doc_id, n_shingles, node`` (digest of the set; NULL for an empty one), ``keys``, one per band, and ``signature``."""
    for docs in batches:
        rows = []
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
            s = shingles(text, SHINGLE_WORDS)
            node = keys = marks = None
            if len(s):
                full = signature(s)
                keys = [xxhash.xxh3_64_intdigest(p.tobytes(), seed=b) - 2**63 for b, p in enumerate(full.reshape(BANDS, BAND_ROWS))]
                node, marks = set_digest(s), short(full).tobytes()
            rows.append((doc_id, len(s), node, keys, marks))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "keys", "signature"]).astype({"doc_id": "Int64"})


def near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id`` integer, ``text``).

    Documents with 100 * intersection >= percent * union of their shingle sets are linked; ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the documents with that id.  Documents without words are linked with nothing.
    Repeated rows are equal documents.  A NULL id never names a component unless no linked document has an id; then
    ``component_id`` is NULL and the rows are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    hashed = materialise(texts.mapInPandas(
        _hashed, "doc_id long, n_shingles long, node binary, keys array<long>, signature binary"), "shingled")
    # In the search for candidates a set is a number.  Two sets with one number would only meet without need.
    groups = bucket_groups(hashed.select(F.xxhash64("node").alias("node"), "keys")).withColumnRenamed("node", "place")
    classes = materialise(hashed.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "n_shingles", "signature")).alias("first"))
        .select("node", "first.*"), "classes")
    signed = classes.select(F.xxhash64("node").alias("place"), "node", "n_shingles", "signature", F.lit(1).alias("one"))
    signed = in_blocks(groups.join(signed, "place").drop("place"), "one", BLOCK_ROWS)

    def prune(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("node")
        marks = np.stack([np.frombuffer(x, np.uint8) for x in part["signature"]])
        found = link_survivors(marks, part["n_shingles"].to_numpy(), part["block"].to_numpy(), percent, miss, lambda i, others: others)
        return stars(list(part["node"]), found)

    survivors = materialise(by_block(signed).applyInPandas(prune, "src binary, dst binary").distinct(), "survivors")
    wanted = in_blocks(linked_groups(survivors).join(classes.select("node", "doc_id", "n_shingles"), "node"), "n_shingles", BLOCK_SHINGLES)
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
        return stars(list(seen), link_components([s for s, _ in seen.values()], np.array([b for _, b in seen.values()]), percent, miss))

    links = materialise(by_block(with_text).applyInPandas(verify, "src binary, dst binary"), "links")
    return name_components(hashed, classes, links).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one for each id and text, with all their columns.

    Different texts under one id are judged one by one only if no other document is like them; ids should be unique.
    """
    labels = near_duplicates(docs, percent, miss).where("kept")
    ids = materialise(labels.select(F.struct("doc_id").alias("_kept")).distinct(), "kept-ids").hint("merge")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("_id"), F.md5("text").alias("_digest"))
    # The join has already brought a document's rows together, so telling repeated ones apart moves no text again.
    nth = F.row_number().over(Window.partitionBy("_id", "_digest").orderBy("_digest"))
    kept = rows.join(ids, F.col("_id") == F.col("_kept"), "left_semi").withColumn("_nth", nth)
    return kept.where("_nth = 1").select("row.*")


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document, at a similarity of 0.85 or more."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"), percent=85)
