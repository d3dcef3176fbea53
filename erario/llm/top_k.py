"""Exact top-k search by inner product, with a three-phase uniform threshold.

Vectors are cut into segments of dimensions; each segment ranks the candidates by its part of the score.

1. Every block of candidates gives a short list of exact scores for each query: its best one, and those of the best entries
   of each segment's list.  The k-th best of all lists is a safe cutoff: at least k candidates reach it.
2. Only blocks whose best score reaches a query's cutoff are visited again, and only for that query; all others are skipped.
   A candidate can only reach the cutoff if one of its m parts reaches an m-th of it, so just those entries are collected.
3. Their missing parts are added, and the k best exact scores remain.

Queries and candidates meet in blocks of bounded size, so memory does not depend on either's number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.shared import corpus_table
from erario.session import materialise

BLOCK_ROWS, QUERY_ROWS = 4096, 1024
SEGMENTS = 4
#: Below this, sums of products of whole numbers are exact as doubles.
EXACT = 2.0**53


def pack(vectors: DataFrame, rows: int, scale: float) -> DataFrame:
    """Blocks of up to ``rows`` vectors: ``ids``, ``matrix`` (floor(scale * x) as doubles, row by row) and ``width``.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left out.  Shorter ones are filled up with zeros.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, kept = [], []

        def block() -> pd.DataFrame:
            width = max(map(len, kept))
            matrix = np.zeros((len(kept), width))
            for row, v in zip(matrix, kept, strict=True):
                row[:len(v)] = v
            return pd.DataFrame([(ids, matrix.tobytes(), width)], columns=["ids", "matrix", "width"])

        for batch in batches:
            for i, v in zip(batch["id"], batch["vector"], strict=True):
                ids.append(i)
                kept.append(np.floor(scale * np.asarray(v, float)))
                if len(ids) == rows:
                    yield block()
                    ids, kept = [], []
        if ids:
            yield block()

    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    packed = vectors.where(usable).mapInPandas(blocks, "ids array<long>, matrix binary, width int")
    return packed.withColumn("block", F.monotonically_increasing_id())


def _unpack(ids: np.ndarray, matrix: bytes, width: int, to_width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(ids), np.pad(np.frombuffer(matrix).reshape(len(ids), width), ((0, 0), (0, to_width - width)))


def _parts(row: object, asking: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a pair's queries (those at the places ``asking``) and candidates, and the scores' parts as (segment, query, candidate)."""
    width = max(row.q_width, row.width)
    q_ids, q = _unpack(row.q_ids, row.q_matrix, row.q_width, width)
    q_ids, q = q_ids[asking], q[asking]
    ids, c = _unpack(row.ids, row.matrix, row.width, width)
    if width and np.abs(q).max() * np.abs(c).max() * width >= EXACT:
        raise OverflowError("scores beyond 2**53 are not exact; use a smaller scale")
    cuts = np.linspace(0, width, SEGMENTS + 1).astype(int)
    parts = np.stack([q[:, a:b] @ c[:, a:b].T for a, b in zip(cuts, cuts[1:])])
    parts[:, q_ids[:, None] == ids[None, :]] = -np.inf  # a vector is no answer to itself
    return q_ids, ids, parts


def score_lists(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each block's short list for each query: ``q_block, place`` (of the query in its block), ``block, scores``, best first."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            _, ids, parts = _parts(row)
            n = min(k + 1, len(ids))  # one more, as the query itself may be among them
            listed = np.argpartition(-parts, n - 1, axis=2)[:, :, :n]
            total = parts.sum(0)
            best = total.argmax(1)
            scores = [np.sort(t[np.union1d(listed[:, i], best[i])])[::-1][:k] for i, t in enumerate(total)]
            out = pd.DataFrame({"q_block": row.q_block, "place": range(len(scores)), "block": row.block,
                                "scores": [x[np.isfinite(x)] for x in scores]})
            yield out[out["scores"].map(len) > 0]

    return candidates.repartition("block").crossJoin(queries).mapInPandas(
        gather, "q_block long, place int, block long, scores array<double>")


def blocks_to_visit(lists: DataFrame, k: int) -> DataFrame:
    """The pairs of blocks that can hold an answer: ``q_block, block`` and ``asking``, the queries' places and cutoffs.

    A query with fewer than ``k`` listed scores has no cutoff (minus infinity) and asks every block.
    """
    by_score = Window.partitionBy("q_block", "place").orderBy(F.desc("score"))
    cutoffs = (lists.select("q_block", "place", F.explode("scores").alias("score"))
               .withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k)
               .groupBy("q_block", "place").agg(F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf")).alias("cutoff")))
    return (lists.join(cutoffs, ["q_block", "place"]).where(F.col("scores")[0] >= F.col("cutoff"))
            .groupBy("q_block", "block").agg(F.collect_list(F.struct("place", "cutoff")).alias("asking"))
            .select("q_block", "block", F.col("asking.place").alias("places"), F.col("asking.cutoff").alias("cutoffs")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, vec_id: str = "vec_id",
          vector: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best rows for each query: ``query_id, rank`` (from 1), ``vec_id, score``.

    Components are turned into floor(scale * x), and scores are exact whole numbers.  Candidates are all rows with another
    id than the query's; ties go to the smaller id.  Repeated rows are repeated candidates, repeated queries ask once.
    Vectors that are NULL or hold NULL or non-finite components take no part.  ``block_rows`` candidates are scored at a time.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    candidates = materialise(pack(rows.select("id", "vector"), block_rows, scale), "candidates")
    queries = materialise(pack(rows.where("asks").select("id", "vector").dropDuplicates(["id"]), QUERY_ROWS, scale).select(
        *[F.col(c).alias(f"q_{c}") for c in ("ids", "matrix", "width", "block")]), "queries")
    visits = materialise(blocks_to_visit(materialise(score_lists(candidates, queries, k), "score-lists"), k), "visits")

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            q_ids, ids, parts = _parts(row, np.asarray(row.places))
            cutoff = np.asarray(row.cutoffs)
            enough = (parts >= cutoff[None, :, None] / SEGMENTS).any(0)
            rows = []
            for i, q in enumerate(q_ids):
                at = np.flatnonzero(enough[i])
                score = parts[:, i, at].sum(0)
                reached = (score >= cutoff[i]) & np.isfinite(score)
                at, score = at[reached], score[reached]
                rows += [(q, ids[at[j]], int(score[j])) for j in np.lexsort((ids[at], -score))[:k]]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = visits.join(queries, "q_block").join(candidates, "block").mapInPandas(resolve, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return top_k(corpus_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
