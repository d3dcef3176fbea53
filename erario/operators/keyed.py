"""Keyed loads on plain Parquet tables.

Parquet has no ``MERGE``, primary key or identity column, so the mart's
type-1 dimensions are maintained as DataFrame jobs: the previous state of a
table (``current``, or ``None`` on the first load) and a batch of freshly
derived rows go in, the next state comes out and is written to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.session import materialise


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in ``order`` (SQL ``DISTINCT ON``).

    ``row_number() == 1`` lets Spark apply the limit on both sides of the
    window's shuffle, so a key repeated on many rows ships only one per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_surrogate_keys(df: DataFrame, order_cols: Sequence[str], sk_col: str, base: Column | int = 0,
                          buckets: int | None = None, sk_type: str = "int") -> DataFrame:
    """Number the rows of ``df`` ``base + 1, base + 2, ...`` without a single-partition window.

    The input is written once, so it is computed once however costly it is.
    Its rows are hashed into buckets on ``order_cols`` (which must be unique),
    numbered within their bucket, and shifted by the row count of the buckets
    before theirs: a table of at most ``buckets`` rows.  Numbers are repeatable
    for the same input and bucket count.
    """
    n = _bucket_count(df, buckets)
    tagged = materialise(df, "unnumbered").withColumn("_b", F.pmod(F.xxhash64(*order_cols), F.lit(n)))
    ranked = tagged.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(*order_cols)))
    offsets = tagged.groupBy("_b").agg(F.count("*").alias("_n")).select("_b", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (ranked.join(F.broadcast(offsets), "_b")
            .withColumn(sk_col, (base_col + F.col("_off") + F.col("_r")).cast(sk_type))
            .drop("_b", "_r", "_off"))


def max_key(current: DataFrame | None, sk_col: str) -> Column | int:
    """The largest surrogate key already given, as a scalar subquery (0 on a first load)."""
    if current is None:
        return 0
    return F.coalesce(current.select(F.max(sk_col)).scalar(), F.lit(0))


def insert_missing(current: DataFrame | None, batch: DataFrame, key: Sequence[str], sk_col: str | None = None,
                   sk_type: str = "int") -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: existing keys are kept unchanged, new keys are added.

    ``batch`` must already hold one row per key.  New rows get surrogate keys
    after the current maximum when ``sk_col`` is given.
    """
    new = batch if current is None else batch.join(current.select(*key), list(key), "left_anti")
    if sk_col:
        new = assign_surrogate_keys(new, key, sk_col, max_key(current, sk_col), sk_type=sk_type)
    if current is None:
        return new
    return current.unionByName(new.select(*current.columns))


def upsert(current: DataFrame | None, batch: DataFrame, key: Sequence[str], overwrite: Sequence[str] = (),
           fill: Sequence[str] = (), sk_col: str | None = None, sk_type: str = "int") -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE`` on a key.

    For a key in both: ``overwrite`` columns take the batch value even when it
    is NULL, ``fill`` columns take it only when it is not NULL, and every
    other column (the surrogate key included) keeps its current value.  Keys
    only in ``current`` stay as they are; keys only in ``batch`` are added
    with new surrogate keys.  ``batch`` must hold one row per key.
    """
    if current is None:
        return insert_missing(None, batch, key, sk_col, sk_type)
    cols = current.columns
    cur = current.alias("cur")
    new = batch.alias("new")
    cond = [F.col(f"cur.{k}") == F.col(f"new.{k}") for k in key]
    both = cur.join(new, cond, "inner")
    updated = []
    for c in cols:
        if c in overwrite:
            updated.append(F.col(f"new.{c}").alias(c))
        elif c in fill:
            updated.append(F.coalesce(F.col(f"new.{c}"), F.col(f"cur.{c}")).alias(c))
        else:
            updated.append(F.col(f"cur.{c}").alias(c))
    kept = current.join(batch.select(*key), list(key), "left_anti")
    added = batch.join(current.select(*key), list(key), "left_anti")
    if sk_col:
        added = assign_surrogate_keys(added, key, sk_col, max_key(current, sk_col), sk_type=sk_type)
    return both.select(*updated).unionByName(kept.select(*cols)).unionByName(added.select(*cols))
