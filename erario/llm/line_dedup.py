"""Line dedup: drop the lines that a good many of a site's pages repeat.

A line's share is the number of the site's different pages that hold it, divided by the number of the site's different
pages, so one page copied many times does not turn its own lines into boilerplate.  Only digests of lines are shuffled,
and counts are pre-aggregated, so a site with a large share of the corpus is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.shared import SPACES, corpus_table
from erario.session import materialise


def _key(line: Column) -> Column:
    return F.md5(F.btrim(line, F.lit(SPACES)))


def site_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", max_share: float = 0.015,
                     min_pages: int = 10, most_pages: int = 3) -> DataFrame:
    """``site`` and ``lines``, the digests of its boilerplate: lines on more than ``max_share`` of its pages.

    Such a line must be on at least ``min_pages`` pages, or, for small sites, on more than half of all pages and at least
    ``most_pages``: two pages that share a line may as well be two versions of one text.  As a page holds a bounded number of
    lines on average, a site's list holds at most that number divided by ``max_share``.
    """
    pages = docs.select(F.col(site).alias("site"), F.md5(text).alias("page"), F.col(text).alias("text"))
    totals = (pages.where(F.col("page").isNotNull()).select("site", "page").distinct()
              .groupBy("site").agg(F.count("*").alias("pages")))
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""), _key))).alias("line"))
    counts = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("n")).where(
        F.col("n") >= min(min_pages, most_pages))
    return (counts.join(totals.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")))
            .where(((F.col("n") >= min_pages) & (F.col("n") > max_share * F.col("pages")))
                   | ((F.col("n") >= most_pages) & (2 * F.col("n") > F.col("pages"))))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", max_share: float = 0.015,
                     min_pages: int = 10, most_pages: int = 3) -> DataFrame:
    """Take boilerplate lines out of every text: ``row``, a struct of the input's columns, ``text`` and ``n_dropped``.

    A text without such lines is returned unchanged; one that consists of them becomes empty, and a NULL text stays NULL.
    No row is dropped.  A NULL site is a site of its own.  Lines are compared without the white space around them.
    """
    lists = materialise(site_boilerplate(docs, text, site, max_share, min_pages, most_pages), "boilerplate")
    joined = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
              .join(lists, F.col(f"row.`{site}`").eqNullSafe(F.col("site")), "left"))
    before = F.col(f"row.`{text}`")
    step = joined.select("row", F.split(before, "\n").alias("before"), "lines")
    step = step.select("row", "before", F.when(F.col("lines").isNotNull(), F.filter(
        "before", lambda x: ~F.array_contains("lines", _key(x)))).otherwise(F.col("before")).alias("after"))
    return step.select("row", F.array_join("after", "\n").alias("text"),
                       F.coalesce(F.size("before") - F.size("after"), F.lit(0)).alias("n_dropped"))


def run_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its text free of its source's boilerplate, and the number of lines dropped."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("row.doc_id", "row.source", "text", "n_dropped")
