"""Mixing sources to target weights with Pareto order sampling.

Each source gets a share of all words by its weight, but no more than a given multiple of its own words.  A document is
first taken as many whole times as its source's ratio allows.  For the rest, each document has an inclusion chance in
proportion to its size, up to certainty.  Documents are ranked by their random odds divided by the odds of their inclusion,
and the first ones are taken until the words still missing are reached.

Ranks are found by cutting the ranking into bins, summing the bins, and ordering only the bin in which the limit falls, so a
large source is not sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.shared import corpus_table, count_words
from erario.session import materialise

BINS = 4096
#: How often the words still missing are filled up.
PASSES = 3


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), max_ratio: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources`` (``source, source_size``, one row each).

    Sources in binary order, NULL last, take the ``weights`` in turn and share the total size.  What exceeds ``max_ratio``
    times a source's size is shared by weight among the others until no target exceeds its limit.  That level is found
    in one pass over the sources in order of limit by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    s = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.row_number().over(in_order) - 1) % len(weights)))
    s = s.withColumn("limit", max_ratio * F.col("source_size"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    total, all_weights = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    # Were this source the first to stay below its limit, all before it would stand at theirs.
    s = s.withColumn("level", (total - F.coalesce(F.sum("limit").over(fill), F.lit(0.0)))
                     / (all_weights - F.coalesce(F.sum("weight").over(fill), F.lit(0.0))))
    # It rises while sources before are held below their share, and falls from the first that is not: its peak is right.
    s = s.withColumn("free_level", F.max("level").over(everything))
    return s.select("source", "source_size", F.least("limit", F.col("free_level") * F.col("weight")).alias("target"))


def _rank_value(chance: Column) -> Column:
    """Odds of the row's random number ``u`` by the odds of ``chance``, mapped from 0..inf to 0..1."""
    odds = F.col("u") / (1 - F.col("u")) * (1 - chance) / chance
    return F.when(chance <= 0, F.lit(1.0)).when(chance >= 1, F.lit(0.0)).otherwise(odds / (1 + odds))


def _chances(rows: DataFrame) -> DataFrame:
    """Per source the ``scale`` with which ``min(1, scale * size)`` is a document's inclusion chance.

    ``rows`` has ``source, size, wanted``.  The chances make ``wanted`` the expected words.  Only different sizes are ordered,
    of which even a large source has few.
    """
    sizes = rows.groupBy("source", "size", "wanted").agg(F.count("*").cast("double").alias("n"))
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    larger = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    squares = F.coalesce(F.sum(F.col("n") * F.col("size") * F.col("size")).over(smaller), F.lit(0.0))
    words = F.sum(F.col("n") * F.col("size")).over(larger)
    # Documents of a size are certain if the wanted words suffice for that with all chances in proportion.
    certain = squares / F.col("size") + words <= F.col("wanted")
    sums = sizes.withColumn("certain", certain).groupBy("source", "wanted").agg(
        F.coalesce(F.sum(F.when(F.col("certain"), F.col("n") * F.col("size"))), F.lit(0.0)).alias("sure"),
        F.sum(F.when(~F.col("certain"), F.col("n") * F.col("size") * F.col("size"))).alias("squares"))
    return sums.select(F.col("source").alias("_s"), F.coalesce((F.col("wanted") - F.col("sure")) / F.col("squares"), F.lit(1.0)).alias("scale"))


def _cutoffs(ranked: DataFrame, nearest: bool) -> DataFrame:
    """Per source the rank value ``cut`` below which documents are taken, and the words still missing then, ``gap``.

    ``ranked`` has ``source, size, value, wanted``.  Documents are taken while they fit into the ``wanted`` words; with
    ``nearest``, one more is taken if that comes nearer to them.
    """
    ranked = ranked.withColumn("bin", F.floor(F.col("value") * BINS))
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = ranked.groupBy("source", "wanted", "bin").agg(F.sum("size").alias("words"))
    bins = materialise(bins.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0))), "mix-bins")
    limits = (bins.where((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("words") > F.col("wanted")))
              .select(F.col("source").alias("_s"), F.col("bin").alias("_bin"), "before"))
    last = ranked.join(limits, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bin") == F.col("_bin")))
    values = last.groupBy("source", "bin", "value", "before", "wanted").agg(F.sum("size").alias("size"))
    inside = Window.partitionBy("source").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("end", F.col("before") + F.sum("size").over(inside))
    taken = F.col("end") - (F.col("size") / 2 if nearest else F.lit(0)) <= F.col("wanted")
    ends = values.groupBy("source", "bin", "before").agg(
        F.min(F.when(~taken, F.col("value"))).alias("next"), F.max(F.when(taken, F.col("end"))).alias("end"))
    ends = ends.select(F.col("source").alias("_e"), F.coalesce("next", (F.col("bin") + 1) / BINS).alias("cut"),
                       F.coalesce("end", "before").alias("sum"))
    every = bins.groupBy("source", "wanted").agg(F.sum("words").alias("words"))
    return every.join(ends, F.col("source").eqNullSafe(F.col("_e")), "left").select(
        F.col("source").alias("_s"), F.coalesce("cut", F.lit(2.0)).alias("cut"),
        (F.col("wanted") - F.coalesce("sum", "words")).alias("gap"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
        weights: Sequence[float] = (5, 2, 1), max_ratio: float = 3.0, seed: int = 17,
        carry: Sequence[str] | None = None) -> DataFrame:
    """``carried`` (struct of the ``carry`` columns), ``size``, ``source_size``, ``target`` and ``copies`` per input row.

    ``copies`` is how often the mix holds the document; 0 leaves it out.  Random numbers come from the document's id, text
    and ``seed``, so reruns agree and repeated rows are taken or left together.  A NULL text has size 0 and a NULL source is
    a source.  A document without words is only taken in whole copies.
    """
    carry = docs.columns if carry is None else carry
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    mixed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried"), F.col(source).alias("source"),
        count_words(F.col(text)).alias("size"),
        ((F.shiftrightunsigned(key, 11) + 0.5) / F.lit(float(2**53))).alias("u"))
    # Sizes and random numbers are written without the texts, which are read once more at the end.
    rows = materialise(mixed.select("source", "size", "u"), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sources, weights, max_ratio).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("ratio"))
    plan = materialise(plan.withColumn("whole", F.floor("ratio"))
                       .withColumn("wanted", (F.col("ratio") - F.col("whole")) * F.col("source_size")), "mix-targets")

    def planned(rows: DataFrame) -> DataFrame:
        return rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))

    def add(more: DataFrame, label: str) -> DataFrame:
        return materialise(plan.join(more, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s"), label)

    plan = add(_chances(planned(rows.where("size > 0")).select("source", "size", "wanted")), "mix-chances")
    value = _rank_value(F.least(F.col("scale") * F.col("size"), F.lit(1.0)))
    taken, missing = F.lit(False), F.col("wanted")
    for turn in range(PASSES):
        # The document that did not fit is passed over, and the next ones that do fit fill its place.
        last = turn == PASSES - 1
        fits = (F.col("size") > 0) & (F.col("size") <= missing * (2 if last else 1)) & ~taken
        left = planned(rows).where(fits).select("source", "size", value.alias("value"), missing.alias("wanted"))
        cuts = _cutoffs(left, last).withColumnsRenamed({"cut": f"cut_{turn}", "gap": f"gap_{turn}"})
        plan = add(cuts, f"mix-cuts-{turn}")
        taken = taken | (fits & F.coalesce(value < F.col(f"cut_{turn}"), F.lit(False)))
        missing = F.coalesce(f"gap_{turn}", missing)
    return planned(mixed).select("carried", "size", "source_size", "target",
                                 (F.col("whole") + F.coalesce(taken, F.lit(False)).cast("long")).alias("copies"))


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix(corpus_table(spark, base_dir, "documents"), carry=["doc_id"]).select(
        "carried.doc_id", "size", F.col("source_size").cast("long"), "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")
