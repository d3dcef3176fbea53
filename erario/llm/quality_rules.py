"""Quality rules per document, and verdicts on whole hosts from the share of documents that fail.

Each document is measured and judged by its length, repeated passages, symbols and repeated lines.  A host whose documents mostly fail is judged as a
whole: its failure rate is shrunk towards the corpus rate with a beta prior fitted to all hosts, so a
host with a handful of documents is not rejected on thin evidence.

Only DataFrame functions are used.  A text is handled within its row, so no words are shuffled; hosts
are aggregated with partial sums, so a host with a large share of the corpus costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.shared import SPACES, corpus_table, words
from erario.session import materialise

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _chars_in(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def measure(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the five measures of ``text`` and its non-blank lines, ``n_lines``, and drop it; a NULL text measures as empty.

    ``n_repeat_words`` counts the words lying in a three-word window that occurs at least twice in the
    text.  Windows are sorted, so equal ones are neighbours, and the covered words follow from the gaps
    between the positions found.
    """
    others = [F.col(c) for c in rows.columns if c != text]
    step = rows.select(*others, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    step = step.select(*others, words(F.col("_text")).alias("_words"), lines.alias("_lines"),
                       (F.length("_text") - _chars_in(F.col("_text"), SPACES)).cast("long").alias("word_chars"),
                       _chars_in(F.col("_text"), SYMBOLS).alias("n_symbols"))
    windows = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.concat_ws(" ", w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("w"),
                              i.alias("i")))
    step = step.select(*others, "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                       F.size("_lines").cast("long").alias("n_lines"),
                       F.sort_array(windows).alias("_sorted"))
    repeated = F.filter("_sorted", lambda x, k: F.coalesce(
        (x["w"] == F.get("_sorted", k - 1)["w"]) | (x["w"] == F.get("_sorted", k + 1)["w"]),
        x["w"] == F.get("_sorted", k - 1)["w"], x["w"] == F.get("_sorted", k + 1)["w"], F.lit(False)))
    positions = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = F.aggregate(
        positions, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")),
        lambda s: s["n"].cast("long"))
    return step.select(*others, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines",
                       covered.alias("n_repeat_words"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates by the method of moments.

    ``hosts`` has ``docs`` and ``failed`` per host.  The spread expected from small hosts alone is taken
    off the observed variance; without any spread left the prior weighs as much as a million documents.
    """
    rate = F.col("failed") / F.col("docs")
    total = hosts.agg((F.sum("failed") / F.sum("docs")).alias("mean"), F.var_pop(rate).alias("var"),
                      F.avg(1 / F.col("docs")).alias("inverse")).first()
    mean = min(max(total["mean"] if total["mean"] is not None else 0.5, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean) * (total["inverse"] or 0.0)
    spread = max((total["var"] or 0.0) - noise, 0.0)
    weight = min(max(mean * (1 - mean) / spread - 1, 1e-3), 1e6) if spread > 0 else 1e6
    return mean * weight, (1 - mean) * weight


def judge_documents(docs: DataFrame, carry: Sequence[str], text: str = "text", host: str = "source",
                    min_words: int = 50, max_repeat_percent: int = 50, max_host_rate: float = 0.7,
                    max_symbol_percent: int = 10, max_dup_line_percent: int = 40) -> DataFrame:
    """Measures and verdicts, one row per input row, beside ``carried``, a struct of the ``carry`` columns.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated
    windows.  ``failed``: that, or more than ``max_symbol_percent`` symbols per 100 words, or more than
    ``max_dup_line_percent`` of the lines repeating an earlier one (a short text may repeat one line of three).
    ``host_rate``: the host's shrunk rate of ``failed``.  ``kept``: the document has not failed and its host's rate is
    at most ``max_host_rate``.  A NULL host is a host of its own.  Repeated rows are judged alike, and other columns of
    the input are left alone whatever their names.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried"), F.col(host).alias("host"),
                       F.col(text).alias("_text_in"))
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    failed = (F.col("base_failed") | (100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words"))
              | (100 * F.col("n_dup_lines") > max_dup_line_percent * F.col("n_lines")))
    judged = materialise(measure(rows, "_text_in").withColumn("base_failed", base_failed).withColumn("failed", failed),
                         "quality-rules")
    hosts = materialise(judged.groupBy("host").agg(F.count("*").alias("docs"),
                                                   F.count_if("failed").alias("failed")), "host-rates")
    a, b = beta_prior(hosts)
    rates = hosts.select(F.col("host").alias("_host"),
                         ((F.col("failed") + a) / (F.col("docs") + a + b)).alias("host_rate"))
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
            .withColumn("kept", ~F.col("failed") & (F.col("host_rate") <= max_host_rate)))


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return (judge_documents(corpus_table(spark, base_dir, "documents"), ["doc_id"])
            .select("carried.doc_id", *MEASURES, "base_failed", "kept", "host_rate"))
