"""Behavioural reports: unusual commitment values and customer segments.

Both compare each row with a distribution (a peer group's median and
spread, or the customer base's quintiles).  The distributions come from
``percentile_approx``, a mergeable sketch, so a group holding a large share
of the rows is summarised map-side and never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.expressions import digits_only, null_sentinel
from erario.plans.spending import pivot_per_commitment
from erario.sources.tables import read_table

# MAD is scaled by this factor so that it estimates the standard deviation of normal data.
MAD_TO_SIGMA = 1.4826


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a NULL key matches a NULL key (a NULL group is still a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _robust_stats(df: DataFrame, keys: list[str], x: str, prefix: str, accuracy: int) -> DataFrame:
    """Per group: count, median of ``x`` and median absolute deviation from it."""
    med = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_n"),
                                F.percentile_approx(x, 0.5, accuracy).alias(f"{prefix}_mediana"))
    dev = (_join_null_safe(df, med, keys).withColumn("_dev", F.abs(F.col(x) - F.col(f"{prefix}_mediana")))
           .groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, accuracy).alias(f"{prefix}_mad")))
    return _join_null_safe(med, dev, keys)


def _score(x: Column, median: Column, mad: Column) -> Column:
    return F.when(mad > 0, (x - median) / (F.lit(MAD_TO_SIGMA) * mad))


def commitment_value_anomalies(empenhos: DataFrame, threshold: float = 3.5, min_peers: int = 10,
                               accuracy: int = 10_000) -> DataFrame:
    """Commitments whose value is far from their peers' (same unit and expense nature) or their creditor's.

    Values are compared on a log scale with a robust z-score,
    ``(log v - median) / (1.4826 * MAD)``.  A commitment is ``anomalo`` when
    either score exceeds ``threshold`` in absolute value and the group has at
    least ``min_peers`` commitments.  Every commitment with a positive value
    and a unit is returned with its scores.
    """
    e = pivot_per_commitment(
        empenhos.select("id", "codigo", "codigoug", "codigocredor", "valor", "classificadores"))
    e = (e.where(F.col("codigoug").isNotNull() & (F.col("valor") > 0))
          .withColumn("digitos", F.nullif(digits_only(null_sentinel("codigocredor")), F.lit("")))
          .withColumn("_x", F.log(F.col("valor").cast("double")))
          .select("id", "codigo", "codigoug", "natureza", "digitos", "valor", "_x"))
    peers = _robust_stats(e, ["codigoug", "natureza"], "_x", "grupo", accuracy)
    creditor = _robust_stats(e.where(F.col("digitos").isNotNull()), ["digitos"], "_x", "credor", accuracy)
    # Rows without a document match no creditor: keys of their own spread them over all tasks.
    document = F.coalesce("digitos", F.concat(F.lit("-"), F.col("id")))
    j = (_join_null_safe(e, peers, ["codigoug", "natureza"], "left")
          .join(creditor.withColumnRenamed("digitos", "_digitos"), document == F.col("_digitos"), "left")
          .withColumn("escore_grupo", _score(F.col("_x"), F.col("grupo_mediana"), F.col("grupo_mad")))
          .withColumn("escore_credor", _score(F.col("_x"), F.col("credor_mediana"), F.col("credor_mad"))))
    unusual_group = (F.col("grupo_n") >= min_peers) & (F.abs(F.col("escore_grupo")) > threshold)
    unusual_creditor = (F.col("credor_n") >= min_peers) & (F.abs(F.col("escore_credor")) > threshold)
    return j.select(
        "id", "codigo", "codigoug", "natureza", "digitos", "valor",
        F.col("grupo_n").alias("pares_grupo"), F.exp("grupo_mediana").alias("mediana_grupo"),
        "escore_grupo", F.col("credor_n").alias("pares_credor"), F.exp("credor_mediana").alias("mediana_credor"),
        "escore_credor", F.coalesce(unusual_group | unusual_creditor, F.lit(False)).alias("anomalo"))


# ----------------------------------------------------------------- segments

SEGMENT_RULES = [
    # (segment, minimum recency score, minimum frequency score, maximum recency score, maximum frequency score)
    ("campeoes", 4, 4, 5, 5),
    ("leais", 3, 4, 5, 5),
    ("novos", 4, 1, 5, 1),
    ("promissores", 3, 1, 5, 3),
    ("em_risco", 1, 3, 2, 5),
    ("hibernando", 2, 1, 2, 2),
    ("perdidos", 1, 1, 1, 2),
]


def _quintile_score(x: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1 to 5: one plus the number of quintile cut points the value exceeds (reversed for recency)."""
    above = sum((x > F.get(cuts, i)).cast("int") for i in range(4))
    return (above + 1) if higher_is_better else (F.lit(5) - above)


def customer_segments(nota_fiscal: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and value per customer, scored 1-5 by quintile and named by segment.

    Recency is measured to the latest sale of the table.  Cut points are the
    20/40/60/80% quantiles over all customers, computed as one aggregate and
    used as scalar subqueries, so no global window or join is needed.
    """
    dated = nota_fiscal.where(F.col("data_venda").isNotNull())
    latest = dated.select(F.max("data_venda")).scalar()
    per = (dated.groupBy("id_cliente")
           .agg(F.count(F.lit(1)).alias("frequencia"),
                F.coalesce(F.sum("valor"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("valor_total"),
                F.max("data_venda").alias("ultima_compra"))
           .withColumn("recencia_dias", F.datediff(latest, F.col("ultima_compra"))))
    qs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(F.percentile_approx("recencia_dias", qs, accuracy).alias("r"),
                   F.percentile_approx("frequencia", qs, accuracy).alias("f"),
                   F.percentile_approx(F.col("valor_total").cast("double"), qs, accuracy).alias("m"))
    r_cuts, f_cuts, m_cuts = (cuts.select(c).scalar() for c in ("r", "f", "m"))
    scored = (per.withColumn("r", _quintile_score(F.col("recencia_dias"), r_cuts, higher_is_better=False))
                 .withColumn("f", _quintile_score(F.col("frequencia"), f_cuts))
                 .withColumn("m", _quintile_score(F.col("valor_total").cast("double"), m_cuts)))
    seg = None
    for name, r_lo, f_lo, r_hi, f_hi in SEGMENT_RULES:
        cond = F.col("r").between(r_lo, r_hi) & F.col("f").between(f_lo, f_hi)
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
    return scored.select("id_cliente", "recencia_dias", "frequencia", "valor_total",
                         F.col("r").cast("int"), F.col("f").cast("int"), F.col("m").cast("int"),
                         seg.otherwise(F.lit("outros")).alias("segmento"))


def run_commitment_value_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return commitment_value_anomalies(read_table(spark, base_dir, "empenhos"))


def run_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_segments(read_table(spark, base_dir, "nota_fiscal"))
