"""Market-basket analysis of invoice lines with Spark ML's FP-Growth.

Each invoice is a basket: the set of its distinct products.  FP-Growth
mines all frequent product sets without enumerating every pair of a
basket: transactions are split into conditional databases per item group
and mined in parallel.  A basket holds at most one entry per catalogue
product, so its size is bounded by the (fixed-size) product table.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.session import materialise
from erario.sources.tables import read_table

#: Rules of one product that are joined with its buyers at a time.
RULES_PER_BLOCK = 16


def baskets(item_nota_fiscal: DataFrame) -> DataFrame:
    """``(numero_nf, itens)``: the distinct products of each invoice."""
    return (item_nota_fiscal.select("numero_nf", "id_produto").where(F.col("id_produto").isNotNull())
            .distinct()
            .groupBy("numero_nf").agg(F.collect_list("id_produto").alias("itens")))


def frequent_itemsets(item_nota_fiscal: DataFrame, min_count: int | None = None,
                      min_support: float | None = None) -> DataFrame:
    """``(itens sorted, tamanho, suporte)`` for every product set in at least the threshold of baskets.

    The threshold is ``min_count`` baskets, or the smallest integer at least
    ``min_support`` times the number of baskets.
    """
    b = baskets(item_nota_fiscal).persist()
    n = b.count()
    if min_count is None:
        min_count = math.ceil((min_support or 0.0) * n)
    min_count = max(1, int(min_count))
    if n == 0:
        b.unpersist()
        return b.sparkSession.createDataFrame([], "itens array<bigint>, tamanho int, suporte bigint")
    # A fraction half a basket below the threshold makes FP-Growth's ceil() land exactly on it.
    model = FPGrowth(itemsCol="itens", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(b)
    out = model.freqItemsets.select(F.array_sort("items").alias("itens"),
                                    F.size("items").cast("int").alias("tamanho"),
                                    F.col("freq").cast("bigint").alias("suporte"))
    return out


def basket_frequent_itemsets(item_nota_fiscal: DataFrame, min_support: float = 0.005) -> DataFrame:
    """All product sets bought together on at least ``min_support`` of the invoices."""
    return frequent_itemsets(item_nota_fiscal, min_support=min_support)


def product_pair_affinity(item_nota_fiscal: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Product pairs on at least ``min_invoices`` invoices, with supports and confidences."""
    lines = item_nota_fiscal.select("numero_nf", "id_produto").where(F.col("id_produto").isNotNull()).distinct()
    singles = materialise(lines.groupBy("id_produto").agg(F.count("*").alias("s")).where(F.col("s") >= min_invoices),
                          "product-support")
    # An invoice holds each product once, so its pairs are bounded by the catalogue, not by the number of invoices.
    invoices = lines.join(singles, "id_produto").groupBy("numero_nf").agg(F.array_sort(F.collect_list("id_produto")).alias("i"))
    both = F.flatten(F.transform("i", lambda a, k: F.transform(
        F.slice("i", k + 2, F.size("i")), lambda b: F.struct(a.alias("produto_a"), b.alias("produto_b")))))
    pairs = (invoices.select(F.inline(both)).groupBy("produto_a", "produto_b").agg(F.count("*").alias("qtde_notas"))
             .where(F.col("qtde_notas") >= min_invoices))
    sa = singles.select(F.col("id_produto").alias("produto_a"), F.col("s").alias("suporte_a"))
    sb = singles.select(F.col("id_produto").alias("produto_b"), F.col("s").alias("suporte_b"))
    return (pairs.join(sa, "produto_a").join(sb, "produto_b")
            .select("produto_a", "produto_b", "qtde_notas", "suporte_a", "suporte_b",
                    (F.col("qtde_notas") / F.col("suporte_a")).cast("double").alias("confianca_a_b"),
                    (F.col("qtde_notas") / F.col("suporte_b")).cast("double").alias("confianca_b_a")))


PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT numero_nf, id_produto FROM item_nota_fiscal WHERE id_produto IS NOT NULL),
s AS (SELECT id_produto, count(*) AS suporte FROM b GROUP BY 1),
p AS (SELECT x.id_produto AS produto_a, y.id_produto AS produto_b, count(*) AS qtde_notas
      FROM b x JOIN b y ON x.numero_nf = y.numero_nf AND x.id_produto < y.id_produto GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.produto_a, p.produto_b, p.qtde_notas, sa.suporte AS suporte_a, sb.suporte AS suporte_b,
       CAST(p.qtde_notas AS DOUBLE) / sa.suporte AS confianca_a_b, CAST(p.qtde_notas AS DOUBLE) / sb.suporte AS confianca_b_a
FROM p JOIN s sa ON sa.id_produto = p.produto_a JOIN s sb ON sb.id_produto = p.produto_b
"""


def run_basket_frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_frequent_itemsets(read_table(spark, base_dir, "item_nota_fiscal"))


def run_product_pair_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_pair_affinity(read_table(spark, base_dir, "item_nota_fiscal"))


def rules_per_customer(bought: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """``(id_cliente, origem, id_produto, confianca)``: the ``rules`` that can be among a customer's ``k`` best new products.

    Of each product's rules, best first, a customer with ``m`` products needs
    the first ``k + m - 1`` only: at most ``m - 1`` of the better ones lead to
    products they have, and ``k`` others fill the list.  Rules are joined in
    blocks of that order, so a customer never meets a product's whole list.
    """
    best_first = Window.partitionBy("origem").orderBy(F.desc("confianca"), F.asc("id_produto"))
    blocks = materialise(
        rules.withColumn("ordem", F.row_number().over(best_first) - 1)
        .groupBy("origem", F.floor(F.col("ordem") / RULES_PER_BLOCK).alias("bloco"))
        .agg(F.collect_list(F.struct("ordem", "id_produto", "confianca")).alias("regras")), "rule-blocks")
    needed = (bought.withColumn("n_regras", F.count("*").over(Window.partitionBy("id_cliente")) + (k - 1))
              .withColumnRenamed("id_produto", "origem")
              .withColumn("bloco", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_regras") - 1) / RULES_PER_BLOCK)))))
    return (needed.join(blocks, ["origem", "bloco"]).select("id_cliente", "origem", "n_regras", F.inline("regras"))
            .where(F.col("ordem") < F.col("n_regras")).drop("n_regras", "ordem"))


def product_recommendations(nota_fiscal: DataFrame, item_nota_fiscal: DataFrame, k: int = 5,
                            min_invoices: int = 5) -> DataFrame:
    """Up to ``k`` products per customer they have not bought, from item-to-item association rules.

    A rule ``a -> b`` comes from a product pair bought together on at least
    ``min_invoices`` invoices, with confidence ``P(b | a)``.  A customer's
    candidate ``b`` scores the best confidence over the products ``a`` they
    bought.
    """
    pairs = product_pair_affinity(item_nota_fiscal, min_invoices)
    rules = pairs.select(F.inline(F.array(*[
        F.struct(F.col(f"produto_{a}").alias("origem"), F.col(f"produto_{b}").alias("id_produto"),
                 F.col(f"confianca_{a}_{b}").alias("confianca")) for a, b in ("ab", "ba")])))
    bought = materialise(
        item_nota_fiscal.select("numero_nf", "id_produto").where(F.col("id_produto").isNotNull())
        .join(nota_fiscal.select("numero_nf", "id_cliente"), "numero_nf")
        .select("id_cliente", "id_produto").distinct(), "bought")
    candidates = (rules_per_customer(bought, rules, k)
                  .join(bought, ["id_cliente", "id_produto"], "left_anti")
                  .groupBy("id_cliente", "id_produto")
                  .agg(F.max_by("origem", F.struct("confianca", -F.col("origem"))).alias("produto_origem"),
                       F.max("confianca").alias("confianca")))
    w = Window.partitionBy("id_cliente").orderBy(F.desc("confianca"), F.asc("id_produto"))
    return (candidates.withColumn("posicao", F.row_number().over(w).cast("int"))
            .where(F.col("posicao") <= k)
            .select("id_cliente", "posicao", "id_produto", "confianca", "produto_origem"))


def run_product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_recommendations(read_table(spark, base_dir, "nota_fiscal"),
                                   read_table(spark, base_dir, "item_nota_fiscal"))
