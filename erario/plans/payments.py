"""Oversight of payments: who is paid, what is paid twice or above the usual price, and what stays unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import commitment_json as cj
from erario.functions.expressions import digits_only
from erario.operators.unnest import unnest
from erario.plans.commitments import distinct_commitments
from erario.plans.spending import MONEY_SUM, distinct_orders, valid_document
from erario.sources.tables import read_table


def paid_creditors(ordens: DataFrame, empenhos: DataFrame) -> DataFrame:
    """Orders of type PAGAMENTO with ``digitos``, the tax id of the creditor of the commitment they pay.

    Of a commitment's rows the one with the smallest id that has a creditor decides; orders without any are left out.
    """
    creditors = (empenhos.where(F.col("codigoug").isNotNull() & valid_document())
                 .select(F.col("codigo").alias("codigone"), "codigoug", "id", digits_only("codigocredor").alias("digitos"))
                 .where("digitos <> ''")
                 .groupBy("codigone", "codigoug").agg(F.min(F.struct("id", "digitos")).alias("first"))
                 .select("codigone", "codigoug", "first.digitos"))
    return distinct_orders(ordens.where("tipo = 'PAGAMENTO'")).join(creditors, ["codigone", "codigoug"])


_PAID_SQL = """WITH c AS (
  SELECT DISTINCT ON (codigo, codigoug) codigo AS codigone, codigoug, regexp_replace(codigocredor, '[^0-9]', '', 'g') AS digitos
  FROM empenhos WHERE codigocredor <> 'NULL' AND regexp_matches(codigocredor, '[0-9]') ORDER BY codigo, codigoug, id),
o AS (SELECT DISTINCT ON (codigo) * FROM ordem_bancaria_orcamentaria WHERE tipo = 'PAGAMENTO'),
p AS (SELECT o.*, c.digitos FROM o JOIN c ON o.codigone = c.codigone AND o.codigoug = c.codigoug)"""


def creditor_payment_concentration(ordens: DataFrame, empenhos: DataFrame, k: int = 10) -> DataFrame:
    """Share of each fiscal year's paid value that went to the ``k`` creditors paid most."""
    per_creditor = (paid_creditors(ordens, empenhos).groupBy("ano", "digitos")
                    .agg(F.sum("valor").cast(MONEY_SUM).alias("valor")))
    largest = Window.partitionBy("ano").orderBy(F.desc_nulls_last("valor"), "digitos")
    top = (per_creditor.withColumn("posicao", F.row_number().over(largest)).where(F.col("posicao") <= k)
           .groupBy("ano").agg(F.sum("valor").cast(MONEY_SUM).alias("valor_dez_maiores")))
    totals = per_creditor.groupBy("ano").agg(F.count("*").alias("qtde_credores"), F.sum("valor").cast(MONEY_SUM).alias("valor_pago"))
    share = F.col("valor_dez_maiores").cast("double") / F.col("valor_pago").cast("double")
    return (totals.join(top, "ano").select("ano", "qtde_credores", "valor_pago", "valor_dez_maiores",
                                           F.when(F.col("valor_pago") != 0, share).alias("participacao")))


CREDITOR_PAYMENT_CONCENTRATION_SQL = _PAID_SQL + """,
g AS (SELECT ano, digitos, sum(valor) AS v FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ano ORDER BY v DESC NULLS LAST) AS n FROM g)
SELECT ano, count(*) AS qtde_credores, CAST(sum(v) AS DECIMAL(28,2)) AS valor_pago,
       CAST(sum(CASE WHEN n <= 10 THEN v END) AS DECIMAL(28,2)) AS valor_dez_maiores,
       CASE WHEN sum(v) <> 0 THEN CAST(sum(CASE WHEN n <= 10 THEN v END) AS DOUBLE) / CAST(sum(v) AS DOUBLE) END AS participacao
FROM r GROUP BY 1
"""


def repeated_payments(ordens: DataFrame, empenhos: DataFrame, dias: int = 30) -> DataFrame:
    """Payments that follow one of the same unit, creditor and value within ``dias`` days, beside that earlier one."""
    before = Window.partitionBy("codigoug", "digitos", "valor").orderBy("dataemissao", "codigo")
    return (paid_creditors(ordens.where("valor > 0"), empenhos)
            .withColumns({"codigo_anterior": F.lag("codigo").over(before),
                          "dias_entre": F.datediff("dataemissao", F.lag("dataemissao").over(before))})
            .where(F.col("dias_entre") <= dias)
            .select("codigo", "codigoug", "digitos", "valor", "dataemissao", "codigo_anterior", "dias_entre"))


REPEATED_PAYMENTS_SQL = _PAID_SQL + """,
s AS (SELECT *, lag(codigo) OVER w AS codigo_anterior, dataemissao - lag(dataemissao) OVER w AS dias FROM p WHERE valor > 0
      WINDOW w AS (PARTITION BY codigoug, digitos, valor ORDER BY dataemissao, codigo))
SELECT codigo, codigoug, digitos, valor, dataemissao, codigo_anterior, CAST(dias AS INTEGER) AS dias_entre FROM s WHERE dias <= 30
"""


def overpayment_by_unit(empenhos: DataFrame) -> DataFrame:
    """What each unit paid per fiscal year above the median unit price of the same product and supply unit.

    The median is the smallest price that at least half of all units' purchases of the year do not exceed.  Purchases are
    summed per unit and price before they are compared, so a product that everybody buys stays a short list.
    """
    e = distinct_commitments(empenhos.select("id", "ano", "codigoug", "statusdocumento", "produto")
                             .where("statusdocumento = 'CONTABILIZADO'"))
    p = unnest(e, cj.products("produto", ["id", "unidade", "quantidade", "preco_unitario"]), ["codigoug", "ano"], "_pos", "p")
    prices = (p.select("codigoug", "ano", "p.*").where("id is not null and preco_unitario is not null and quantidade > 0")
              .groupBy("codigoug", "ano", "id", F.when(F.col("unidade") != "", F.col("unidade")).alias("unidade"), "preco_unitario")
              .agg(F.count("*").alias("n"), F.sum("quantidade").cast(cj.EXACT).alias("quantidade")))
    same = Window.partitionBy("ano", "id", "unidade")
    up_to = F.sum("n").over(same.orderBy("preco_unitario"))
    compared = (prices.withColumns({"up_to": up_to, "total": F.sum("n").over(same)})
                .withColumn("mediana", F.min(F.when(2 * F.col("up_to") >= F.col("total"), F.col("preco_unitario"))).over(same)))
    above = F.col("preco_unitario") > F.col("mediana")
    quantity = F.col("quantidade").cast("double")
    return compared.groupBy("codigoug", "ano").agg(
        F.sum("n").alias("qtde_linhas"), F.sum(F.when(above, F.col("n")).otherwise(0)).alias("qtde_acima"),
        F.sum(quantity * F.col("preco_unitario").cast("double")).alias("valor_total"),
        F.sum(F.when(above, quantity * (F.col("preco_unitario") - F.col("mediana")).cast("double")).otherwise(0.0))
        .alias("valor_acima"))


OVERPAYMENT_BY_UNIT_SQL = """WITH e AS (SELECT DISTINCT ON (id) * FROM empenhos WHERE statusdocumento = 'CONTABILIZADO'),
x AS (SELECT id, unnest(range(CAST(json_array_length(produto) AS BIGINT))) AS pos FROM e),
j AS (SELECT e.ano, e.codigoug, json_extract(e.produto, '$[' || x.pos || ']') AS j FROM x JOIN e USING (id)),
t AS (SELECT ano, codigoug, CAST(j->>'id' AS BIGINT) AS produto, nullif(j->>'unidadeFornecimentoGenerico', '') AS unidade,
             CAST(j->>'quantidade' AS DECIMAL(38,10)) AS q, CAST(j->>'precoUnitario' AS DECIMAL(38,10)) AS u FROM j),
r AS (SELECT *, row_number() OVER (PARTITION BY ano, produto, unidade ORDER BY u) AS k,
             count(*) OVER (PARTITION BY ano, produto, unidade) AS n
      FROM t WHERE produto IS NOT NULL AND u IS NOT NULL AND q > 0),
m AS (SELECT *, max(CASE WHEN k = (n + 1) // 2 THEN u END) OVER (PARTITION BY ano, produto, unidade) AS mediana FROM r)
SELECT codigoug, ano, count(*) AS qtde_linhas, count(CASE WHEN u > mediana THEN 1 END) AS qtde_acima,
       sum(CAST(q AS DOUBLE) * CAST(u AS DOUBLE)) AS valor_total,
       sum(CASE WHEN u > mediana THEN CAST(q AS DOUBLE) * CAST(u - mediana AS DOUBLE) ELSE 0 END) AS valor_acima
FROM m GROUP BY 1, 2
"""


def year_end_payables(empenhos: DataFrame, ordens: DataFrame) -> DataFrame:
    """Balances still open at each fiscal year's end, by the year the commitments come from.

    A commitment's balance only changes in years with rows of its own; it is carried over the years between.
    """
    money = F.col("valor").cast(MONEY_SUM)
    committed = (distinct_commitments(empenhos.select("id", "codigo", "codigoug", "ano", "valor", "statusdocumento")
                                      .where("statusdocumento = 'CONTABILIZADO' and codigoug is not null and ano is not null"))
                 .select("codigo", "codigoug", "ano", money.alias("valor"), F.col("ano").alias("ano_origem")))
    paid = (distinct_orders(ordens.where("tipo in ('PAGAMENTO', 'ESTORNO') and codigoug is not null and ano is not null"))
            .select(F.col("codigone").alias("codigo"), "codigoug", "ano",
                    F.when(F.col("tipo") == "PAGAMENTO", -money).otherwise(money).alias("valor"),
                    F.lit(None).cast("int").alias("ano_origem")))
    changes = (committed.unionByName(paid).groupBy("codigo", "codigoug", "ano")
               .agg(F.sum("valor").alias("valor"), F.min("ano_origem").alias("ano_origem")))
    commitment = Window.partitionBy("codigo", "codigoug")
    last = empenhos.select(F.max("ano")).scalar()
    open_ = (changes.select(
        F.min("ano_origem").over(commitment).alias("ano_origem"), "ano",
        F.sum("valor").over(commitment.orderBy("ano")).alias("saldo"),
        F.lead("ano").over(commitment.orderBy("ano")).alias("next"))
        .where("ano_origem is not null and saldo > 0")
        .withColumns({"from": F.greatest("ano", "ano_origem"), "to": F.least(F.col("next") - 1, last)})
        .where("from <= to"))
    return (open_.select("ano_origem", "saldo", F.explode(F.sequence("from", "to")).alias("ano_encerramento"))
            .groupBy("ano_encerramento", "ano_origem")
            .agg(F.count("*").alias("qtde_empenhos"), F.sum("saldo").cast("decimal(30,2)").alias("valor_a_pagar")))


YEAR_END_PAYABLES_SQL = """WITH e AS (SELECT DISTINCT ON (id) * FROM empenhos
                WHERE statusdocumento = 'CONTABILIZADO' AND codigoug IS NOT NULL),
o AS (SELECT DISTINCT ON (codigo) * FROM ordem_bancaria_orcamentaria),
c AS (SELECT codigo, codigoug, min(ano) AS ano_origem FROM e GROUP BY 1, 2),
m AS (SELECT codigo, codigoug, ano, valor FROM e UNION ALL
      SELECT codigone, codigoug, ano, CASE tipo WHEN 'PAGAMENTO' THEN -valor ELSE valor END FROM o WHERE tipo IN ('PAGAMENTO', 'ESTORNO')),
y AS (SELECT CAST(unnest(range(min(ano), max(ano) + 1)) AS INTEGER) AS y FROM empenhos),
b AS (SELECT y.y, c.ano_origem, c.codigo, c.codigoug, sum(m.valor) AS saldo
      FROM c JOIN m USING (codigo, codigoug) JOIN y ON m.ano <= y.y AND c.ano_origem <= y.y GROUP BY ALL)
SELECT y AS ano_encerramento, ano_origem, count(*) AS qtde_empenhos, CAST(sum(saldo) AS DECIMAL(30,2)) AS valor_a_pagar
FROM b WHERE saldo > 0 GROUP BY 1, 2
"""


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "ordem_bancaria_orcamentaria"), read_table(spark, base_dir, "empenhos")


def run_creditor_payment_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return creditor_payment_concentration(*_tables(spark, base_dir))


def run_repeated_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_payments(*_tables(spark, base_dir))


def run_overpayment_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    return overpayment_by_unit(read_table(spark, base_dir, "empenhos"))


def run_year_end_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    ordens, empenhos = _tables(spark, base_dir)
    return year_end_payables(empenhos, ordens)
