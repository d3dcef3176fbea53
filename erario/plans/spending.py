"""Analytic queries over budget commitments, payment orders and the unit registry.

Commitments (``empenhos``) may repeat a row (same ``id``, same content); a
query that sums or lists per-commitment values keeps one row per id first
(``distinct_commitments``).  JSON arrays are read with the typed readers of
:mod:`erario.functions.commitment_json`, and per-commitment reductions of
them (the classifier pivot, item sums) use array functions on the row
itself, so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import commitment_json as cj
from erario.functions.expressions import (CATEGORY_LABELS, GROUP_LABELS, SOURCE_DEFAULT_LABEL,
                                          SOURCE_LABELS, code_labels, date_from_text, digits_only,
                                          null_sentinel, posting_date)
from erario.operators.unnest import unnest
from erario.plans.commitments import distinct_commitments
from erario.sources.tables import read_table

MONEY_SUM = "decimal(28,2)"


def zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def valid_document(c: Column | str = "codigocredor") -> Column:
    """A creditor document that is neither NULL nor the text ``'NULL'``."""
    return null_sentinel(c).isNotNull()


# ----------------------------------------------------------- classifier pivot

def _greatest_name(cls: Column, type_code: int) -> Column:
    names = F.transform(F.filter(cls, lambda c: c["cod_tipo"] == type_code), lambda c: c["nome"])
    return F.array_max(names)


def _segments_of(cls: Column, type_code: int, name: Column) -> Column:
    """Segment list of the first classifier of ``type_code`` named ``name``."""
    first = F.get(F.filter(cls, lambda c: (c["cod_tipo"] == type_code) & (c["nome"] == name)), 0)
    return first["valores"]


def with_classifier_pivot(e: DataFrame, segments: bool = False) -> DataFrame:
    """Add ``natureza``, ``fonte``, ``programa`` (greatest name per type) and ``produto_id``.

    With ``segments`` the segment lists of the chosen nature, source and
    programme are kept too (``seg_natureza``, ``seg_fonte``, ``seg_programa``).
    """
    cls = cj.classifiers("classificadores", ["cod_tipo", "nome", "valores"] if segments else ["cod_tipo", "nome"])
    out = (e.withColumn("_cls", cls)
            .withColumn("natureza", _greatest_name(F.col("_cls"), cj.EXPENSE_NATURE))
            .withColumn("fonte", _greatest_name(F.col("_cls"), cj.FUNDING_SOURCE))
            .withColumn("programa", _greatest_name(F.col("_cls"), cj.WORK_PROGRAM)))
    if segments:
        out = (out.withColumn("seg_natureza", _segments_of(F.col("_cls"), cj.EXPENSE_NATURE, F.col("natureza")))
                  .withColumn("seg_fonte", _segments_of(F.col("_cls"), cj.FUNDING_SOURCE, F.col("fonte")))
                  .withColumn("seg_programa", _segments_of(F.col("_cls"), cj.WORK_PROGRAM, F.col("programa"))))
    return out.drop("_cls")


def pivot_per_commitment(e: DataFrame, segments: bool = False) -> DataFrame:
    """:func:`with_classifier_pivot` with one row per commitment id, without the JSON column.

    The classifier JSON is reduced on every raw row before the copies of an
    id are dropped, so the shuffle that drops them carries the few pivoted
    columns instead of the JSON text (copies are identical, so reducing a
    copy gives the same values).
    """
    return distinct_commitments(with_classifier_pivot(e, segments).drop("classificadores"))


def commitment_classifier_pivot(empenhos: DataFrame) -> DataFrame:
    """One row per commitment: its expense nature, funding source, work programme and first product."""
    product_ids = F.transform(cj.products("produto", ["id"]), lambda p: p["id"])
    e = empenhos.select("id", "classificadores", F.array_min(product_ids).alias("produto_id"))
    return pivot_per_commitment(e).select("id", "natureza", "fonte", "programa", "produto_id")


_DEDUP_SQL = "WITH e AS (SELECT DISTINCT ON (id) * FROM empenhos)"

_CLS_SQL = _DEDUP_SQL + """,
x AS (SELECT e.id, unnest(range(CAST(json_array_length(e.classificadores) AS BIGINT))) AS pos FROM e),
cls AS (SELECT x.id, x.pos, json_extract(e.classificadores, '$[' || x.pos || ']') AS c FROM x JOIN e USING (id)),
ct AS (SELECT id, pos, CAST(c->>'codigoTipoClassificador' AS INTEGER) AS cod_tipo, c->>'nomeClassificador' AS nome,
              c->'valoresClassificador' AS valores FROM cls),
piv AS (SELECT e.id,
          (SELECT max(nome) FROM ct WHERE ct.id = e.id AND cod_tipo = 33) AS natureza,
          (SELECT max(nome) FROM ct WHERE ct.id = e.id AND cod_tipo = 28) AS fonte,
          (SELECT max(nome) FROM ct WHERE ct.id = e.id AND cod_tipo = 67) AS programa
        FROM e),
seg AS (SELECT piv.*,
          (SELECT valores FROM ct WHERE ct.id = piv.id AND cod_tipo = 33 AND nome = piv.natureza ORDER BY pos LIMIT 1) AS seg_natureza,
          (SELECT valores FROM ct WHERE ct.id = piv.id AND cod_tipo = 28 AND nome = piv.fonte ORDER BY pos LIMIT 1) AS seg_fonte,
          (SELECT valores FROM ct WHERE ct.id = piv.id AND cod_tipo = 67 AND nome = piv.programa ORDER BY pos LIMIT 1) AS seg_programa
        FROM piv)
"""

COMMITMENT_CLASSIFIER_PIVOT_SQL = _CLS_SQL + """,
prod AS (SELECT e.id, min(CAST(json_extract_string(e.produto, '$[' || p.pos || '].id') AS BIGINT)) AS produto_id
         FROM e, (SELECT id, unnest(range(CAST(json_array_length(produto) AS BIGINT))) AS pos FROM e) p
         WHERE p.id = e.id GROUP BY e.id)
SELECT piv.id, natureza, fonte, programa, prod.produto_id FROM piv LEFT JOIN prod USING (id)
"""


def _seg(c: str, i: int) -> Column:
    return F.get(F.col(c), i)


def expense_category_totals(empenhos: DataFrame) -> DataFrame:
    """Committed value per year by economic category and group of each commitment's nature."""
    e = pivot_per_commitment(empenhos.select("id", "ano", "valor", "classificadores"), segments=True)
    return (e.groupBy("ano", _seg("seg_natureza", 0).alias("categoria"), _seg("seg_natureza", 1).alias("grupo"))
            .agg(F.count(F.lit(1)).alias("qtde_linhas"), F.sum("valor").cast(MONEY_SUM).alias("valor_total"))
            .select("ano", "categoria", "grupo",
                    code_labels("categoria", CATEGORY_LABELS).alias("descricao_categoria"),
                    code_labels("grupo", GROUP_LABELS).alias("descricao_grupo"),
                    "qtde_linhas", "valor_total"))


_CATEGORY_CASE = ("CASE {c} WHEN '3' THEN 'Despesas Correntes' WHEN '4' THEN 'Despesas de Capital' "
                  "WHEN '9' THEN 'Reserva de Contingência' END")
_GROUP_CASE = ("CASE {c} WHEN '1' THEN 'Pessoal e Encargos Sociais' WHEN '2' THEN 'Juros e Encargos da Dívida' "
               "WHEN '3' THEN 'Outras Despesas Correntes' WHEN '4' THEN 'Investimentos' "
               "WHEN '5' THEN 'Inversões Financeiras' WHEN '6' THEN 'Amortização da Dívida' END")
_SOURCE_CASE = ("CASE {c} WHEN '1' THEN 'Recursos Ordinários' WHEN '2' THEN 'Recursos Vinculados' "
                "WHEN '3' THEN 'Recursos Próprios Estaduais' WHEN '5' THEN 'Recursos Próprios' "
                "WHEN '6' THEN 'Recursos Vinculados Estaduais' WHEN '7' THEN 'Transferências Federais' "
                "WHEN '8' THEN 'Operações de Crédito' ELSE 'Outros Recursos' END")

EXPENSE_CATEGORY_TOTALS_SQL = _CLS_SQL + f""",
r AS (SELECT e.ano, e.valor, seg.seg_natureza->>0 AS categoria, seg.seg_natureza->>1 AS grupo
      FROM e JOIN seg USING (id))
SELECT ano, categoria, grupo, {_CATEGORY_CASE.format(c='categoria')} AS descricao_categoria,
       {_GROUP_CASE.format(c='grupo')} AS descricao_grupo, count(*) AS qtde_linhas,
       CAST(sum(valor) AS DECIMAL(28,2)) AS valor_total
FROM r GROUP BY ano, categoria, grupo
"""


def funding_source_mix_by_year(empenhos: DataFrame) -> DataFrame:
    """Share of each year's committed value per funding-source label."""
    e = pivot_per_commitment(empenhos.select("id", "ano", "valor", "classificadores"), segments=True)
    label = F.when(F.col("fonte").isNull(), F.lit(None).cast("string")).otherwise(
        code_labels(_seg("seg_fonte", 0), SOURCE_LABELS, SOURCE_DEFAULT_LABEL))
    per_label = (e.groupBy("ano", label.alias("descricao_fonte"))
                 .agg(F.sum("valor").cast(MONEY_SUM).alias("valor_total")))
    year_total = F.sum("valor_total").over(Window.partitionBy("ano"))
    return per_label.withColumn(
        "participacao",
        F.when(year_total == 0, F.lit(None).cast("double"))
         .otherwise(F.col("valor_total").cast("double") / year_total.cast("double")))


FUNDING_SOURCE_MIX_BY_YEAR_SQL = _CLS_SQL + f""",
r AS (SELECT e.ano, e.valor, CASE WHEN seg.fonte IS NULL THEN NULL ELSE {_SOURCE_CASE.format(c="seg.seg_fonte->>0")} END AS descricao_fonte
      FROM e JOIN seg USING (id)),
g AS (SELECT ano, descricao_fonte, CAST(sum(valor) AS DECIMAL(28,2)) AS valor_total FROM r GROUP BY 1, 2),
y AS (SELECT ano, sum(valor) AS t FROM e GROUP BY 1)
SELECT g.ano, g.descricao_fonte, g.valor_total,
       CASE WHEN y.t = 0 THEN NULL ELSE CAST(g.valor_total AS DOUBLE) / CAST(y.t AS DOUBLE) END AS participacao
FROM g JOIN y USING (ano)
"""


def work_program_function_totals(empenhos: DataFrame) -> DataFrame:
    """Commitments and committed value per government function and subfunction."""
    e = pivot_per_commitment(empenhos.select("id", "valor", "classificadores"), segments=True)
    return (e.groupBy(_seg("seg_programa", 3).alias("funcao"), _seg("seg_programa", 4).alias("subfuncao"))
            .agg(F.count(F.lit(1)).alias("qtde_empenhos"), F.sum("valor").cast(MONEY_SUM).alias("valor_total")))


WORK_PROGRAM_FUNCTION_TOTALS_SQL = _CLS_SQL + """
SELECT seg.seg_programa->>3 AS funcao, seg.seg_programa->>4 AS subfuncao, count(*) AS qtde_empenhos,
       CAST(sum(e.valor) AS DECIMAL(28,2)) AS valor_total
FROM e JOIN seg USING (id) GROUP BY 1, 2
"""


def year_over_year_by_nature(empenhos: DataFrame) -> DataFrame:
    """Committed value per expense nature and year, beside the previous year's value."""
    e = pivot_per_commitment(empenhos.select("id", "ano", "valor", "classificadores"))
    per_year = (e.where(F.col("natureza").isNotNull())
                .groupBy("natureza", "ano")
                .agg(F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("valor_total")))
    prev_year = Window.partitionBy("natureza").orderBy("ano").rangeBetween(-1, -1)
    prev = F.max("valor_total").over(prev_year)
    return (per_year.withColumn("valor_anterior", prev.cast(MONEY_SUM))
            .withColumn("variacao",
                        F.when(F.col("valor_anterior").isNull() | (F.col("valor_anterior") == 0),
                               F.lit(None).cast("double"))
                         .otherwise((F.col("valor_total") - F.col("valor_anterior")).cast("double")
                                    / F.col("valor_anterior").cast("double"))))


YEAR_OVER_YEAR_BY_NATURE_SQL = _CLS_SQL + """,
g AS (SELECT piv.natureza, e.ano, CAST(coalesce(sum(e.valor), 0) AS DECIMAL(28,2)) AS valor_total
      FROM e JOIN piv USING (id) WHERE piv.natureza IS NOT NULL GROUP BY 1, 2)
SELECT g.natureza, g.ano, g.valor_total, p.valor_total AS valor_anterior,
       CASE WHEN p.valor_total IS NULL OR p.valor_total = 0 THEN NULL
            ELSE CAST(g.valor_total - p.valor_total AS DOUBLE) / CAST(p.valor_total AS DOUBLE) END AS variacao
FROM g LEFT JOIN g p ON p.natureza = g.natureza AND p.ano = g.ano - 1
"""


# ---------------------------------------------------------------- unit totals

def unit_year_totals(empenhos: DataFrame) -> DataFrame:
    """Committed, cancelled and annulled value and counts per unit code (NULL a group) and year."""
    e = distinct_commitments(empenhos.select("id", "codigo", "codigoug", "ano", "valor",
                                             "statusdocumento", "tipoalteracao"))
    return (e.groupBy("codigoug", "ano")
            .agg(F.count(F.lit(1)).alias("qtde_linhas"), F.count_distinct("codigo").alias("qtde_empenhos"),
                 F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("valor_total"),
                 F.coalesce(F.sum(F.when(F.col("statusdocumento") == "CANCELADO", F.col("valor"))), zero())
                  .cast(MONEY_SUM).alias("valor_cancelado"),
                 F.coalesce(F.sum(F.when(F.col("tipoalteracao") == "ANULACAO", F.col("valor"))), zero())
                  .cast(MONEY_SUM).alias("valor_anulacao")))


UNIT_YEAR_TOTALS_SQL = _DEDUP_SQL + """
SELECT codigoug, ano, count(*) AS qtde_linhas, count(DISTINCT codigo) AS qtde_empenhos,
       CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS valor_total,
       CAST(coalesce(sum(CASE WHEN statusdocumento = 'CANCELADO' THEN valor END), 0) AS DECIMAL(28,2)) AS valor_cancelado,
       CAST(coalesce(sum(CASE WHEN tipoalteracao = 'ANULACAO' THEN valor END), 0) AS DECIMAL(28,2)) AS valor_anulacao
FROM e GROUP BY codigoug, ano
"""


def monthly_cumulative_by_unit(empenhos: DataFrame) -> DataFrame:
    """Committed value per unit and issue month, with a running total within the fiscal year."""
    e = distinct_commitments(empenhos.select("id", "codigoug", "ano", "valor", "dataemissao"))
    e = e.withColumn("data_emissao", date_from_text("dataemissao"))
    per_month = (e.where(F.col("codigoug").isNotNull() & F.col("data_emissao").isNotNull())
                 .groupBy("codigoug", "ano", F.month("data_emissao").alias("mes"))
                 .agg(F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("valor_mes")))
    w = Window.partitionBy("codigoug", "ano").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("acumulado", F.sum("valor_mes").over(w).cast("decimal(38,2)"))


MONTHLY_CUMULATIVE_BY_UNIT_SQL = _DEDUP_SQL + """,
m AS (SELECT codigoug, ano, CAST(month(CAST(substr(dataemissao, 1, 10) AS DATE)) AS INTEGER) AS mes,
             CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS valor_mes
      FROM e WHERE codigoug IS NOT NULL AND dataemissao IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(sum(valor_mes) OVER (PARTITION BY codigoug, ano ORDER BY mes) AS DECIMAL(38,2)) AS acumulado FROM m
"""


def top_creditors_per_year(empenhos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` creditors (tax id digits) with the largest posted value per fiscal year."""
    e = distinct_commitments(empenhos.select("id", "ano", "codigocredor", "valor", "statusdocumento"))
    e = (e.where((F.col("statusdocumento") == "CONTABILIZADO") & valid_document())
          .withColumn("digitos", digits_only("codigocredor"))
          .where(F.col("digitos") != ""))
    per_creditor = (e.groupBy("ano", "digitos")
                    .agg(F.sum("valor").cast(MONEY_SUM).alias("valor_total"),
                         F.count(F.lit(1)).alias("qtde_linhas")))
    w = Window.partitionBy("ano").orderBy(F.desc_nulls_last("valor_total"), F.asc("digitos"))
    return (per_creditor.withColumn("posicao", F.row_number().over(w))
            .where(F.col("posicao") <= k)
            .select("ano", F.col("posicao").cast("int"), "digitos", "valor_total", "qtde_linhas"))


TOP_CREDITORS_PER_YEAR_SQL = _DEDUP_SQL + """,
c AS (SELECT ano, regexp_replace(codigocredor, '[^0-9]', '', 'g') AS digitos, valor FROM e
      WHERE statusdocumento = 'CONTABILIZADO' AND codigocredor IS NOT NULL AND codigocredor <> 'NULL'),
g AS (SELECT ano, digitos, CAST(sum(valor) AS DECIMAL(28,2)) AS valor_total, count(*) AS qtde_linhas
      FROM c WHERE digitos <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ano ORDER BY valor_total DESC NULLS LAST, digitos) AS posicao FROM g)
SELECT ano, CAST(posicao AS INTEGER) AS posicao, digitos, valor_total, qtde_linhas FROM r WHERE posicao <= 10
"""


# ------------------------------------------------------------------- payments

def distinct_orders(ordens: DataFrame) -> DataFrame:
    """Payment orders with repeated rows removed (rows sharing ``codigo`` are copies)."""
    return ordens.dropDuplicates(["codigo"])


def commitment_payment_balance(empenhos: DataFrame, ordens: DataFrame) -> DataFrame:
    """Committed value against paid, reversed and withheld orders per commitment number and unit.

    Orders are summed per (commitment, unit) before the join, so the join
    sees one row per key on each side.
    """
    e = distinct_commitments(empenhos.select("id", "codigo", "codigoug", "valor"))
    committed = (e.where(F.col("codigoug").isNotNull())
                 .groupBy("codigo", "codigoug")
                 .agg(F.sum("valor").cast(MONEY_SUM).alias("valor_empenhado")))

    def by_type(t: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("tipo") == t, F.col("valor"))), zero()).cast(MONEY_SUM)

    paid = (distinct_orders(ordens)
            .groupBy(F.col("codigone").alias("codigo"), "codigoug")
            .agg(F.count(F.lit(1)).alias("qtde_ordens"), by_type("PAGAMENTO").alias("valor_pago"),
                 by_type("ESTORNO").alias("valor_estornado"), by_type("RETENCAO").alias("valor_retido")))
    j = committed.join(paid, ["codigo", "codigoug"], "left")
    return j.select(
        "codigo", "codigoug", "valor_empenhado",
        F.coalesce("qtde_ordens", F.lit(0)).cast("bigint").alias("qtde_ordens"),
        F.coalesce("valor_pago", zero()).alias("valor_pago"),
        F.coalesce("valor_estornado", zero()).alias("valor_estornado"),
        F.coalesce("valor_retido", zero()).alias("valor_retido"),
    ).withColumn("saldo", (F.col("valor_empenhado") - F.col("valor_pago") + F.col("valor_estornado"))
                 .cast("decimal(30,2)"))


COMMITMENT_PAYMENT_BALANCE_SQL = _DEDUP_SQL + """,
c AS (SELECT codigo, codigoug, CAST(sum(valor) AS DECIMAL(28,2)) AS valor_empenhado FROM e
      WHERE codigoug IS NOT NULL GROUP BY 1, 2),
o AS (SELECT DISTINCT ON (codigo) * FROM ordem_bancaria_orcamentaria),
p AS (SELECT codigone, codigoug, count(*) AS n,
             sum(CASE WHEN tipo = 'PAGAMENTO' THEN valor END) AS pago,
             sum(CASE WHEN tipo = 'ESTORNO' THEN valor END) AS estornado,
             sum(CASE WHEN tipo = 'RETENCAO' THEN valor END) AS retido
      FROM o GROUP BY 1, 2)
SELECT c.codigo, c.codigoug, c.valor_empenhado, CAST(coalesce(p.n, 0) AS BIGINT) AS qtde_ordens,
       CAST(coalesce(p.pago, 0) AS DECIMAL(28,2)) AS valor_pago,
       CAST(coalesce(p.estornado, 0) AS DECIMAL(28,2)) AS valor_estornado,
       CAST(coalesce(p.retido, 0) AS DECIMAL(28,2)) AS valor_retido,
       CAST(c.valor_empenhado - coalesce(p.pago, 0) + coalesce(p.estornado, 0) AS DECIMAL(30,2)) AS saldo
FROM c LEFT JOIN p ON p.codigone = c.codigo AND p.codigoug = c.codigoug
"""


def unpaid_commitments(empenhos: DataFrame, ordens: DataFrame) -> DataFrame:
    """Posted commitments (number and unit) that no payment order points to."""
    e = distinct_commitments(empenhos.select("id", "codigo", "codigoug", "ano", "valor", "statusdocumento",
                                             "dataemissao"))
    posted = F.col("statusdocumento") == "CONTABILIZADO"
    pairs = (e.where(F.col("codigoug").isNotNull())
             .groupBy("codigo", "codigoug")
             .agg(F.max(posted.cast("int")).alias("_posted"), F.min("ano").alias("ano"),
                  F.sum(F.when(posted, F.col("valor"))).cast(MONEY_SUM).alias("valor_total"),
                  F.min(F.when(posted, date_from_text("dataemissao"))).alias("primeira_emissao"))
             .where(F.col("_posted") == 1))
    keys = ordens.select(F.col("codigone").alias("codigo"), "codigoug").distinct()
    return (pairs.join(keys, ["codigo", "codigoug"], "left_anti")
            .select("codigo", "codigoug", "ano", "valor_total", "primeira_emissao"))


UNPAID_COMMITMENTS_SQL = _DEDUP_SQL + """,
g AS (SELECT codigo, codigoug, max(CASE WHEN statusdocumento = 'CONTABILIZADO' THEN 1 ELSE 0 END) AS posted,
             min(ano) AS ano, CAST(sum(CASE WHEN statusdocumento = 'CONTABILIZADO' THEN valor END) AS DECIMAL(28,2)) AS valor_total,
             min(CASE WHEN statusdocumento = 'CONTABILIZADO' THEN CAST(substr(dataemissao, 1, 10) AS DATE) END) AS primeira_emissao
      FROM e WHERE codigoug IS NOT NULL GROUP BY 1, 2)
SELECT codigo, codigoug, ano, valor_total, primeira_emissao FROM g
WHERE posted = 1 AND NOT EXISTS (SELECT 1 FROM ordem_bancaria_orcamentaria o
                                 WHERE o.codigone = g.codigo AND o.codigoug = g.codigoug)
"""


def orphan_payment_orders(ordens: DataFrame, empenhos: DataFrame) -> DataFrame:
    """Payment orders whose (commitment number, unit) matches no commitment."""
    keys = empenhos.select(F.col("codigo").alias("_c"), F.col("codigoug").alias("_u")).distinct()
    o = distinct_orders(ordens)
    return o.join(keys, (o.codigone == keys._c) & (o.codigoug == keys._u), "left_anti")


ORPHAN_PAYMENT_ORDERS_SQL = """
SELECT DISTINCT * FROM ordem_bancaria_orcamentaria o
WHERE NOT EXISTS (SELECT 1 FROM empenhos e WHERE e.codigo = o.codigone AND e.codigoug = o.codigoug)
"""


# -------------------------------------------------------------- JSON checks

def item_total_mismatch(empenhos: DataFrame) -> DataFrame:
    """Commitments with items whose exact item sum differs from the committed value.

    Each raw row is checked where it lies and only the mismatching rows are
    shuffled to drop copies of an id.
    """
    e = empenhos.select("id", "codigo", "valor", "itens")
    vals = F.transform(cj.items("itens", fields=["valor"]), lambda i: i["valor"])
    e = e.withColumn("_v", vals).where(F.size("_v") >= 1)
    known = F.filter("_v", lambda x: x.isNotNull())
    # Operands of 37 digits: with 38 the sum would lose its last decimal.
    total = F.aggregate(known, F.lit(0).cast(cj.EXACT), lambda acc, x: (
        acc.cast("decimal(37,10)") + x.cast("decimal(37,10)")).cast(cj.EXACT))
    e = (e.withColumn("qtde_itens", F.size("_v").cast("int"))
          .withColumn("soma_itens", F.when(F.size(known) > 0, total)))
    bad = (e.where(F.col("valor").isNull() | F.col("soma_itens").isNull()
                   | (F.col("valor") != F.col("soma_itens")))
            .select("id", "codigo", "valor", "qtde_itens", "soma_itens",
                    (F.col("valor") - F.col("soma_itens").cast("decimal(37,10)")).cast(cj.EXACT).alias("diferenca")))
    return distinct_commitments(bad)


ITEM_TOTAL_MISMATCH_SQL = _DEDUP_SQL + """,
x AS (SELECT id, unnest(range(CAST(json_array_length(itens) AS BIGINT))) AS pos FROM e),
v AS (SELECT x.id, CAST(json_extract_string(e.itens, '$[' || x.pos || '].valor') AS DECIMAL(38,10)) AS v
      FROM x JOIN e USING (id)),
g AS (SELECT id, CAST(count(*) AS INTEGER) AS qtde_itens, CAST(sum(v) AS DECIMAL(38,10)) AS soma_itens FROM v GROUP BY id)
SELECT e.id, e.codigo, e.valor, g.qtde_itens, g.soma_itens, CAST(e.valor - g.soma_itens AS DECIMAL(38,10)) AS diferenca
FROM e JOIN g USING (id)
WHERE e.valor IS NULL OR g.soma_itens IS NULL OR e.valor <> g.soma_itens
"""


def exact_product(a: Column, b: Column) -> Column:
    """Product of two numbers with ten decimals, rounded half away from zero to cents without an earlier rounding.

    Both are split into whole numbers and fractions, whose partial products are exact; the result may have 26 whole digits.
    """
    def split(x: Column) -> tuple[Column, Column]:
        size = F.abs(x).cast("decimal(37,10)")
        whole = F.floor(size).cast("decimal(27,0)")
        return whole, (size - whole).cast("decimal(10,10)")

    (wa, fa), (wb, fb) = split(a), split(b)
    most = ((wa * wb).cast("decimal(36,10)") + (wa * fb).cast("decimal(36,10)") + (fa * wb).cast("decimal(36,10)")).cast("decimal(37,10)")
    cents = F.floor(most, F.lit(2)).cast("decimal(29,2)")
    rest = F.round((most - cents).cast("decimal(11,10)") + fa * fb, 2).cast("decimal(4,2)")
    return (F.when((a < 0) != (b < 0), -1).otherwise(1).cast("decimal(1,0)") * (cents + rest)).cast("decimal(38,2)")


def product_total_mismatch(empenhos: DataFrame) -> DataFrame:
    """Product lines whose total differs from quantity times unit price rounded to cents.

    Lines are checked on the raw rows; only mismatching lines are shuffled
    to drop the copies of a commitment.
    """
    p = unnest(empenhos, cj.products("produto", ["id", "quantidade", "preco_unitario", "preco_total"]), ["id"],
               "posicao", "p")
    p = p.where(F.col("p.quantidade").isNotNull() & F.col("p.preco_unitario").isNotNull()
                & F.col("p.preco_total").isNotNull())
    return (p.withColumn("esperado", exact_product(F.col("p.quantidade"), F.col("p.preco_unitario")))
             .where(F.col("p.preco_total") != F.col("esperado"))
             .select("id", "posicao", F.col("p.id").alias("id_produto"), F.col("p.quantidade").alias("quantidade"),
                     F.col("p.preco_unitario").alias("preco_unitario"), F.col("p.preco_total").alias("preco_total"),
                     "esperado")
             .dropDuplicates(["id", "posicao"]))


PRODUCT_TOTAL_MISMATCH_SQL = _DEDUP_SQL + """,
x AS (SELECT id, unnest(range(CAST(json_array_length(produto) AS BIGINT))) AS pos FROM e),
p AS (SELECT x.id, x.pos, json_extract(e.produto, '$[' || x.pos || ']') AS j FROM x JOIN e USING (id)),
t AS (SELECT id, CAST(pos AS INTEGER) AS posicao, CAST(j->>'id' AS BIGINT) AS id_produto,
             CAST(j->>'quantidade' AS DECIMAL(38,10)) AS quantidade, CAST(j->>'precoUnitario' AS DECIMAL(38,10)) AS preco_unitario,
             CAST(j->>'precoTotal' AS DECIMAL(38,10)) AS preco_total FROM p)
SELECT *, CAST(round(CAST(quantidade AS DECIMAL(20,10)) * CAST(preco_unitario AS DECIMAL(20,10)), 2) AS DECIMAL(38,2)) AS esperado
FROM t WHERE quantidade IS NOT NULL AND preco_unitario IS NOT NULL AND preco_total IS NOT NULL
  AND preco_total <> round(CAST(quantidade AS DECIMAL(20,10)) * CAST(preco_unitario AS DECIMAL(20,10)), 2)
"""


def classifier_segment_conflicts(empenhos: DataFrame) -> DataFrame:
    """Classifier names written with two or more different segment lists."""
    cls = unnest(empenhos, cj.classifiers("classificadores", ["cod_tipo", "nome", "valores"]), ["id"], "_pos", "c")
    cls = cls.select("id", F.col("c.cod_tipo").alias("cod_tipo"), F.col("c.nome").alias("nome"),
                     F.col("c.valores").alias("valores")).where(F.col("nome").isNotNull())
    # One pass: both distinct counts in one aggregate (a NULL list counts as a variant of its own).
    return (cls.groupBy("cod_tipo", "nome")
            .agg(F.count_distinct(F.struct("valores")).cast("int").alias("variantes"),
                 F.count_distinct("id").alias("qtde_empenhos"),
                 F.coalesce(F.max(F.col("nome") == F.array_join("valores", ".")), F.lit(False))
                  .alias("segmentos_nome"))
            .where(F.col("variantes") >= 2)
            .select("cod_tipo", "nome", "variantes", "qtde_empenhos", "segmentos_nome"))


CLASSIFIER_SEGMENT_CONFLICTS_SQL = _CLS_SQL + """,
n AS (SELECT id, cod_tipo, nome, valores FROM ct WHERE nome IS NOT NULL),
l AS (SELECT cod_tipo, nome, CAST(count(DISTINCT coalesce(CAST(valores AS VARCHAR), '<none>')) AS INTEGER) AS variantes,
             coalesce(bool_or(nome = array_to_string(CAST(valores AS VARCHAR[]), '.')), false) AS segmentos_nome,
             count(DISTINCT id) AS qtde_empenhos
      FROM n GROUP BY 1, 2)
SELECT cod_tipo, nome, variantes, qtde_empenhos, segmentos_nome FROM l WHERE variantes >= 2
"""


# ------------------------------------------------------------------ creditors

def creditor_documents_by_digits(empenhos: DataFrame) -> DataFrame:
    """Tax ids (digits only) written in more than one form, with every form."""
    e = distinct_commitments(empenhos.select("id", "codigocredor")).where(valid_document())
    forms = (e.withColumn("digitos", digits_only("codigocredor")).where(F.col("digitos") != "")
             .groupBy("digitos", "codigocredor").agg(F.count(F.lit(1)).alias("_n")))
    return (forms.groupBy("digitos")
            .agg(F.array_sort(F.collect_list("codigocredor")).alias("formas"),
                 F.count(F.lit(1)).cast("int").alias("qtde_formas"),
                 F.sum("_n").cast("bigint").alias("qtde_linhas"))
            .where(F.col("qtde_formas") >= 2))


CREDITOR_DOCUMENTS_BY_DIGITS_SQL = _DEDUP_SQL + """,
f AS (SELECT regexp_replace(codigocredor, '[^0-9]', '', 'g') AS digitos, codigocredor, count(*) AS n FROM e
      WHERE codigocredor IS NOT NULL AND codigocredor <> 'NULL' GROUP BY 1, 2)
SELECT digitos, list_sort(list(codigocredor)) AS formas, CAST(count(*) AS INTEGER) AS qtde_formas,
       CAST(sum(n) AS BIGINT) AS qtde_linhas
FROM f WHERE digitos <> '' GROUP BY digitos HAVING count(*) >= 2
"""


def latest_first(date_col: Column, *tiebreak: Column) -> Column:
    """Ordering key for "latest date first, NULL dates last, then the tiebreaks": take its max."""
    return F.struct(date_col.isNotNull().alias("_dated"), date_col.alias("_date"),
                    *[t.alias(f"_t{i}") for i, t in enumerate(tiebreak)])


def creditor_latest_names(e: DataFrame) -> DataFrame:
    """``(documento, nome_credor)``: each raw document's name on its latest commitment."""
    return (e.where(valid_document())
            .groupBy(F.col("codigocredor").alias("documento"))
            .agg(F.max_by("nomecredor", latest_first(date_from_text("dataemissao"), F.col("id")))
                 .alias("nome_credor")))


def creditor_name_history(empenhos: DataFrame) -> DataFrame:
    """Each document's names over time, marking the one the creditor dimension keeps."""
    e = distinct_commitments(empenhos.select("id", "codigocredor", "nomecredor", "dataemissao"))
    hist = (e.where(valid_document() & F.col("nomecredor").isNotNull())
            .withColumn("_d", date_from_text("dataemissao"))
            .groupBy(F.col("codigocredor").alias("documento"), F.col("nomecredor").alias("nome_credor"))
            .agg(F.min("_d").alias("primeira_emissao"), F.max("_d").alias("ultima_emissao"),
                 F.count(F.lit(1)).alias("qtde_linhas")))
    chosen = creditor_latest_names(e).withColumnRenamed("nome_credor", "_chosen")
    return (hist.join(chosen, "documento", "left")
            .withColumn("atual", F.coalesce(F.col("nome_credor") == F.col("_chosen"), F.lit(False)))
            .drop("_chosen"))


CREDITOR_NAME_HISTORY_SQL = _DEDUP_SQL + """,
v AS (SELECT *, CAST(substr(dataemissao, 1, 10) AS DATE) AS d FROM e WHERE codigocredor IS NOT NULL AND codigocredor <> 'NULL'),
c AS (SELECT DISTINCT ON (codigocredor) codigocredor, nomecredor AS chosen FROM v
      ORDER BY codigocredor, d DESC NULLS LAST, id DESC),
h AS (SELECT codigocredor AS documento, nomecredor AS nome_credor, min(d) AS primeira_emissao, max(d) AS ultima_emissao,
             count(*) AS qtde_linhas FROM v WHERE nomecredor IS NOT NULL GROUP BY 1, 2)
SELECT h.*, coalesce(h.nome_credor = c.chosen, false) AS atual FROM h LEFT JOIN c ON c.codigocredor = h.documento
"""


# ------------------------------------------------------------------- registry

def units_missing_from_registry(empenhos: DataFrame, unidades: DataFrame) -> DataFrame:
    """Unit codes and years on commitments with no registry row for that year."""
    e = distinct_commitments(empenhos.select("id", "codigoug", "ano", "valor")).where(F.col("codigoug").isNotNull())
    per_year = (e.groupBy("codigoug", "ano")
                .agg(F.count(F.lit(1)).alias("qtde_linhas"),
                     F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("valor_total")))
    reg_years = unidades.select(F.col("codigo").alias("codigoug"), "ano").distinct()
    reg_codes = unidades.select(F.col("codigo").alias("codigoug")).distinct().withColumn("_known", F.lit(True))
    return (per_year.join(reg_years, ["codigoug", "ano"], "left_anti")
            .join(reg_codes, "codigoug", "left")
            .select("codigoug", "ano", "qtde_linhas", "valor_total",
                    F.coalesce("_known", F.lit(False)).alias("outro_ano")))


UNITS_MISSING_FROM_REGISTRY_SQL = _DEDUP_SQL + """
SELECT codigoug, ano, count(*) AS qtde_linhas, CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS valor_total,
       codigoug IN (SELECT codigo FROM unidade_gestora WHERE codigo IS NOT NULL) AS outro_ano
FROM e WHERE codigoug IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM unidade_gestora u WHERE u.codigo = e.codigoug AND u.ano = e.ano)
GROUP BY codigoug, ano
"""


def unit_registry_title_changes(unidades: DataFrame) -> DataFrame:
    """Registry rows whose title differs from the same unit's latest earlier year."""
    u = unidades.where(F.col("codigo").isNotNull()).dropDuplicates(["codigo", "ano"])
    w = Window.partitionBy("codigo").orderBy("ano")
    return (u.select("codigo", "ano", "titulo",
                     F.lag("ano").over(w).alias("ano_anterior"), F.lag("titulo").over(w).alias("titulo_anterior"))
             .where(F.col("ano_anterior").isNotNull() & (F.col("titulo") != F.col("titulo_anterior"))))


UNIT_REGISTRY_TITLE_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT * FROM unidade_gestora WHERE codigo IS NOT NULL),
l AS (SELECT codigo, ano, titulo, lag(ano) OVER (PARTITION BY codigo ORDER BY ano) AS ano_anterior,
             lag(titulo) OVER (PARTITION BY codigo ORDER BY ano) AS titulo_anterior FROM u)
SELECT * FROM l WHERE ano_anterior IS NOT NULL AND titulo <> titulo_anterior
"""


# ---------------------------------------------------------------------- dates

def posting_before_issue(empenhos: DataFrame) -> DataFrame:
    """Commitments whose posting date is earlier than their issue date."""
    e = distinct_commitments(empenhos.select("id", "codigo", "codigoug", "dataemissao", "datacontabilizacao"))
    e = e.select("id", "codigo", "codigoug", date_from_text("dataemissao").alias("data_emissao"),
                 posting_date("datacontabilizacao").alias("data_contabilizacao"))
    return (e.where(F.col("data_contabilizacao") < F.col("data_emissao"))
             .withColumn("dias", F.datediff("data_contabilizacao", "data_emissao").cast("int")))


POSTING_BEFORE_ISSUE_SQL = _DEDUP_SQL + """,
d AS (SELECT id, codigo, codigoug, CAST(substr(dataemissao, 1, 10) AS DATE) AS data_emissao,
             CAST(substr(nullif(datacontabilizacao, 'NULL'), 1, 10) AS DATE) AS data_contabilizacao FROM e)
SELECT *, CAST(data_contabilizacao - data_emissao AS INTEGER) AS dias FROM d WHERE data_contabilizacao < data_emissao
"""


def issue_date_bounds(empenhos: DataFrame) -> DataFrame:
    """Earliest and latest issue date and the whole calendar years they span (one row)."""
    d = date_from_text("dataemissao")
    b = empenhos.agg(F.min(d).alias("data_min"), F.max(d).alias("data_max"))
    return (b.withColumn("inicio", F.trunc("data_min", "year"))
             .withColumn("fim", F.date_sub(F.add_months(F.trunc("data_max", "year"), 12), 1))
             .withColumn("dias", (F.datediff("fim", "inicio") + 1).cast("int")))


ISSUE_DATE_BOUNDS_SQL = """
WITH b AS (SELECT min(CAST(substr(dataemissao, 1, 10) AS DATE)) AS data_min,
                  max(CAST(substr(dataemissao, 1, 10) AS DATE)) AS data_max FROM empenhos)
SELECT data_min, data_max, make_date(year(data_min), 1, 1) AS inicio, make_date(year(data_max), 12, 31) AS fim,
       CAST(make_date(year(data_max), 12, 31) - make_date(year(data_min), 1, 1) + 1 AS INTEGER) AS dias FROM b
"""


# ------------------------------------------------------------------- products

def product_unit_price_by_year(empenhos: DataFrame) -> DataFrame:
    """Per generic product and fiscal year: lines, quantity, weighted mean and range of unit price."""
    e = distinct_commitments(empenhos.select("id", "ano", "produto"))
    p = unnest(e, cj.products("produto", ["id", "quantidade", "preco_unitario", "preco_total"]), ["ano"],
               "_pos", "p").where(F.col("p.id").isNotNull())
    both = F.col("p.quantidade").isNotNull() & F.col("p.preco_total").isNotNull()
    g = (p.groupBy(F.col("p.id").alias("id_produto"), "ano")
         .agg(F.count(F.lit(1)).alias("qtde"), F.sum("p.quantidade").cast(cj.EXACT).alias("quantidade_total"),
              F.min("p.preco_unitario").alias("preco_min"), F.max("p.preco_unitario").alias("preco_max"),
              F.sum(F.when(both, F.col("p.preco_total"))).alias("_t"),
              F.sum(F.when(both, F.col("p.quantidade"))).alias("_q")))
    return (g.withColumn("preco_medio", F.when(F.col("_q") != 0, F.col("_t").cast("double") / F.col("_q").cast("double")))
             .drop("_t", "_q"))


PRODUCT_UNIT_PRICE_BY_YEAR_SQL = _DEDUP_SQL + """,
x AS (SELECT id, unnest(range(CAST(json_array_length(produto) AS BIGINT))) AS pos FROM e),
p AS (SELECT e.ano, json_extract(e.produto, '$[' || x.pos || ']') AS j FROM x JOIN e USING (id)),
t AS (SELECT ano, CAST(j->>'id' AS BIGINT) AS id_produto, CAST(j->>'quantidade' AS DECIMAL(38,10)) AS q,
             CAST(j->>'precoUnitario' AS DECIMAL(38,10)) AS u, CAST(j->>'precoTotal' AS DECIMAL(38,10)) AS tot FROM p)
SELECT id_produto, ano, count(*) AS qtde, CAST(sum(q) AS DECIMAL(38,10)) AS quantidade_total,
       min(u) AS preco_min, max(u) AS preco_max,
       CASE WHEN sum(CASE WHEN tot IS NOT NULL THEN q END) <> 0
            THEN CAST(sum(CASE WHEN q IS NOT NULL THEN tot END) AS DOUBLE) / CAST(sum(CASE WHEN tot IS NOT NULL THEN q END) AS DOUBLE)
       END AS preco_medio
FROM t WHERE id_produto IS NOT NULL GROUP BY 1, 2
"""


def named_product_elements(e: DataFrame) -> DataFrame:
    """Product elements with an id and a name, beside their commitment's id and issue date."""
    p = unnest(e, cj.products("produto", ["id", "nome", "unidade"]),
               ["id", date_from_text("dataemissao").alias("data_emissao")], "posicao", "p")
    return (p.where(F.col("p.id").isNotNull() & F.col("p.nome").isNotNull())
             .select("id", "data_emissao", "posicao", F.col("p.id").alias("id_produto"),
                     F.col("p.nome").alias("nome"), F.col("p.unidade").alias("unidade")))


def latest_product_key() -> Column:
    """Latest issue date (NULL last), then highest commitment id, then lowest array position."""
    return latest_first(F.col("data_emissao"), F.col("id"), -F.col("posicao"))


def product_name_variants(empenhos: DataFrame) -> DataFrame:
    """Generic products named differently across commitments, with all names and the kept one."""
    e = distinct_commitments(empenhos.select("id", "dataemissao", "produto"))
    p = named_product_elements(e)
    per_name = p.groupBy("id_produto", "nome").agg(F.max(latest_product_key()).alias("_k"))
    return (per_name.groupBy("id_produto")
            .agg(F.array_sort(F.collect_list("nome")).alias("nomes"),
                 F.count(F.lit(1)).cast("int").alias("qtde_nomes"),
                 F.max_by("nome", "_k").alias("nome_atual"))
            .where(F.col("qtde_nomes") >= 2))


PRODUCT_NAME_VARIANTS_SQL = _DEDUP_SQL + """,
x AS (SELECT id, unnest(range(CAST(json_array_length(produto) AS BIGINT))) AS pos FROM e),
p AS (SELECT e.id, x.pos, CAST(substr(e.dataemissao, 1, 10) AS DATE) AS d,
             json_extract(e.produto, '$[' || x.pos || ']') AS j FROM x JOIN e USING (id)),
t AS (SELECT id, pos, d, CAST(j->>'id' AS BIGINT) AS id_produto, j->>'nomeProdutoGenerico' AS nome FROM p),
n AS (SELECT * FROM t WHERE id_produto IS NOT NULL AND nome IS NOT NULL),
k AS (SELECT DISTINCT ON (id_produto) id_produto, nome AS nome_atual FROM n ORDER BY id_produto, d DESC NULLS LAST, id DESC, pos),
v AS (SELECT id_produto, list_sort(list(DISTINCT nome)) AS nomes, CAST(count(DISTINCT nome) AS INTEGER) AS qtde_nomes
      FROM n GROUP BY 1 HAVING count(DISTINCT nome) >= 2)
SELECT v.*, k.nome_atual FROM v JOIN k USING (id_produto)
"""


# ------------------------------------------------------------------- id audit

def commitment_id_audit(empenhos: DataFrame) -> DataFrame:
    """Ids on two or more rows, telling exact copies from conflicting versions.

    Only ids that repeat are compared column by column, so the full-row
    grouping touches a small fraction of the table.
    """
    counts = empenhos.groupBy("id").agg(F.count(F.lit(1)).alias("linhas")).where(F.col("linhas") >= 2)
    repeated = empenhos.join(counts.select("id"), "id", "left_semi")
    versions = (repeated.groupBy(*empenhos.columns).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("id").agg(F.count(F.lit(1)).alias("versoes")))
    return (counts.join(versions, "id")
            .select("id", "linhas", "versoes", (F.col("versoes") == 1).alias("copias_identicas")))


COMMITMENT_ID_AUDIT_SQL = """
WITH c AS (SELECT id, count(*) AS linhas FROM empenhos GROUP BY id HAVING count(*) >= 2),
v AS (SELECT id, count(*) AS versoes FROM (SELECT DISTINCT * FROM empenhos WHERE id IN (SELECT id FROM c)) GROUP BY id)
SELECT c.id, c.linhas, v.versoes, v.versoes = 1 AS copias_identicas FROM c JOIN v USING (id)
"""


# ------------------------------------------- concentration, lag, cancellation

def supplier_concentration_by_unit(empenhos: DataFrame, k: int = 5) -> DataFrame:
    """How concentrated each unit's posted spending is among its creditors, per fiscal year.

    Creditors are tax-id digits (punctuated and bare forms merge).  Per unit
    and year: number of creditors, posted value, value and share of the
    ``k`` largest creditors, and the Herfindahl index (sum of squared value
    shares, 1.0 when one creditor takes everything).  Values are summed per
    creditor first; the totals are plain aggregates and the top ``k`` comes
    from a ranked filter that Spark limits per group before its shuffle, so
    no task holds all creditors of a large unit.
    """
    e = distinct_commitments(empenhos.select("id", "codigoug", "ano", "codigocredor", "valor", "statusdocumento"))
    e = (e.where((F.col("statusdocumento") == "CONTABILIZADO") & F.col("codigoug").isNotNull() & valid_document())
          .withColumn("digitos", digits_only("codigocredor"))
          .where(F.col("digitos") != ""))
    per_creditor = (e.groupBy("codigoug", "ano", "digitos")
                    .agg(F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("v")))
    totals = (per_creditor.groupBy("codigoug", "ano")
              .agg(F.count(F.lit(1)).alias("qtde_credores"),
                   F.sum("v").cast(MONEY_SUM).alias("valor_total"),
                   F.sum(F.col("v").cast("double") * F.col("v").cast("double")).alias("_sq")))
    rank = Window.partitionBy("codigoug", "ano").orderBy(F.desc("v"), F.asc("digitos"))
    top = (per_creditor.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= k)
           .groupBy("codigoug", "ano").agg(F.sum("v").cast(MONEY_SUM).alias("valor_maiores")))
    total = F.col("valor_total").cast("double")
    return (totals.join(top, ["codigoug", "ano"])
            .select("codigoug", "ano", "qtde_credores", "valor_total", "valor_maiores",
                    F.when(total != 0, F.col("valor_maiores").cast("double") / total).alias("participacao_maiores"),
                    F.when(total != 0, F.col("_sq") / (total * total)).alias("indice_herfindahl")))


SUPPLIER_CONCENTRATION_BY_UNIT_SQL = _DEDUP_SQL + """,
c AS (SELECT codigoug, ano, regexp_replace(codigocredor, '[^0-9]', '', 'g') AS digitos, valor FROM e
      WHERE statusdocumento = 'CONTABILIZADO' AND codigoug IS NOT NULL
        AND codigocredor IS NOT NULL AND codigocredor <> 'NULL'),
v AS (SELECT codigoug, ano, digitos, CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS v
      FROM c WHERE digitos <> '' GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY codigoug, ano ORDER BY v DESC, digitos) AS r FROM v),
g AS (SELECT codigoug, ano, count(*) AS qtde_credores, CAST(sum(v) AS DECIMAL(28,2)) AS valor_total,
             CAST(sum(CASE WHEN r <= 5 THEN v END) AS DECIMAL(28,2)) AS valor_maiores,
             sum(CAST(v AS DOUBLE) * CAST(v AS DOUBLE)) AS sq
      FROM r GROUP BY 1, 2)
SELECT codigoug, ano, qtde_credores, valor_total, valor_maiores,
       CASE WHEN valor_total <> 0 THEN CAST(valor_maiores AS DOUBLE) / CAST(valor_total AS DOUBLE) END
           AS participacao_maiores,
       CASE WHEN valor_total <> 0 THEN sq / (CAST(valor_total AS DOUBLE) * CAST(valor_total AS DOUBLE)) END
           AS indice_herfindahl
FROM g
"""


def payment_lag_by_unit(empenhos: DataFrame, ordens: DataFrame) -> DataFrame:
    """Days from a commitment's issue to its first payment order, per unit and fiscal year.

    A commitment is a (number, unit) pair with at least one posted row; its
    year is its earliest ``ano`` and its issue date its earliest posted issue
    date.  Payment orders of type ``PAGAMENTO`` are reduced to their first
    date per pair before the join.  The median and 90th percentile are exact
    (linear interpolation): the aggregation state counts whole days, so it is
    bounded by the span of days, not by the number of commitments.
    """
    e = distinct_commitments(empenhos.select("id", "codigo", "codigoug", "ano", "statusdocumento", "dataemissao"))
    posted = F.col("statusdocumento") == "CONTABILIZADO"
    pairs = (e.where(F.col("codigoug").isNotNull())
             .groupBy("codigo", "codigoug")
             .agg(F.max(posted.cast("int")).alias("_posted"), F.min("ano").alias("ano"),
                  F.min(F.when(posted, date_from_text("dataemissao"))).alias("_emissao"))
             .where(F.col("_posted") == 1))
    first_paid = (ordens.where(F.col("tipo") == "PAGAMENTO")
                  .groupBy(F.col("codigone").alias("codigo"), "codigoug")
                  .agg(F.min("dataemissao").alias("_pago")))
    lag = F.datediff("_pago", "_emissao")
    return (pairs.join(first_paid, ["codigo", "codigoug"], "left")
            .withColumn("_dias", lag)
            .groupBy("codigoug", "ano")
            .agg(F.count(F.lit(1)).alias("qtde_empenhos"),
                 F.count("_pago").alias("qtde_pagos"),
                 F.percentile("_dias", 0.5).alias("mediana_dias"),
                 F.percentile("_dias", 0.9).alias("p90_dias"),
                 F.avg("_dias").alias("media_dias")))


PAYMENT_LAG_BY_UNIT_SQL = _DEDUP_SQL + """,
g AS (SELECT codigo, codigoug, max(CASE WHEN statusdocumento = 'CONTABILIZADO' THEN 1 ELSE 0 END) AS posted,
             min(ano) AS ano,
             min(CASE WHEN statusdocumento = 'CONTABILIZADO' THEN CAST(substr(dataemissao, 1, 10) AS DATE) END) AS emissao
      FROM e WHERE codigoug IS NOT NULL GROUP BY 1, 2),
p AS (SELECT codigone, codigoug, min(dataemissao) AS pago FROM ordem_bancaria_orcamentaria
      WHERE tipo = 'PAGAMENTO' GROUP BY 1, 2),
d AS (SELECT g.codigoug, g.ano, p.pago, date_diff('day', g.emissao, p.pago) AS dias
      FROM g LEFT JOIN p ON p.codigone = g.codigo AND p.codigoug = g.codigoug WHERE g.posted = 1)
SELECT codigoug, ano, count(*) AS qtde_empenhos, count(pago) AS qtde_pagos,
       quantile_cont(dias, 0.5) AS mediana_dias, quantile_cont(dias, 0.9) AS p90_dias,
       avg(dias) AS media_dias
FROM d GROUP BY 1, 2
"""


def cancelled_value_by_nature(empenhos: DataFrame) -> DataFrame:
    """Cancelled and annulled value as a share of committed value, per expense nature and year.

    A commitment without an expense-nature classifier forms the NULL group,
    so the groups add up to the year's whole committed value.
    """
    e = pivot_per_commitment(
        empenhos.select("id", "ano", "valor", "statusdocumento", "tipoalteracao", "classificadores"))
    g = (e.groupBy("natureza", "ano")
         .agg(F.count(F.lit(1)).alias("qtde_linhas"),
              F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("valor_total"),
              F.coalesce(F.sum(F.when(F.col("statusdocumento") == "CANCELADO", F.col("valor"))), zero())
               .cast(MONEY_SUM).alias("valor_cancelado"),
              F.coalesce(F.sum(F.when(F.col("tipoalteracao") == "ANULACAO", F.col("valor"))), zero())
               .cast(MONEY_SUM).alias("valor_anulacao")))
    total = F.col("valor_total").cast("double")

    def share(c: str) -> Column:
        return F.when(total != 0, F.col(c).cast("double") / total)

    return g.select("natureza", "ano", "qtde_linhas", "valor_total", "valor_cancelado", "valor_anulacao",
                    share("valor_cancelado").alias("participacao_cancelada"),
                    share("valor_anulacao").alias("participacao_anulada"))


CANCELLED_VALUE_BY_NATURE_SQL = _CLS_SQL + """,
g AS (SELECT piv.natureza, e.ano, count(*) AS qtde_linhas,
             CAST(coalesce(sum(e.valor), 0) AS DECIMAL(28,2)) AS valor_total,
             CAST(coalesce(sum(CASE WHEN e.statusdocumento = 'CANCELADO' THEN e.valor END), 0) AS DECIMAL(28,2))
                 AS valor_cancelado,
             CAST(coalesce(sum(CASE WHEN e.tipoalteracao = 'ANULACAO' THEN e.valor END), 0) AS DECIMAL(28,2))
                 AS valor_anulacao
      FROM e JOIN piv USING (id) GROUP BY 1, 2)
SELECT *, CASE WHEN valor_total <> 0 THEN CAST(valor_cancelado AS DOUBLE) / CAST(valor_total AS DOUBLE) END
              AS participacao_cancelada,
          CASE WHEN valor_total <> 0 THEN CAST(valor_anulacao AS DOUBLE) / CAST(valor_total AS DOUBLE) END
              AS participacao_anulada
FROM g
"""


def committed_value_by_branch(empenhos: DataFrame, unidades: DataFrame) -> DataFrame:
    """Committed value per branch of government and fiscal year.

    The branch (``nomepoder``) comes from the unit's registry record of the
    same year; commitments whose unit has no record that year form the NULL
    branch, so the branches add up to the year's value of commitments with a
    unit.  The registry has one row per unit and year after its copies are
    dropped, so the join cannot multiply commitments.
    """
    e = distinct_commitments(empenhos.select("id", "codigoug", "ano", "valor", "statusdocumento"))
    reg = (unidades.dropDuplicates(["codigo", "ano"])
           .select(F.col("codigo").alias("codigoug"), "ano", "nomepoder"))
    posted = F.col("statusdocumento") == "CONTABILIZADO"
    return (e.where(F.col("codigoug").isNotNull())
            .join(reg, ["codigoug", "ano"], "left")
            .groupBy("nomepoder", "ano")
            .agg(F.count(F.lit(1)).alias("qtde_linhas"),
                 F.count_distinct("codigoug").alias("qtde_unidades"),
                 F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("valor_total"),
                 F.coalesce(F.sum(F.when(posted, F.col("valor"))), zero()).cast(MONEY_SUM)
                  .alias("valor_contabilizado")))


COMMITTED_VALUE_BY_BRANCH_SQL = _DEDUP_SQL + """,
r AS (SELECT DISTINCT ON (codigo, ano) codigo, ano, nomepoder FROM unidade_gestora)
SELECT r.nomepoder, e.ano, count(*) AS qtde_linhas, count(DISTINCT e.codigoug) AS qtde_unidades,
       CAST(coalesce(sum(e.valor), 0) AS DECIMAL(28,2)) AS valor_total,
       CAST(coalesce(sum(CASE WHEN e.statusdocumento = 'CONTABILIZADO' THEN e.valor END), 0) AS DECIMAL(28,2))
           AS valor_contabilizado
FROM e LEFT JOIN r ON r.codigo = e.codigoug AND r.ano = e.ano
WHERE e.codigoug IS NOT NULL
GROUP BY 1, 2
"""


def modality_mix_by_year(empenhos: DataFrame) -> DataFrame:
    """Commitments and committed value per fiscal year and commitment modality, with the year's share.

    The share is taken over the aggregated rows (a handful per year), so the
    window sees no raw commitment.
    """
    e = distinct_commitments(empenhos.select("id", "ano", "modalidade", "valor"))
    g = (e.groupBy("ano", "modalidade")
         .agg(F.count(F.lit(1)).alias("qtde_linhas"),
              F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("valor_total")))
    year_total = F.sum("valor_total").over(Window.partitionBy("ano")).cast("double")
    return g.withColumn("participacao", F.when(year_total != 0, F.col("valor_total").cast("double") / year_total))


MODALITY_MIX_BY_YEAR_SQL = _DEDUP_SQL + """,
g AS (SELECT ano, modalidade, count(*) AS qtde_linhas, CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS valor_total
      FROM e GROUP BY 1, 2)
SELECT *, CASE WHEN sum(valor_total) OVER (PARTITION BY ano) <> 0
               THEN CAST(valor_total AS DOUBLE) / CAST(sum(valor_total) OVER (PARTITION BY ano) AS DOUBLE) END
           AS participacao
FROM g
"""


def payment_orders_by_month(ordens: DataFrame) -> DataFrame:
    """Payment orders per issue month and order type: orders, value and commitments reached.

    Repeated order rows (same ``codigo``) count once.  A commitment is a
    (commitment number, unit) pair; pairs with a NULL part are not counted.
    """
    o = distinct_orders(ordens)
    return (o.groupBy(F.trunc("dataemissao", "month").alias("mes"), "tipo")
            .agg(F.count(F.lit(1)).alias("qtde_ordens"),
                 F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("valor_total"),
                 F.count_distinct("codigone", "codigoug").alias("qtde_empenhos")))


PAYMENT_ORDERS_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT ON (codigo) * FROM ordem_bancaria_orcamentaria)
SELECT CAST(date_trunc('month', dataemissao) AS DATE) AS mes, tipo, count(*) AS qtde_ordens,
       CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS valor_total,
       count(DISTINCT codigone || '|' || codigoug) AS qtde_empenhos
FROM o GROUP BY 1, 2
"""


def unit_budget_execution(empenhos: DataFrame, ordens: DataFrame) -> DataFrame:
    """Committed against paid value per unit and fiscal year.

    A commitment is a (number, unit) pair; its year is its earliest ``ano``
    and its committed value the sum of its rows.  Payment orders are summed
    per pair before the join (paid, reversed), so the join sees one row per
    key on each side; the net paid value is paid minus reversed, and the
    paid share is net paid over committed.
    """
    e = distinct_commitments(empenhos.select("id", "codigo", "codigoug", "ano", "valor"))
    pairs = (e.where(F.col("codigoug").isNotNull())
             .groupBy("codigo", "codigoug")
             .agg(F.min("ano").alias("ano"), F.coalesce(F.sum("valor"), zero()).cast(MONEY_SUM).alias("_v")))

    def by_type(t: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("tipo") == t, F.col("valor"))), zero()).cast(MONEY_SUM)

    paid = (distinct_orders(ordens)
            .groupBy(F.col("codigone").alias("codigo"), "codigoug")
            .agg(by_type("PAGAMENTO").alias("_p"), by_type("ESTORNO").alias("_r")))
    g = (pairs.join(paid, ["codigo", "codigoug"], "left")
         .groupBy("codigoug", "ano")
         .agg(F.count(F.lit(1)).alias("qtde_empenhos"),
              F.count("_p").alias("qtde_com_ordens"),
              F.sum("_v").cast(MONEY_SUM).alias("valor_empenhado"),
              F.coalesce(F.sum("_p"), zero()).cast(MONEY_SUM).alias("valor_pago"),
              F.coalesce(F.sum("_r"), zero()).cast(MONEY_SUM).alias("valor_estornado")))
    net = (F.col("valor_pago") - F.col("valor_estornado")).cast("decimal(29,2)")
    committed = F.col("valor_empenhado").cast("double")
    return (g.withColumn("valor_pago_liquido", net)
            .withColumn("participacao_paga",
                        F.when(committed != 0, F.col("valor_pago_liquido").cast("double") / committed)))


UNIT_BUDGET_EXECUTION_SQL = _DEDUP_SQL + """,
c AS (SELECT codigo, codigoug, min(ano) AS ano, CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS v
      FROM e WHERE codigoug IS NOT NULL GROUP BY 1, 2),
o AS (SELECT DISTINCT ON (codigo) * FROM ordem_bancaria_orcamentaria),
p AS (SELECT codigone, codigoug,
             CAST(coalesce(sum(CASE WHEN tipo = 'PAGAMENTO' THEN valor END), 0) AS DECIMAL(28,2)) AS pago,
             CAST(coalesce(sum(CASE WHEN tipo = 'ESTORNO' THEN valor END), 0) AS DECIMAL(28,2)) AS estornado
      FROM o GROUP BY 1, 2),
g AS (SELECT c.codigoug, c.ano, count(*) AS qtde_empenhos, count(p.pago) AS qtde_com_ordens,
             CAST(sum(c.v) AS DECIMAL(28,2)) AS valor_empenhado,
             CAST(coalesce(sum(p.pago), 0) AS DECIMAL(28,2)) AS valor_pago,
             CAST(coalesce(sum(p.estornado), 0) AS DECIMAL(28,2)) AS valor_estornado
      FROM c LEFT JOIN p ON p.codigone = c.codigo AND p.codigoug = c.codigoug GROUP BY 1, 2)
SELECT *, CAST(valor_pago - valor_estornado AS DECIMAL(29,2)) AS valor_pago_liquido,
       CASE WHEN valor_empenhado <> 0
            THEN CAST(CAST(valor_pago - valor_estornado AS DECIMAL(29,2)) AS DOUBLE) / CAST(valor_empenhado AS DOUBLE)
       END AS participacao_paga
FROM g
"""


# ------------------------------------------------------------------ runners

def _e(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "empenhos")


def run_commitment_classifier_pivot(spark, base_dir):
    return commitment_classifier_pivot(_e(spark, base_dir))


def run_expense_category_totals(spark, base_dir):
    return expense_category_totals(_e(spark, base_dir))


def run_funding_source_mix_by_year(spark, base_dir):
    return funding_source_mix_by_year(_e(spark, base_dir))


def run_work_program_function_totals(spark, base_dir):
    return work_program_function_totals(_e(spark, base_dir))


def run_year_over_year_by_nature(spark, base_dir):
    return year_over_year_by_nature(_e(spark, base_dir))


def run_unit_year_totals(spark, base_dir):
    return unit_year_totals(_e(spark, base_dir))


def run_monthly_cumulative_by_unit(spark, base_dir):
    return monthly_cumulative_by_unit(_e(spark, base_dir))


def run_top_creditors_per_year(spark, base_dir):
    return top_creditors_per_year(_e(spark, base_dir))


def run_commitment_payment_balance(spark, base_dir):
    return commitment_payment_balance(_e(spark, base_dir), read_table(spark, base_dir, "ordem_bancaria_orcamentaria"))


def run_unpaid_commitments(spark, base_dir):
    return unpaid_commitments(_e(spark, base_dir), read_table(spark, base_dir, "ordem_bancaria_orcamentaria"))


def run_orphan_payment_orders(spark, base_dir):
    return orphan_payment_orders(read_table(spark, base_dir, "ordem_bancaria_orcamentaria"), _e(spark, base_dir))


def run_item_total_mismatch(spark, base_dir):
    return item_total_mismatch(_e(spark, base_dir))


def run_product_total_mismatch(spark, base_dir):
    return product_total_mismatch(_e(spark, base_dir))


def run_classifier_segment_conflicts(spark, base_dir):
    return classifier_segment_conflicts(_e(spark, base_dir))


def run_creditor_documents_by_digits(spark, base_dir):
    return creditor_documents_by_digits(_e(spark, base_dir))


def run_creditor_name_history(spark, base_dir):
    return creditor_name_history(_e(spark, base_dir))


def run_units_missing_from_registry(spark, base_dir):
    return units_missing_from_registry(_e(spark, base_dir), read_table(spark, base_dir, "unidade_gestora"))


def run_unit_registry_title_changes(spark, base_dir):
    return unit_registry_title_changes(read_table(spark, base_dir, "unidade_gestora"))


def run_posting_before_issue(spark, base_dir):
    return posting_before_issue(_e(spark, base_dir))


def run_issue_date_bounds(spark, base_dir):
    return issue_date_bounds(_e(spark, base_dir))


def run_product_unit_price_by_year(spark, base_dir):
    return product_unit_price_by_year(_e(spark, base_dir))


def run_product_name_variants(spark, base_dir):
    return product_name_variants(_e(spark, base_dir))


def run_commitment_id_audit(spark, base_dir):
    return commitment_id_audit(_e(spark, base_dir))


def run_supplier_concentration_by_unit(spark, base_dir):
    return supplier_concentration_by_unit(_e(spark, base_dir))


def run_payment_lag_by_unit(spark, base_dir):
    return payment_lag_by_unit(_e(spark, base_dir), read_table(spark, base_dir, "ordem_bancaria_orcamentaria"))


def run_cancelled_value_by_nature(spark, base_dir):
    return cancelled_value_by_nature(_e(spark, base_dir))


def run_committed_value_by_branch(spark, base_dir):
    return committed_value_by_branch(_e(spark, base_dir), read_table(spark, base_dir, "unidade_gestora"))


def run_modality_mix_by_year(spark, base_dir):
    return modality_mix_by_year(_e(spark, base_dir))


def run_payment_orders_by_month(spark, base_dir):
    return payment_orders_by_month(read_table(spark, base_dir, "ordem_bancaria_orcamentaria"))


def run_unit_budget_execution(spark, base_dir):
    return unit_budget_execution(_e(spark, base_dir), read_table(spark, base_dir, "ordem_bancaria_orcamentaria"))


# ------------------------------------------------------------ creditor links

def linked_creditor_groups(empenhos: DataFrame) -> DataFrame:
    """Tax ids (digits) linked, directly or through others, by an identical creditor name.

    Every id carrying a name is linked to the smallest id with that name (a
    star per name, not all pairs), then the connected components are found
    by :func:`erario.operators.graph.connected_components`.
    """
    from erario.operators.graph import connected_components
    e = (empenhos.where(valid_document()).withColumn("digitos", digits_only("codigocredor"))
         .where(F.col("digitos") != ""))
    nodes = e.select(F.col("digitos").alias("node")).distinct()
    named = e.where(F.col("nomecredor").isNotNull()).select("nomecredor", "digitos").distinct()
    hub = named.groupBy("nomecredor").agg(F.min("digitos").alias("hub"))
    edges = (named.join(hub, "nomecredor").where(F.col("digitos") != F.col("hub"))
             .select(F.col("digitos").alias("src"), F.col("hub").alias("dst")))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("digitos"), F.col("component").alias("grupo"), "tamanho"))


def run_linked_creditor_groups(spark, base_dir):
    return linked_creditor_groups(_e(spark, base_dir))
