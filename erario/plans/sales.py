"""Sales reports over the normalised retail schema.

Tables: ``nota_fiscal`` (invoices), ``item_nota_fiscal`` (invoice lines),
``produto``/``categoria`` (catalogue), ``pessoa_fisica`` (people, both
sellers and customers) and the address chain ``endereco`` -> ``bairro`` ->
``cidade`` -> ``estado``.

Join strategy is left to Spark: the catalogue and address tables are small
and Spark broadcasts them after checking their size (static statistics and,
at run time, adaptive execution), falling back to a sort-merge join when
they are not.  Sorted reports state where NULLs go, because Spark's default
NULL placement differs from the SQL convention the reports follow (NULLs
last ascending, first descending).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.session import materialise
from erario.sources.tables import read_table

MONEY_SUM = "decimal(28,2)"


# ------------------------------------------------------------------ catalogue

def product_catalog(produto: DataFrame, categoria: DataFrame) -> DataFrame:
    """Every product with its category name (NULL when unknown), by category then name."""
    p, c = produto.alias("p"), categoria.alias("c")
    return (p.join(c, F.col("p.id_categoria") == F.col("c.id"), "left")
             .select(F.col("p.nome").alias("nome_produto"), F.col("c.descricao").alias("categoria_produto"),
                     F.col("p.valor_custo").alias("custo_produto"), F.col("p.valor_venda").alias("venda_produto"))
             .orderBy(F.asc_nulls_last("categoria_produto"), F.asc_nulls_last("nome_produto")))


PRODUCT_CATALOG_SQL = """
SELECT p.nome AS nome_produto, c.descricao AS categoria_produto, p.valor_custo AS custo_produto,
       p.valor_venda AS venda_produto
FROM produto p LEFT JOIN categoria c ON p.id_categoria = c.id
ORDER BY categoria_produto ASC NULLS LAST, nome_produto ASC NULLS LAST
"""


# ------------------------------------------------------------------- invoices

def invoice_statement(nota_fiscal: DataFrame, pessoa_fisica: DataFrame) -> DataFrame:
    """Invoices whose customer and seller are both known, newest sale first."""
    n = nota_fiscal.alias("n")
    cli = pessoa_fisica.select(F.col("id").alias("cli_id"), F.col("nome").alias("nome_cliente"))
    ven = pessoa_fisica.select(F.col("id").alias("ven_id"), F.col("nome").alias("nome_vendedor"))
    return (n.join(cli, F.col("n.id_cliente") == F.col("cli_id"), "inner")
             .join(ven, F.col("n.id_vendedor") == F.col("ven_id"), "inner")
             .select(F.col("n.numero_nf").alias("numero_nota_fiscal"), F.col("n.data_venda"),
                     "nome_cliente", "nome_vendedor", F.col("n.id_forma_pagto").alias("forma_pagamento"))
             .orderBy(F.desc_nulls_first("data_venda")))


INVOICE_STATEMENT_SQL = """
SELECT n.numero_nf AS numero_nota_fiscal, n.data_venda, c.nome AS nome_cliente, v.nome AS nome_vendedor,
       n.id_forma_pagto AS forma_pagamento
FROM nota_fiscal n JOIN pessoa_fisica c ON n.id_cliente = c.id JOIN pessoa_fisica v ON n.id_vendedor = v.id
ORDER BY n.data_venda DESC NULLS FIRST
"""


def seller_ranking(nota_fiscal: DataFrame, pessoa_fisica: DataFrame) -> DataFrame:
    """Invoice count, total and mean ticket per seller name (namesakes merge), highest total first."""
    ven = pessoa_fisica.select(F.col("id").alias("ven_id"), F.col("nome").alias("nome_vendedor"))
    return (nota_fiscal.join(ven, F.col("id_vendedor") == F.col("ven_id"), "inner")
            .groupBy("nome_vendedor")
            .agg(F.count(F.lit(1)).alias("qtde_notas_fiscais"),
                 F.sum("valor").cast(MONEY_SUM).alias("valor_total_vendido"),
                 F.avg("valor").cast("decimal(22,6)").alias("ticket_medio"))
            .orderBy(F.desc_nulls_first("valor_total_vendido")))


SELLER_RANKING_SQL = """
SELECT v.nome AS nome_vendedor, count(*) AS qtde_notas_fiscais,
       CAST(sum(n.valor) AS DECIMAL(28,2)) AS valor_total_vendido,
       CAST(round(sum(n.valor) / count(n.valor), 6) AS DECIMAL(22,6)) AS ticket_medio
FROM nota_fiscal n JOIN pessoa_fisica v ON n.id_vendedor = v.id
GROUP BY v.nome ORDER BY valor_total_vendido DESC NULLS FIRST
"""


def category_profit(item_nota_fiscal: DataFrame, produto: DataFrame, categoria: DataFrame,
                    min_profit: float | str = "500.00") -> DataFrame:
    """Units and gross profit per category name, strictly above ``min_profit``, highest first."""
    i, p, c = item_nota_fiscal.alias("i"), produto.alias("p"), categoria.alias("c")
    profit = F.col("i.valor_venda_real") - F.col("p.valor_custo") * F.col("i.quantidade")
    return (i.join(p, F.col("i.id_produto") == F.col("p.id"), "inner")
             .join(c, F.col("p.id_categoria") == F.col("c.id"), "inner")
             .groupBy(F.col("c.descricao").alias("categoria"))
             .agg(F.sum("i.quantidade").cast("bigint").alias("quantidade_vendida"),
                  F.sum(profit).cast("decimal(38,2)").alias("lucro_bruto"))
             .where(F.col("lucro_bruto") > F.lit(min_profit).cast("decimal(38,2)"))
             .orderBy(F.desc("lucro_bruto")))


CATEGORY_PROFIT_SQL = """
SELECT c.descricao AS categoria, CAST(sum(i.quantidade) AS BIGINT) AS quantidade_vendida,
       CAST(sum(i.valor_venda_real - p.valor_custo * i.quantidade) AS DECIMAL(38,2)) AS lucro_bruto
FROM item_nota_fiscal i JOIN produto p ON i.id_produto = p.id JOIN categoria c ON p.id_categoria = c.id
GROUP BY c.descricao HAVING sum(i.valor_venda_real - p.valor_custo * i.quantidade) > 500
ORDER BY lucro_bruto DESC
"""


def person_states(endereco: DataFrame, bairro: DataFrame, cidade: DataFrame, estado: DataFrame) -> DataFrame:
    """``(id_pessoa, id_cidade, cidade, estado)`` for every address whose links all resolve."""
    e, b, ci, es = endereco.alias("e"), bairro.alias("b"), cidade.alias("ci"), estado.alias("es")
    return (e.join(b, F.col("e.id_bairro") == F.col("b.id"), "inner")
             .join(ci, F.col("b.id_cidade") == F.col("ci.id"), "inner")
             .join(es, F.col("ci.id_estado") == F.col("es.id"), "inner")
             .select(F.col("e.id_pessoa").alias("id_pessoa"), F.col("ci.descricao").alias("cidade"),
                     F.col("es.sigla").alias("estado")))


def customers_by_city(pessoa_fisica: DataFrame, endereco: DataFrame, bairro: DataFrame,
                      cidade: DataFrame, estado: DataFrame, min_people: int = 50) -> DataFrame:
    """Distinct people with an address per state code and city name, at or above ``min_people``."""
    addr = person_states(endereco, bairro, cidade, estado)
    people = pessoa_fisica.select(F.col("id").alias("id_pessoa"))
    return (people.join(addr, "id_pessoa", "inner")
            .groupBy("estado", "cidade")
            .agg(F.count_distinct("id_pessoa").alias("qtde_clientes"))
            .where(F.col("qtde_clientes") >= min_people)
            .orderBy(F.desc("qtde_clientes")))


CUSTOMERS_BY_CITY_SQL = """
SELECT es.sigla AS estado, ci.descricao AS cidade, count(DISTINCT p.id) AS qtde_clientes
FROM pessoa_fisica p JOIN endereco e ON p.id = e.id_pessoa JOIN bairro b ON e.id_bairro = b.id
     JOIN cidade ci ON b.id_cidade = ci.id JOIN estado es ON ci.id_estado = es.id
GROUP BY es.sigla, ci.descricao HAVING count(DISTINCT p.id) >= 50
ORDER BY qtde_clientes DESC
"""


def distinct_lines(item_nota_fiscal: DataFrame) -> DataFrame:
    """Invoice lines with repeated rows removed (same invoice and line number are copies)."""
    return item_nota_fiscal.dropDuplicates(["numero_nf", "numero_item"])


def invoice_line_reconciliation(nota_fiscal: DataFrame, item_nota_fiscal: DataFrame) -> DataFrame:
    """Invoices with no lines, no total, or a total that differs from the sum of their lines."""
    lines = (distinct_lines(item_nota_fiscal.select("numero_nf", "numero_item", "valor_venda_real"))
             .groupBy("numero_nf")
             .agg(F.sum("valor_venda_real").cast(MONEY_SUM).alias("soma_itens"),
                  F.count(F.lit(1)).alias("qtde_itens")))
    n = nota_fiscal.select("numero_nf", F.col("valor").alias("valor_nota"))
    j = n.join(lines, "numero_nf", "left")
    return (j.where(F.col("qtde_itens").isNull() | F.col("valor_nota").isNull()
                    | (F.col("valor_nota") != F.col("soma_itens")))
             .select("numero_nf", "valor_nota", "soma_itens",
                     F.coalesce("qtde_itens", F.lit(0)).cast("bigint").alias("qtde_itens"),
                     (F.col("valor_nota") - F.col("soma_itens")).cast("decimal(29,2)").alias("diferenca")))


INVOICE_LINE_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT ON (numero_nf, numero_item) numero_nf, numero_item, valor_venda_real FROM item_nota_fiscal),
a AS (SELECT numero_nf, CAST(sum(valor_venda_real) AS DECIMAL(28,2)) AS soma_itens, count(*) AS qtde_itens
      FROM l GROUP BY numero_nf)
SELECT n.numero_nf, n.valor AS valor_nota, a.soma_itens, CAST(coalesce(a.qtde_itens, 0) AS BIGINT) AS qtde_itens,
       CAST(n.valor - a.soma_itens AS DECIMAL(29,2)) AS diferenca
FROM nota_fiscal n LEFT JOIN a ON n.numero_nf = a.numero_nf
WHERE a.qtde_itens IS NULL OR n.valor IS NULL OR n.valor <> a.soma_itens
"""


def monthly_sales_by_payment_method(nota_fiscal: DataFrame) -> DataFrame:
    """Invoice count and value per sale month and payment-method id (NULL id is a group)."""
    return (nota_fiscal.where(F.col("data_venda").isNotNull())
            .groupBy(F.trunc("data_venda", "month").alias("mes"), F.col("id_forma_pagto").alias("forma_pagamento"))
            .agg(F.count(F.lit(1)).alias("qtde_notas"), F.sum("valor").cast(MONEY_SUM).alias("valor_total")))


MONTHLY_SALES_BY_PAYMENT_METHOD_SQL = """
SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes, id_forma_pagto AS forma_pagamento,
       count(*) AS qtde_notas, CAST(sum(valor) AS DECIMAL(28,2)) AS valor_total
FROM nota_fiscal WHERE data_venda IS NOT NULL GROUP BY 1, 2
"""


def customer_purchase_summary(nota_fiscal: DataFrame) -> DataFrame:
    """Per customer id: invoices, value, first and last purchase, days since the last one.

    The latest sale of the whole table is a scalar subquery, computed once
    and inlined, not a join or a global window.
    """
    latest = nota_fiscal.select(F.max("data_venda")).scalar()
    return (nota_fiscal.groupBy("id_cliente")
            .agg(F.count(F.lit(1)).alias("qtde_notas"), F.sum("valor").cast(MONEY_SUM).alias("valor_total"),
                 F.min("data_venda").alias("primeira_compra"), F.max("data_venda").alias("ultima_compra"))
            .withColumn("dias_desde_ultima", F.datediff(latest, F.col("ultima_compra")).cast("int")))


CUSTOMER_PURCHASE_SUMMARY_SQL = """
SELECT id_cliente, count(*) AS qtde_notas, CAST(sum(valor) AS DECIMAL(28,2)) AS valor_total,
       min(data_venda) AS primeira_compra, max(data_venda) AS ultima_compra,
       CAST((SELECT max(data_venda) FROM nota_fiscal) - max(data_venda) AS INTEGER) AS dias_desde_ultima
FROM nota_fiscal GROUP BY id_cliente
"""


def top_products_per_category(item_nota_fiscal: DataFrame, produto: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest line revenue in each category id (NULL is a category).

    The rank filter lets Spark cut each category to its top ``k`` before the
    window's shuffle, so a category holding most products stays cheap.
    """
    i = item_nota_fiscal.select("id_produto", "quantidade", "valor_venda_real")
    p = produto.select(F.col("id").alias("id_produto"), "id_categoria")
    per_product = (i.join(p, "id_produto", "inner")
                   .groupBy("id_categoria", "id_produto")
                   .agg(F.sum("valor_venda_real").cast(MONEY_SUM).alias("receita"),
                        F.sum("quantidade").cast("bigint").alias("unidades")))
    w = Window.partitionBy("id_categoria").orderBy(F.desc_nulls_last("receita"), F.asc("id_produto"))
    return (per_product.withColumn("posicao", F.row_number().over(w))
            .where(F.col("posicao") <= k)
            .select("id_categoria", F.col("posicao").cast("int"), "id_produto", "receita", "unidades"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH a AS (SELECT p.id_categoria, i.id_produto, CAST(sum(i.valor_venda_real) AS DECIMAL(28,2)) AS receita,
                  CAST(sum(i.quantidade) AS BIGINT) AS unidades
           FROM item_nota_fiscal i JOIN produto p ON i.id_produto = p.id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY id_categoria ORDER BY receita DESC NULLS LAST, id_produto) AS posicao FROM a)
SELECT id_categoria, CAST(posicao AS INTEGER) AS posicao, id_produto, receita, unidades FROM r WHERE posicao <= 3
"""


def product_abc_classes(item_nota_fiscal: DataFrame, produto: DataFrame) -> DataFrame:
    """Products by revenue, classed by the share of all revenue that those ranked above them make up.

    Below 80% the class is A, below 95% B, else C.  The ranking is dealt over value ranges that each continue after the
    counts and sums of those above, so that no task sorts all products.
    """
    revenue = (distinct_lines(item_nota_fiscal.where("id_produto is not null")).groupBy("id_produto")
               .agg(F.coalesce(F.sum("valor_venda_real"), F.lit(0)).cast(MONEY_SUM).alias("receita")))
    best_first = [F.desc("receita"), F.asc("id_produto")]
    # Written once: the ranges are drawn from a sample and must be the same for the ranks and for the sums below.
    ranged = materialise(revenue.repartitionByRange(*best_first).withColumn("faixa", F.spark_partition_id()), "product-revenue")
    higher = Window.orderBy("faixa").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("faixa").agg(F.count("*").alias("produtos"), F.sum("receita").alias("soma")).select(
        "faixa", F.coalesce(F.sum("produtos").over(higher), F.lit(0)).alias("antes"),
        F.coalesce(F.sum("soma").over(higher), F.lit(0)).alias("soma_antes"), F.sum("soma").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("faixa").orderBy(*best_first).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.withColumn("posicao", F.count("*").over(within)).withColumn("soma", F.sum("receita").over(within))
              .join(ranges, "faixa")
              .select("id_produto", "receita", (F.col("posicao") + F.col("antes")).alias("posicao"),
                      (F.col("soma") + F.col("soma_antes")).cast("decimal(34,2)").alias("ate"), F.col("total").cast("decimal(34,2)").alias("total")))
    above = F.col("ate") - F.col("receita")
    names = produto.select(F.col("id").alias("id_produto"), "nome").dropDuplicates(["id_produto"])
    return ranked.join(names, "id_produto", "left").select(
        "id_produto", "nome", "receita", "posicao",
        F.when(F.col("total") != 0, F.col("ate").cast("double") / F.col("total").cast("double")).alias("participacao_acumulada"),
        F.when(above * 5 < F.col("total") * 4, "A").when(above * 20 < F.col("total") * 19, "B").otherwise("C").alias("classe"))


PRODUCT_ABC_CLASSES_SQL = """
WITH l AS (SELECT DISTINCT * FROM item_nota_fiscal WHERE id_produto IS NOT NULL),
g AS (SELECT id_produto, CAST(coalesce(sum(valor_venda_real), 0) AS DECIMAL(28,2)) AS receita FROM l GROUP BY 1),
r AS (SELECT *, row_number() OVER w AS posicao, sum(receita) OVER w AS ate, sum(receita) OVER () AS total
      FROM g WINDOW w AS (ORDER BY receita DESC, id_produto ROWS UNBOUNDED PRECEDING))
SELECT id_produto, p.nome, receita, posicao,
       CASE WHEN total <> 0 THEN CAST(ate AS DOUBLE) / CAST(total AS DOUBLE) END AS participacao_acumulada,
       CASE WHEN (ate - receita) * 100 < total * 80 THEN 'A' WHEN (ate - receita) * 100 < total * 95 THEN 'B' ELSE 'C' END AS classe
FROM r LEFT JOIN (SELECT DISTINCT ON (id) id, nome FROM produto) p ON p.id = r.id_produto
"""


def seller_monthly_rank(nota_fiscal: DataFrame, ranges: int = 50) -> DataFrame:
    """Dense rank of seller ids within each sale month by invoiced value (NULL totals last).

    A month is ranked in value ranges of about equal size, each continuing after the distinct values of those above,
    so that no task has to sort all sellers of a month.
    """
    per_seller = (nota_fiscal.where(F.col("data_venda").isNotNull())
                  .groupBy(F.trunc("data_venda", "month").alias("mes"), "id_vendedor")
                  .agg(F.count(F.lit(1)).alias("qtde_notas"), F.sum("valor").cast(MONEY_SUM).alias("valor_total")))
    limits = per_seller.groupBy("mes").agg(
        F.percentile_approx("valor_total", [k / ranges for k in range(1, ranges)]).alias("limites"))
    limits_above = F.size(F.filter("limites", lambda limit: limit > F.col("valor_total")))
    # Written once: the limits are approximate and must be the same for the ranks and for the counts below.
    ranged = materialise(per_seller.join(limits, "mes").withColumn(
        "faixa", F.when(F.col("valor_total").isNull(), ranges).otherwise(limits_above)).drop("limites"), "seller-months")
    higher = Window.partitionBy("mes").orderBy("faixa").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("mes", "faixa").agg(F.count_distinct("valor_total").alias("valores"))
              .select("mes", "faixa", F.coalesce(F.sum("valores").over(higher), F.lit(0)).alias("antes")))
    within = Window.partitionBy("mes", "faixa").orderBy(F.desc_nulls_last("valor_total"))
    return (ranged.withColumn("posicao", F.dense_rank().over(within)).join(before, ["mes", "faixa"])
            .select("mes", "id_vendedor", "qtde_notas", "valor_total", (F.col("posicao") + F.col("antes")).cast("int").alias("posicao")))


SELLER_MONTHLY_RANK_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', data_venda) AS DATE) AS mes, id_vendedor, count(*) AS qtde_notas,
                  CAST(sum(valor) AS DECIMAL(28,2)) AS valor_total
           FROM nota_fiscal WHERE data_venda IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(dense_rank() OVER (PARTITION BY mes ORDER BY valor_total DESC NULLS LAST) AS INTEGER) AS posicao FROM a
"""


def customer_cohort_retention(nota_fiscal: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active ``k`` months later."""
    active = (nota_fiscal.where(F.col("data_venda").isNotNull())
              .select("id_cliente", F.trunc("data_venda", "month").alias("mes"))
              .distinct())
    cohorts = active.groupBy("id_cliente").agg(F.min("mes").alias("coorte"))
    sizes = cohorts.groupBy("coorte").agg(F.count(F.lit(1)).alias("tamanho_coorte"))
    return (active.join(cohorts, "id_cliente")
            .groupBy("coorte", F.months_between("mes", "coorte").cast("int").alias("mes_offset"))
            .agg(F.count(F.lit(1)).alias("clientes_ativos"))
            .join(sizes, "coorte")
            .select("coorte", "mes_offset", "clientes_ativos", "tamanho_coorte",
                    (F.col("clientes_ativos") / F.col("tamanho_coorte")).cast("double").alias("taxa")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT id_cliente, CAST(date_trunc('month', data_venda) AS DATE) AS mes
           FROM nota_fiscal WHERE data_venda IS NOT NULL),
c AS (SELECT id_cliente, min(mes) AS coorte FROM a GROUP BY 1),
s AS (SELECT coorte, count(*) AS tamanho_coorte FROM c GROUP BY 1),
r AS (SELECT c.coorte, CAST(date_diff('month', c.coorte, a.mes) AS INTEGER) AS mes_offset, count(*) AS clientes_ativos
      FROM a JOIN c USING (id_cliente) GROUP BY 1, 2)
SELECT r.coorte, r.mes_offset, r.clientes_ativos, s.tamanho_coorte,
       CAST(r.clientes_ativos AS DOUBLE) / s.tamanho_coorte AS taxa
FROM r JOIN s USING (coorte)
"""


def _broken(df: DataFrame, col: str, ref: DataFrame, ref_col: str, rule: str) -> DataFrame:
    keys = ref.select(F.col(ref_col).alias("_ref")).distinct()
    return (df.select(col).where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_ref"), "left_anti")
            .agg(F.count(F.lit(1)).alias("violacoes"))
            .select(F.lit(rule).alias("regra"), "violacoes"))


def sales_referential_audit(nota_fiscal: DataFrame, item_nota_fiscal: DataFrame, produto: DataFrame,
                            categoria: DataFrame, pessoa_fisica: DataFrame, endereco: DataFrame,
                            bairro: DataFrame, cidade: DataFrame) -> DataFrame:
    """Rows whose reference points to no row of the referenced table, one row per rule."""
    parts = [
        _broken(nota_fiscal, "id_cliente", pessoa_fisica, "id", "nota_cliente"),
        _broken(nota_fiscal, "id_vendedor", pessoa_fisica, "id", "nota_vendedor"),
        _broken(item_nota_fiscal, "numero_nf", nota_fiscal, "numero_nf", "item_nota"),
        _broken(item_nota_fiscal, "id_produto", produto, "id", "item_produto"),
        _broken(produto, "id_categoria", categoria, "id", "produto_categoria"),
        _broken(endereco, "id_pessoa", pessoa_fisica, "id", "endereco_pessoa"),
        _broken(endereco, "id_bairro", bairro, "id", "endereco_bairro"),
        _broken(bairro, "id_cidade", cidade, "id", "bairro_cidade"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SALES_REFERENTIAL_AUDIT_SQL = """
SELECT 'nota_cliente' AS regra, count(*) AS violacoes FROM nota_fiscal n WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id FROM pessoa_fisica)
UNION ALL SELECT 'nota_vendedor', count(*) FROM nota_fiscal WHERE id_vendedor IS NOT NULL AND id_vendedor NOT IN (SELECT id FROM pessoa_fisica)
UNION ALL SELECT 'item_nota', count(*) FROM item_nota_fiscal WHERE numero_nf IS NOT NULL AND numero_nf NOT IN (SELECT numero_nf FROM nota_fiscal)
UNION ALL SELECT 'item_produto', count(*) FROM item_nota_fiscal WHERE id_produto IS NOT NULL AND id_produto NOT IN (SELECT id FROM produto)
UNION ALL SELECT 'produto_categoria', count(*) FROM produto WHERE id_categoria IS NOT NULL AND id_categoria NOT IN (SELECT id FROM categoria)
UNION ALL SELECT 'endereco_pessoa', count(*) FROM endereco WHERE id_pessoa IS NOT NULL AND id_pessoa NOT IN (SELECT id FROM pessoa_fisica)
UNION ALL SELECT 'endereco_bairro', count(*) FROM endereco WHERE id_bairro IS NOT NULL AND id_bairro NOT IN (SELECT id FROM bairro)
UNION ALL SELECT 'bairro_cidade', count(*) FROM bairro WHERE id_cidade IS NOT NULL AND id_cidade NOT IN (SELECT id FROM cidade)
"""


def sales_by_state(nota_fiscal: DataFrame, endereco: DataFrame, bairro: DataFrame, cidade: DataFrame,
                   estado: DataFrame) -> DataFrame:
    """Invoices, value and distinct customers per customer state (NULL when none is reachable)."""
    states = (person_states(endereco, bairro, cidade, estado)
              .select(F.col("id_pessoa").alias("id_cliente"), "estado").distinct())
    n = nota_fiscal.select("numero_nf", "id_cliente", "valor")
    return (n.join(states, "id_cliente", "left")
            .groupBy("estado")
            .agg(F.count(F.lit(1)).alias("qtde_notas"), F.sum("valor").cast(MONEY_SUM).alias("valor_total"),
                 F.count_distinct("id_cliente").alias("qtde_clientes")))


SALES_BY_STATE_SQL = """
WITH s AS (SELECT DISTINCT e.id_pessoa AS id_cliente, es.sigla AS estado
           FROM endereco e JOIN bairro b ON e.id_bairro = b.id JOIN cidade ci ON b.id_cidade = ci.id
                JOIN estado es ON ci.id_estado = es.id)
SELECT s.estado, count(*) AS qtde_notas, CAST(sum(n.valor) AS DECIMAL(28,2)) AS valor_total,
       count(DISTINCT n.id_cliente) AS qtde_clientes
FROM nota_fiscal n LEFT JOIN s ON n.id_cliente = s.id_cliente GROUP BY s.estado
"""


def daily_sales(nota_fiscal: DataFrame) -> DataFrame:
    """Invoice count and value per non-NULL sale date."""
    return (nota_fiscal.where(F.col("data_venda").isNotNull())
            .groupBy("data_venda")
            .agg(F.count(F.lit(1)).alias("qtde_notas"), F.sum("valor").cast(MONEY_SUM).alias("valor_total")))


def daily_sales_running_total(nota_fiscal: DataFrame) -> DataFrame:
    """Daily value with a running total restarting every 1 January (at most 366 rows per window)."""
    day = (daily_sales(nota_fiscal)
           .select(F.col("data_venda").alias("dia"), "qtde_notas",
                   F.coalesce("valor_total", F.lit(0).cast(MONEY_SUM)).alias("valor_dia")))
    w = Window.partitionBy(F.year("dia")).orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return day.withColumn("acumulado_ano", F.sum("valor_dia").over(w).cast("decimal(38,2)"))


DAILY_SALES_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT data_venda AS dia, count(*) AS qtde_notas,
                  CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS valor_dia
           FROM nota_fiscal WHERE data_venda IS NOT NULL GROUP BY 1)
SELECT *, CAST(sum(valor_dia) OVER (PARTITION BY year(dia) ORDER BY dia) AS DECIMAL(38,2)) AS acumulado_ano FROM d
"""


# ------------------------------------------------------------------ runners

def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def run_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_catalog(*_t(spark, base_dir, "produto", "categoria"))


def run_invoice_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_statement(*_t(spark, base_dir, "nota_fiscal", "pessoa_fisica"))


def run_seller_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_ranking(*_t(spark, base_dir, "nota_fiscal", "pessoa_fisica"))


def run_category_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_profit(*_t(spark, base_dir, "item_nota_fiscal", "produto", "categoria"))


def run_customers_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_by_city(*_t(spark, base_dir, "pessoa_fisica", "endereco", "bairro", "cidade", "estado"))


def run_invoice_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_line_reconciliation(*_t(spark, base_dir, "nota_fiscal", "item_nota_fiscal"))


def run_monthly_sales_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_sales_by_payment_method(read_table(spark, base_dir, "nota_fiscal"))


def run_customer_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_purchase_summary(read_table(spark, base_dir, "nota_fiscal"))


def run_top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products_per_category(*_t(spark, base_dir, "item_nota_fiscal", "produto"))


def run_seller_monthly_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_monthly_rank(read_table(spark, base_dir, "nota_fiscal"))


def run_customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohort_retention(read_table(spark, base_dir, "nota_fiscal"))


def run_sales_referential_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_referential_audit(*_t(spark, base_dir, "nota_fiscal", "item_nota_fiscal", "produto", "categoria",
                                       "pessoa_fisica", "endereco", "bairro", "cidade"))


def run_sales_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_state(*_t(spark, base_dir, "nota_fiscal", "endereco", "bairro", "cidade", "estado"))


def run_daily_sales_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_sales_running_total(read_table(spark, base_dir, "nota_fiscal"))


def run_product_abc_classes(spark, base_dir):
    return product_abc_classes(read_table(spark, base_dir, "item_nota_fiscal"), read_table(spark, base_dir, "produto"))
