"""Queries that unnest the JSON arrays of budget commitments.

Every query here reads ``empenhos``; the raw table may repeat a row (same
``id``, same content), so each query that returns or sums per-commitment
values first keeps one row per id.  The JSON is parsed inline inside the
generator, once per row (see :mod:`erario.operators.unnest`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import commitment_json as cj
from erario.operators.unnest import unnest
from erario.sources.tables import read_table


def distinct_commitments(empenhos: DataFrame) -> DataFrame:
    """One row per commitment id (rows sharing an id are exact copies)."""
    return empenhos.dropDuplicates(["id"])


def first_rows(empenhos: DataFrame, column: str, query: Callable[[DataFrame], DataFrame], order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows of ``query`` in the order given, which starts with ``id``.

    The smallest ids whose ``column`` is not empty are looked up first, which shuffles and parses nothing; only their rows
    go through the query.  More ids are taken if these give too few rows.
    """
    filled = empenhos.where(F.col("id").isNotNull() & ~F.regexp_like(column, F.lit(r"^\s*\[\s*\]\s*$")))
    taken = n
    while True:
        ids = filled.select("id").orderBy("id").limit(taken).collect()
        last = ids[-1].id if ids else None
        rows = query(empenhos.where(F.col("id") <= F.lit(last).cast("long")))
        if len(ids) < taken or rows.limit(n).count() == n:
            return rows.orderBy(*order).limit(n)
        taken *= 4


# --------------------------------------------------------------------------- items

def commitment_items(empenhos: DataFrame) -> DataFrame:
    """One row per element of ``itens``, beside the commitment total."""
    e = distinct_commitments(empenhos.select("id", "codigo", "nomecredor", "valor", "itens"))
    return unnest(
        e, cj.items("itens", fields=["valor", "resumo"]),
        ["id", "codigo", "nomecredor", F.col("valor").alias("valor_total_empenho")], "posicao", "it",
    ).select(
        "id", "codigo", "nomecredor", "valor_total_empenho", "posicao",
        F.col("it.valor").alias("valor_item"), F.col("it.resumo").alias("classificadores_resumo"),
    )


def commitment_items_preview(empenhos: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` item rows by id and position: a repeatable quick look."""
    return first_rows(empenhos, "itens", commitment_items, ["id", "posicao"], n)


COMMITMENT_ITEMS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, codigo, nomecredor, valor, itens FROM empenhos),
x AS (SELECT *, unnest(range(CAST(json_array_length(itens) AS BIGINT))) AS posicao FROM e)
SELECT id, codigo, nomecredor, valor AS valor_total_empenho, CAST(posicao AS INTEGER) AS posicao,
       CAST(json_extract_string(itens, '$[' || posicao || '].valor') AS DECIMAL(38,10)) AS valor_item,
       json_extract_string(itens, '$[' || posicao || '].classificadoresStr') AS classificadores_resumo
FROM x
"""

COMMITMENT_ITEMS_PREVIEW_SQL = f"""
SELECT * FROM ({COMMITMENT_ITEMS_SQL}) ORDER BY id, posicao LIMIT 100
"""


# ------------------------------------------------------------------------ products

def commitment_products(empenhos: DataFrame) -> DataFrame:
    """One row per element of ``produto``, with quantity and exact prices."""
    e = distinct_commitments(empenhos.select("id", "codigo", "nomecredor", "produto"))
    return unnest(
        e, cj.products("produto"), ["id", "codigo", "nomecredor"], "posicao", "p",
    ).select(
        "id", "codigo", "nomecredor", "posicao",
        F.col("p.id").alias("id_produto"), F.col("p.nome").alias("produto"),
        F.col("p.descricao").alias("descricao"), F.col("p.unidade").alias("unidade"),
        F.col("p.quantidade").alias("quantidade"), F.col("p.preco_unitario").alias("preco_unitario"),
        F.col("p.preco_total").alias("preco_total"),
    )


def commitment_products_preview(empenhos: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` product rows by id and position."""
    return first_rows(empenhos, "produto", commitment_products, ["id", "posicao"], n)


COMMITMENT_PRODUCTS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, codigo, nomecredor, produto FROM empenhos),
x AS (SELECT *, unnest(range(CAST(json_array_length(produto) AS BIGINT))) AS posicao FROM e),
p AS (SELECT id, codigo, nomecredor, posicao, json_extract(produto, '$[' || posicao || ']') AS j FROM x)
SELECT id, codigo, nomecredor, CAST(posicao AS INTEGER) AS posicao,
       CAST(j->>'id' AS BIGINT) AS id_produto, j->>'nomeProdutoGenerico' AS produto,
       j->>'descricaoProdutoGenerico' AS descricao, j->>'unidadeFornecimentoGenerico' AS unidade,
       CAST(j->>'quantidade' AS DECIMAL(38,10)) AS quantidade,
       CAST(j->>'precoUnitario' AS DECIMAL(38,10)) AS preco_unitario,
       CAST(j->>'precoTotal' AS DECIMAL(38,10)) AS preco_total
FROM p
"""

COMMITMENT_PRODUCTS_PREVIEW_SQL = f"""
SELECT * FROM ({COMMITMENT_PRODUCTS_SQL}) ORDER BY id, posicao LIMIT 100
"""


# --------------------------------------------------------------------- classifiers

def item_classifiers(empenhos: DataFrame) -> DataFrame:
    """One row per classifier nested in each item; ``valor_item`` repeats per classifier."""
    e = distinct_commitments(empenhos.select("id", "codigo", "nomecredor", "itens"))
    per_item = unnest(
        e, cj.items("itens", fields=["valor", "classificadores"], classifier_fields=["cod_tipo", "nome_tipo", "nome"]),
        ["id", "codigo", "nomecredor"], "posicao_item", "it",
    )
    return per_item.select(
        "id", "codigo", "nomecredor", "posicao_item",
        F.col("it.valor").alias("valor_item"),
        F.posexplode("it.classificadores").alias("posicao_classificador", "c"),
    ).select(
        "id", "codigo", "nomecredor", "posicao_item", "posicao_classificador", "valor_item",
        F.col("c.cod_tipo").alias("cod_tipo"), F.col("c.nome_tipo").alias("nome_tipo"),
        F.col("c.nome").alias("valor_classificador"),
    )


def item_classifiers_preview(empenhos: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` item classifiers by id and both positions."""
    return first_rows(empenhos, "itens", item_classifiers, ["id", "posicao_item", "posicao_classificador"], n)


ITEM_CLASSIFIERS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, codigo, nomecredor, itens FROM empenhos),
x AS (SELECT *, unnest(range(CAST(json_array_length(itens) AS BIGINT))) AS posicao_item FROM e),
i AS (SELECT id, codigo, nomecredor, posicao_item,
             json_extract(itens, '$[' || posicao_item || ']') AS it FROM x),
c AS (SELECT *, unnest(range(CAST(json_array_length(it->'classificadores') AS BIGINT))) AS posicao_classificador FROM i)
SELECT id, codigo, nomecredor, CAST(posicao_item AS INTEGER) AS posicao_item,
       CAST(posicao_classificador AS INTEGER) AS posicao_classificador,
       CAST(it->>'valor' AS DECIMAL(38,10)) AS valor_item,
       CAST(json_extract_string(it, '$.classificadores[' || posicao_classificador || '].codigoTipoClassificador') AS INTEGER) AS cod_tipo,
       json_extract_string(it, '$.classificadores[' || posicao_classificador || '].nomeTipoClassificador') AS nome_tipo,
       json_extract_string(it, '$.classificadores[' || posicao_classificador || '].nomeClassificador') AS valor_classificador
FROM c
"""

ITEM_CLASSIFIERS_PREVIEW_SQL = f"""
SELECT * FROM ({ITEM_CLASSIFIERS_SQL}) ORDER BY id, posicao_item, posicao_classificador LIMIT 100
"""


def commitment_classifiers(empenhos: DataFrame) -> DataFrame:
    """One row per top-level classifier of each commitment."""
    e = distinct_commitments(empenhos.select("id", "codigo", "nomecredor", "classificadores"))
    return unnest(
        e, cj.classifiers("classificadores", ["cod_tipo", "nome_tipo", "nome"]),
        ["id", "codigo", "nomecredor"], "posicao", "c",
    ).select(
        "id", "codigo", "nomecredor", "posicao",
        F.col("c.cod_tipo").alias("cod_tipo"), F.col("c.nome_tipo").alias("nome_tipo"),
        F.col("c.nome").alias("valor_classificador"),
    )


_CLASSIFIER_ROWS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM empenhos),
x AS (SELECT *, unnest(range(CAST(json_array_length(classificadores) AS BIGINT))) AS posicao FROM e),
cls AS (SELECT x.*, json_extract(classificadores, '$[' || posicao || ']') AS c FROM x)
"""

COMMITMENT_CLASSIFIERS_SQL = _CLASSIFIER_ROWS_SQL + """
SELECT id, codigo, nomecredor, CAST(posicao AS INTEGER) AS posicao,
       CAST(c->>'codigoTipoClassificador' AS INTEGER) AS cod_tipo,
       c->>'nomeTipoClassificador' AS nome_tipo, c->>'nomeClassificador' AS valor_classificador
FROM cls
"""


def classifier_usage(empenhos: DataFrame, types: Sequence[int] = (cj.EXPENSE_NATURE, cj.FUNDING_SOURCE)
                     ) -> DataFrame:
    """Distinct commitments per classifier type name and classifier name, most used first.

    Copies of a row share its id, so counting distinct ids needs no dedupe.
    """
    cls = unnest(empenhos, cj.classifiers("classificadores", ["cod_tipo", "nome_tipo", "nome"]), ["id"], "_pos", "c")
    return (cls.where(F.col("c.cod_tipo").isin(list(types)))
            .groupBy(F.col("c.nome_tipo").alias("nome_tipo"), F.col("c.nome").alias("valor_classificador"))
            .agg(F.count_distinct("id").alias("qtde_empenhos"))
            .orderBy(F.desc("qtde_empenhos")))


CLASSIFIER_USAGE_SQL = _CLASSIFIER_ROWS_SQL + """
SELECT c->>'nomeTipoClassificador' AS nome_tipo, c->>'nomeClassificador' AS valor_classificador,
       count(DISTINCT id) AS qtde_empenhos
FROM cls WHERE CAST(c->>'codigoTipoClassificador' AS INTEGER) IN (33, 28)
GROUP BY 1, 2 ORDER BY 3 DESC
"""


def classifier_segments(empenhos: DataFrame, type_code: int = cj.EXPENSE_NATURE) -> DataFrame:
    """One row per code segment of each classifier of one type (default: expense nature).

    The type filter runs between the two explodes, so segments of other
    classifier types are never generated.
    """
    e = distinct_commitments(empenhos.select("id", "codigo", "classificadores"))
    cls = unnest(e, cj.classifiers("classificadores"), ["id", "codigo"], "posicao_classificador", "c")
    return cls.where(F.col("c.cod_tipo") == type_code).select(
        "id", "codigo", "posicao_classificador",
        F.col("c.nome_tipo").alias("nome_tipo_classificador"), F.col("c.nome").alias("valor_classificador"),
        F.posexplode("c.valores").alias("posicao_segmento", "parcela_valor"),
    ).select("id", "codigo", "posicao_classificador", "posicao_segmento",
             "nome_tipo_classificador", "valor_classificador", "parcela_valor")


CLASSIFIER_SEGMENTS_SQL = _CLASSIFIER_ROWS_SQL + """
, t AS (SELECT id, codigo, posicao, c FROM cls WHERE CAST(c->>'codigoTipoClassificador' AS INTEGER) = 33),
s AS (SELECT *, unnest(range(CAST(json_array_length(c->'valoresClassificador') AS BIGINT))) AS seg FROM t)
SELECT id, codigo, CAST(posicao AS INTEGER) AS posicao_classificador, CAST(seg AS INTEGER) AS posicao_segmento,
       c->>'nomeTipoClassificador' AS nome_tipo_classificador, c->>'nomeClassificador' AS valor_classificador,
       json_extract_string(c, '$.valoresClassificador[' || seg || ']') AS parcela_valor
FROM s
"""


# ------------------------------------------------------------------------ payments

def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def commitment_payments(empenhos: DataFrame, ordens: DataFrame, unidades: DataFrame) -> DataFrame:
    """Commitments with their payment orders and the same year's unit registry row.

    The joins run on the commitments' keys alone; the rows with their JSON
    text are shuffled once, by id, to drop copies, and meet the result there.
    Both joins are composite equi-joins, so NULL keys never match; every
    column is kept under an ``e_``, ``obo_`` or ``ug_`` prefix so the result
    has unique names and can be written as Parquet.
    """
    o = prefixed(ordens, "obo_")
    u = prefixed(unidades, "ug_")
    keys = distinct_commitments(empenhos.select("id", "codigo", "codigoug", "ano"))
    found = (keys.join(o, (keys.codigo == o.obo_codigone) & (keys.codigoug == o.obo_codigoug))
             .join(u, (keys.codigoug == u.ug_codigo) & (keys.ano == u.ug_ano)).select("id", *o.columns, *u.columns))
    e = prefixed(distinct_commitments(empenhos), "e_")
    return e.join(found, e.e_id == found.id).drop("id")


COMMITMENT_PAYMENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM empenhos)
SELECT e.id AS e_id, e.codigo AS e_codigo, e.ano AS e_ano, e.codigoug AS e_codigoug, e.nomeug AS e_nomeug,
       e.codigocredor AS e_codigocredor, e.nomecredor AS e_nomecredor, e.dataemissao AS e_dataemissao,
       e.datacontabilizacao AS e_datacontabilizacao, e.modalidade AS e_modalidade,
       e.statusdocumento AS e_statusdocumento, e.tipoalteracao AS e_tipoalteracao,
       e.codparcela AS e_codparcela, e.valor AS e_valor, e.classificadores AS e_classificadores,
       e.itens AS e_itens, e.produto AS e_produto,
       o.codigo AS obo_codigo, o.ano AS obo_ano, o.codigone AS obo_codigone, o.codigoug AS obo_codigoug,
       o.dataemissao AS obo_dataemissao, o.tipo AS obo_tipo, o.valor AS obo_valor,
       u.codigo AS ug_codigo, u.ano AS ug_ano, u.titulo AS ug_titulo, u.sigla AS ug_sigla,
       u.tipoug AS ug_tipoug, u.nomepoder AS ug_nomepoder, u.nomemunicipio AS ug_nomemunicipio
FROM e JOIN ordem_bancaria_orcamentaria o ON e.codigo = o.codigone AND e.codigoug = o.codigoug
       JOIN unidade_gestora u ON e.codigoug = u.codigo AND e.ano = u.ano
"""


# ------------------------------------------------------------------ query runners

def run_commitment_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return commitment_items(read_table(spark, base_dir, "empenhos"))


def run_commitment_items_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return commitment_items_preview(read_table(spark, base_dir, "empenhos"))


def run_commitment_products_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return commitment_products_preview(read_table(spark, base_dir, "empenhos"))


def run_item_classifiers_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_classifiers_preview(read_table(spark, base_dir, "empenhos"))


def run_commitment_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return commitment_products(read_table(spark, base_dir, "empenhos"))


def run_item_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_classifiers(read_table(spark, base_dir, "empenhos"))


def run_commitment_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return commitment_classifiers(read_table(spark, base_dir, "empenhos"))


def run_classifier_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return classifier_usage(read_table(spark, base_dir, "empenhos"))


def run_classifier_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return classifier_segments(read_table(spark, base_dir, "empenhos"))


def run_commitment_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return commitment_payments(read_table(spark, base_dir, "empenhos"),
                               read_table(spark, base_dir, "ordem_bancaria_orcamentaria"),
                               read_table(spark, base_dir, "unidade_gestora"))
