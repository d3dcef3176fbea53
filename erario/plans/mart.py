"""The commitment data mart: seven dimensions, one fact and a monthly summary.

Builders take the typed commitments of :mod:`erario.plans.staging` (one row
per id, JSON already parsed) and the table's previous state ``current``
(``None`` on a first load) and return the table's next state:

* calendar, expense nature, funding source and work programme only gain
  missing keys;
* creditor and product names (and the product's unit) are overwritten;
* a unit's name is overwritten and its other attributes change only to
  non-NULL values;
* facts of source ids already loaded are skipped.

Surrogate keys of existing rows never change; new rows are numbered after
the current maximum by :func:`erario.operators.keyed.assign_surrogate_keys`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions import commitment_json as cj
from erario.functions.expressions import (CATEGORY_LABELS, GROUP_LABELS, SOURCE_DEFAULT_LABEL, SOURCE_LABELS,
                                          code_labels, date_key, half_year, iso_weekday, month_name,
                                          tax_id_kind, weekday_name)
from erario.operators.keyed import assign_surrogate_keys, first_per_key, insert_missing, max_key, upsert
from erario.operators.unnest import unnest
from erario.plans.spending import _CATEGORY_CASE, _CLS_SQL, _GROUP_CASE, _SOURCE_CASE, latest_first
from erario.sources.mart_schema import MART_SCHEMAS, PAYMENT_SCHEMA


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared column list and types of a mart table."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMAS[table].fields])


# Declared column defaults of the mart tables; other unlisted columns are NULL.
COLUMN_DEFAULTS = {"dim_tempo": {"flag_fds": 0}, "dim_credor": {"tipo_pessoa": "JURIDICA"}}


def insert_select(df: DataFrame, table: str, path: str) -> None:
    """Append ``df`` to a mart table: its columns by name, the others get their default or NULL."""
    cols = []
    for f in MART_SCHEMAS[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(COLUMN_DEFAULTS.get(table, {}).get(f.name)).cast(f.dataType).alias(f.name))
    writer = df.select(*cols).write.mode("append")
    if table == "fato_empenho":
        writer = writer.partitionBy("ano_exercicio")
    writer.parquet(path)


# ------------------------------------------------------------------ calendar

def issue_bounds(staged: DataFrame, include_posting: bool = False, more: DataFrame | None = None) -> DataFrame:
    """One row: first and last day of the issue years (an uncorrelated aggregate, no collect).

    With ``include_posting`` the span also covers the posting dates' years, so
    a partial load whose commitments were posted in a later year still finds
    every posting day in the calendar.  ``more`` has further days, in its only column, whose years are covered as well.
    """
    lo, hi = F.min("data_emissao"), F.max("data_emissao")
    if include_posting:
        lo = F.least(lo, F.min("data_contabilizacao"))
        hi = F.greatest(hi, F.max("data_contabilizacao"))
    bounds = staged.agg(lo.alias("_lo"), hi.alias("_hi"))
    if more is not None:
        day = F.col(more.columns[0])
        bounds = bounds.union(more.agg(F.min(day), F.max(day))).agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return (bounds
            .select(F.trunc("_lo", "year").alias("inicio"),
                    F.date_sub(F.add_months(F.trunc("_hi", "year"), 12), 1).alias("fim")))


def calendar_days(inicio: Column, fim: Column) -> Column:
    return F.explode(F.sequence(inicio, fim))


def dim_calendar(staged: DataFrame, current: DataFrame | None = None, locale: str = "pt",
                 include_posting: bool = False, more_dates: DataFrame | None = None) -> DataFrame:
    """Every day from 1 January of the first issue year to 31 December of the last."""
    d = F.col("data_completa")
    days = issue_bounds(staged, include_posting, more_dates).select(calendar_days(F.col("inicio"), F.col("fim")).alias("data_completa"))
    batch = days.select(
        date_key(d).alias("sk_tempo"), d, F.dayofmonth(d).alias("dia"), F.month(d).alias("mes_num"),
        month_name(d, locale).alias("mes_nome"), F.quarter(d).alias("trimestre"), half_year(d).alias("semestre"),
        F.year(d).alias("ano"), weekday_name(d, locale).alias("dia_semana"),
        F.when(iso_weekday(d) >= 6, 1).otherwise(0).alias("flag_fds"))
    return conform(insert_missing(current, conform(batch, "dim_tempo"), ["sk_tempo"]), "dim_tempo")


# ------------------------------------------------------------ managing unit

def dim_managing_unit(unidade_gestora: DataFrame, staged: DataFrame, current: DataFrame | None = None
                      ) -> DataFrame:
    """Registry row of each unit code (latest year), else code and smallest name seen on commitments."""
    reg = first_per_key(
        unidade_gestora.where(F.col("codigo").isNotNull()), ["codigo"],
        [F.desc("ano"), F.asc_nulls_last("titulo"), F.asc_nulls_last("sigla"), F.asc_nulls_last("tipoug"),
         F.asc_nulls_last("nomepoder"), F.asc_nulls_last("nomemunicipio")],
    ).select(F.col("codigo").alias("codigo_ug"), F.col("titulo").alias("nome_ug"), F.col("sigla").alias("sigla_ug"),
             F.col("tipoug").alias("tipo_ug"), F.col("nomepoder").alias("poder"),
             F.col("nomemunicipio").alias("municipio"))
    seen = (staged.where(F.col("codigoug").isNotNull()).groupBy(F.col("codigoug").alias("codigo_ug"))
            .agg(F.min("nomeug").alias("nome_ug")))
    fallback = seen.join(reg.select("codigo_ug"), "codigo_ug", "left_anti")
    batch = (reg.unionByName(fallback, allowMissingColumns=True)
             .withColumn("orgao_superior", F.lit(None).cast("string")))
    out = upsert(current, batch, ["codigo_ug"], overwrite=["nome_ug"],
                 fill=["sigla_ug", "tipo_ug", "poder", "municipio"], sk_col="sk_ug")
    return conform(out, "dim_unidade_gestora")


# ------------------------------------------------------------------ creditor

def dim_creditor(staged: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per raw document with the name on its latest commitment (NULL dates last, then highest id)."""
    batch = (staged.where(F.col("codigocredor").isNotNull())
             .groupBy(F.col("codigocredor").alias("documento"))
             .agg(F.max_by("nomecredor", latest_first(F.col("data_emissao"), F.col("id"))).alias("nome_credor"))
             .withColumn("tipo_pessoa", tax_id_kind("documento"))
             .withColumn("uf_credor", F.lit(None).cast("string")))
    return conform(upsert(current, batch, ["documento"], overwrite=["nome_credor"], sk_col="sk_credor"),
                   "dim_credor")


# --------------------------------------------------------------- classifiers

def _null_last_key(cols: Sequence[str]) -> Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    return F.struct(*parts)


def classifier_dimension(staged: DataFrame, type_code: int, code_col: str, segments: Sequence[str]) -> DataFrame:
    """One row per classifier name of a type, with its segments from the smallest segment tuple.

    Segments past the end of the list are NULL; when a name is written with
    several lists, the smallest tuple wins, comparing text in binary order
    with NULL after any text.  A min over a key struct is an ordinary
    aggregate, so a name used by most commitments is pre-aggregated per task.
    """
    cls = unnest(staged, F.col("classificadores"), [], "_pos", "c")
    cls = cls.where((F.col("c.cod_tipo") == type_code) & F.col("c.nome").isNotNull())
    segs = cls.select(F.col("c.nome").alias(code_col),
                      *[F.get(F.col("c.valores"), i).alias(s) for i, s in enumerate(segments)])
    chosen = (segs.groupBy(code_col)
              .agg(F.min_by(F.struct(*segments), _null_last_key(segments)).alias("_s")))
    return chosen.select(code_col, *[F.col(f"_s.{s}").alias(s) for s in segments])


def dim_expense_nature(staged: DataFrame, current: DataFrame | None = None) -> DataFrame:
    batch = (classifier_dimension(staged, cj.EXPENSE_NATURE, "codigo_natureza",
                                  ["categoria", "grupo", "modalidade_aplicacao", "elemento"])
             .withColumn("descricao_categoria", code_labels("categoria", CATEGORY_LABELS))
             .withColumn("descricao_grupo", code_labels("grupo", GROUP_LABELS))
             .withColumn("descricao_elemento", F.lit(None).cast("string")))
    return conform(insert_missing(current, batch, ["codigo_natureza"], "sk_natureza"), "dim_natureza_despesa")


def dim_funding_source(staged: DataFrame, current: DataFrame | None = None) -> DataFrame:
    batch = (classifier_dimension(staged, cj.FUNDING_SOURCE, "codigo_fonte", ["tipo_fonte", "subtipo_fonte"])
             .withColumn("descricao_fonte", code_labels("tipo_fonte", SOURCE_LABELS, SOURCE_DEFAULT_LABEL)))
    return conform(insert_missing(current, batch, ["codigo_fonte"], "sk_fonte"), "dim_fonte_recurso")


WORK_PROGRAM_SEGMENTS = ["esfera", "orgao", "unidade_orcamentaria", "funcao", "subfuncao", "programa", "acao"]


def dim_work_program(staged: DataFrame, current: DataFrame | None = None) -> DataFrame:
    batch = classifier_dimension(staged, cj.WORK_PROGRAM, "codigo_programa", WORK_PROGRAM_SEGMENTS)
    return conform(insert_missing(current, batch, ["codigo_programa"], "sk_programa"), "dim_programa_trabalho")


# ------------------------------------------------------------------- product

def dim_product(staged: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Products with an id and a name, named as on their latest commitment; ``''`` unit becomes NULL."""
    p = unnest(staged, F.col("produto"), ["id", "data_emissao"], "posicao", "p")
    p = p.where(F.col("p.id").isNotNull() & F.col("p.nome").isNotNull())
    key = latest_first(F.col("data_emissao"), F.col("id"), -F.col("posicao"))
    batch = (p.groupBy(F.col("p.id").cast("int").alias("id_produto_origem"))
             .agg(F.max_by(F.struct(F.col("p.nome").alias("n"), F.col("p.unidade").alias("u")), key).alias("_v"))
             .select("id_produto_origem", F.col("_v.n").alias("nome_produto"),
                     F.nullif(F.col("_v.u"), F.lit("")).alias("unidade_fornecimento")))
    out = upsert(current, batch, ["id_produto_origem"], overwrite=["nome_produto", "unidade_fornecimento"],
                 sk_col="sk_produto")
    return conform(out, "dim_produto")


# ---------------------------------------------------------------------- fact

def with_pivot(staged: DataFrame) -> DataFrame:
    """Per commitment: greatest classifier name of types 33, 28, 67 and the smallest product id."""
    def greatest(t: int) -> Column:
        return F.array_max(F.transform(F.filter("classificadores", lambda c: c["cod_tipo"] == t),
                                       lambda c: c["nome"]))
    return (staged.withColumn("natureza", greatest(cj.EXPENSE_NATURE))
                  .withColumn("fonte", greatest(cj.FUNDING_SOURCE))
                  .withColumn("programa", greatest(cj.WORK_PROGRAM))
                  .withColumn("produto_id", F.array_min(F.transform("produto", lambda p: p["id"]))))


def lookup(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, sk: str, how: str = "left") -> DataFrame:
    """Swap a natural key for a surrogate key by an equi-join on the dimension's (key, sk) projection.

    Dimensions are read from files, so Spark knows their size and broadcasts the small ones.
    """
    d = dim.select(F.col(dim_key).alias(f"_{sk}_nk"), F.col(sk).alias(sk))
    return fact.join(d, fact_key == F.col(f"_{sk}_nk"), how).drop(f"_{sk}_nk")


def fact_commitment(staged: DataFrame, dims: Mapping[str, DataFrame], current: DataFrame | None = None,
                    mode: str = "skip_existing") -> DataFrame:
    """The facts to add to ``current``: one per commitment id whose unit is in the unit dimension.

    ``mode="skip_existing"`` adds no fact for an id already in ``current``;
    ``mode="append"`` adds every row again (duplicating reloaded ids).
    """
    f = with_pivot(staged)
    f = lookup(f, dims["dim_unidade_gestora"], F.col("codigoug"), "codigo_ug", "sk_ug", "inner")
    f = lookup(f, dims["dim_credor"], F.col("codigocredor"), "documento", "sk_credor", "left")
    f = lookup(f, dims["dim_natureza_despesa"], F.col("natureza"), "codigo_natureza", "sk_natureza", "left")
    f = lookup(f, dims["dim_fonte_recurso"], F.col("fonte"), "codigo_fonte", "sk_fonte", "left")
    f = lookup(f, dims["dim_programa_trabalho"], F.col("programa"), "codigo_programa", "sk_programa", "left")
    f = lookup(f, dims["dim_produto"], F.col("produto_id"), "id_produto_origem", "sk_produto", "left")
    rows = f.select(
        F.col("id").alias("id_origem"),
        date_key("data_emissao").alias("sk_tempo_emissao"),
        date_key("data_contabilizacao").alias("sk_tempo_contabilizacao"),
        "sk_ug", "sk_credor", "sk_natureza", "sk_fonte", "sk_programa", "sk_produto",
        F.col("codigo").alias("codigo_empenho"), "modalidade",
        F.col("statusdocumento").alias("status_documento"), F.col("tipoalteracao").alias("tipo_alteracao"),
        F.col("codparcela").alias("cod_parcela"), F.col("valor").alias("valor_empenhado"),
        F.col("ano").alias("ano_exercicio"))
    if current is not None and mode == "skip_existing":
        rows = rows.join(current.select("id_origem"), "id_origem", "left_anti")
    base = max_key(current, "sk_empenho")
    new = assign_surrogate_keys(rows, ["id_origem"], "sk_empenho", base, sk_type="bigint")
    return conform(new, "fato_empenho")


def payment_fact(ordens: DataFrame, facts: DataFrame, dim_ug: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The payment orders to add to ``current``: one fact per order whose unit is in the unit dimension.

    An order takes creditor and classifiers from the commitment fact of the same number and unit, of several from the one
    with the smallest source id; without a commitment they stay NULL.  Orders already in ``current`` are not added again.
    """
    o = ordens.dropDuplicates(["codigo"])
    if current is not None:
        o = o.join(current.select(F.col("codigo_ordem").alias("codigo")), "codigo", "left_anti")
    o = lookup(o, dim_ug, F.col("codigoug"), "codigo_ug", "sk_ug", "inner")
    taken = ["sk_credor", "sk_natureza", "sk_fonte", "sk_programa"]
    paid = facts.groupBy(F.col("codigo_empenho").alias("codigone"), "sk_ug").agg(
        F.min(F.struct("id_origem", *taken)).alias("c"))
    rows = o.join(paid, ["codigone", "sk_ug"], "left").select(
        F.col("codigo").alias("codigo_ordem"), date_key("dataemissao").alias("sk_tempo"), "sk_ug", "c.id_origem",
        *[f"c.{k}" for k in taken], F.col("tipo").alias("tipo_ordem"), F.col("valor").alias("valor_pago"), F.col("ano").alias("ano_exercicio"))
    new = assign_surrogate_keys(rows, ["codigo_ordem"], "sk_pagamento", max_key(current, "sk_pagamento"), sk_type="bigint")
    return new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PAYMENT_SCHEMA.fields])


# ------------------------------------------------------------------- summary

def monthly_sums(fact: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Posted facts per issue month, unit and nature key, added to the sums in ``current``: no fact is read twice."""
    keys = [F.floor(F.col("sk_tempo_emissao") / 100).cast("int").alias("mes"), "sk_ug", "sk_natureza"]
    f = fact.where((F.col("status_documento") == "CONTABILIZADO") & F.col("sk_tempo_emissao").isNotNull()
                   & F.col("sk_ug").isNotNull() & F.col("sk_natureza").isNotNull())
    v = F.col("valor_empenhado")
    new = f.groupBy(*keys).agg(F.count(F.lit(1)).alias("qtd"), F.count(v).alias("com_valor"), F.sum(v).alias("total"),
                               F.min(v).alias("menor"), F.max(v).alias("maior"))
    if current is not None:
        new = current.unionByName(new).groupBy("mes", "sk_ug", "sk_natureza").agg(
            F.sum("qtd").alias("qtd"), F.sum("com_valor").alias("com_valor"), F.sum("total").alias("total"),
            F.min("menor").alias("menor"), F.max("maior").alias("maior"))
    return new.withColumn("total", F.col("total").cast("decimal(28,2)"))


def monthly_summary(sums: DataFrame, dim_tempo: DataFrame, dim_ug: DataFrame, dim_natureza: DataFrame) -> DataFrame:
    """The sums of ``monthly_sums`` with the present names of months, units and expense natures, and means."""
    t = dim_tempo.select((F.col("ano") * 100 + F.col("mes_num")).alias("mes"), "ano", "mes_num", "mes_nome", "trimestre").distinct()
    u = dim_ug.select("sk_ug", "codigo_ug", "nome_ug")
    n = dim_natureza.select("sk_natureza", "codigo_natureza")
    j = sums.join(t, "mes").join(u, "sk_ug").join(n, "sk_natureza")
    return conform(j.select(
        "ano", "mes_num", "mes_nome", "trimestre", "codigo_ug", "nome_ug", "codigo_natureza", F.col("qtd").alias("qtd_empenhos"),
        F.col("total").alias("total_empenhado"), F.try_divide("total", F.col("com_valor").cast("decimal(12,0)")).alias("media_valor"),
        F.col("menor").alias("menor_valor"), F.col("maior").alias("maior_valor")), "mv_empenho_ug_mes")


# ------------------------------------------------------------------ runners

def _staged(spark, base_dir: str) -> DataFrame:
    """Typed raw commitments for a dimension built on its own.

    Every dimension is a set of distinct attribute values chosen by min/max
    rules, and copies of a commitment row are identical, so copies cannot
    change a dimension: the per-id dedupe (a shuffle of the JSON text) is
    skipped here.  The load builds its dimensions from the deduped staging
    table it writes anyway.
    """
    from erario.plans.staging import typed_commitments
    from erario.sources.tables import read_table
    return typed_commitments(read_table(spark, base_dir, "empenhos"))


def run_dim_calendar(spark, base_dir):
    return dim_calendar(_staged(spark, base_dir))


def run_dim_managing_unit(spark, base_dir):
    from erario.sources.tables import read_table
    return dim_managing_unit(read_table(spark, base_dir, "unidade_gestora"), _staged(spark, base_dir))


def run_dim_creditor(spark, base_dir):
    return dim_creditor(_staged(spark, base_dir))


def run_dim_expense_nature(spark, base_dir):
    return dim_expense_nature(_staged(spark, base_dir))


def run_dim_funding_source(spark, base_dir):
    return dim_funding_source(_staged(spark, base_dir))


def run_dim_work_program(spark, base_dir):
    return dim_work_program(_staged(spark, base_dir))


def run_dim_product(spark, base_dir):
    return dim_product(_staged(spark, base_dir))


# ------------------------------------------------ SQL statements of the results
# Surrogate key values are not fixed, so these state every column but the keys.

_MONTHS_SQL = "['" + "','".join(["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
                                 "Setembro", "Outubro", "Novembro", "Dezembro"]) + "']"
_WEEKDAYS_SQL = "['" + "','".join(["Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
                                   "Sexta-feira", "Sábado", "Domingo"]) + "']"

DIM_CALENDAR_SQL = f"""
WITH b AS (SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi
           FROM (SELECT CAST(substr(dataemissao, 1, 10) AS DATE) AS d FROM empenhos)),
s AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS x FROM b)
SELECT CAST(year(x) * 10000 + month(x) * 100 + day(x) AS INTEGER) AS sk_tempo, x AS data_completa,
       CAST(day(x) AS SMALLINT) AS dia, CAST(month(x) AS SMALLINT) AS mes_num, ({_MONTHS_SQL})[month(x)] AS mes_nome,
       CAST(quarter(x) AS SMALLINT) AS trimestre, CAST(CASE WHEN month(x) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS semestre,
       CAST(year(x) AS SMALLINT) AS ano, ({_WEEKDAYS_SQL})[isodow(x)] AS dia_semana,
       CAST(CASE WHEN isodow(x) >= 6 THEN 1 ELSE 0 END AS SMALLINT) AS flag_fds
FROM s
"""

_UNITS_SQL = """
r AS (SELECT DISTINCT ON (codigo) codigo, titulo, sigla, tipoug, nomepoder, nomemunicipio FROM unidade_gestora
      WHERE codigo IS NOT NULL ORDER BY codigo, ano DESC, titulo, sigla, tipoug, nomepoder, nomemunicipio),
fb AS (SELECT codigoug, min(nomeug) AS nome FROM empenhos
       WHERE codigoug IS NOT NULL AND codigoug NOT IN (SELECT codigo FROM r) GROUP BY 1),
du AS (SELECT codigo AS codigo_ug, titulo AS nome_ug, sigla AS sigla_ug, tipoug AS tipo_ug, nomepoder AS poder,
              CAST(NULL AS VARCHAR) AS orgao_superior, nomemunicipio AS municipio FROM r
       UNION ALL SELECT codigoug, nome, NULL, NULL, NULL, NULL, NULL FROM fb)
"""

DIM_MANAGING_UNIT_SQL = "WITH " + _UNITS_SQL + "SELECT * FROM du"

DIM_CREDITOR_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM empenhos),
v AS (SELECT *, CAST(substr(dataemissao, 1, 10) AS DATE) AS d FROM e WHERE codigocredor IS NOT NULL AND codigocredor <> 'NULL')
SELECT DISTINCT ON (codigocredor) codigocredor AS documento, nomecredor AS nome_credor,
       CASE WHEN length(regexp_replace(codigocredor, '[^0-9]', '', 'g')) = 11 THEN 'FISICA' ELSE 'JURIDICA' END AS tipo_pessoa,
       CAST(NULL AS VARCHAR) AS uf_credor
FROM v ORDER BY codigocredor, d DESC NULLS LAST, id DESC
"""


def _classifier_dim_sql(type_code: int, code: str, segments: list[str], extra: str) -> str:
    segs = ", ".join(f"valores->>{i} AS {s}" for i, s in enumerate(segments))
    order = ", ".join(f"{s} NULLS LAST" for s in segments)
    return _CLS_SQL + f""",
n AS (SELECT nome AS {code}, {segs} FROM ct WHERE cod_tipo = {type_code} AND nome IS NOT NULL),
d AS (SELECT DISTINCT ON ({code}) * FROM n ORDER BY {code}, {order})
SELECT {code}, {", ".join(segments)}{extra} FROM d
"""


DIM_EXPENSE_NATURE_SQL = _classifier_dim_sql(
    33, "codigo_natureza", ["categoria", "grupo", "modalidade_aplicacao", "elemento"],
    f", {_CATEGORY_CASE.format(c='categoria')} AS descricao_categoria, {_GROUP_CASE.format(c='grupo')} AS descricao_grupo,"
    " CAST(NULL AS VARCHAR) AS descricao_elemento")
DIM_FUNDING_SOURCE_SQL = _classifier_dim_sql(
    28, "codigo_fonte", ["tipo_fonte", "subtipo_fonte"], f", {_SOURCE_CASE.format(c='tipo_fonte')} AS descricao_fonte")
DIM_WORK_PROGRAM_SQL = _classifier_dim_sql(67, "codigo_programa", WORK_PROGRAM_SEGMENTS, "")

_PRODUCTS_SQL = """
px AS (SELECT id, unnest(range(CAST(json_array_length(produto) AS BIGINT))) AS pos FROM e),
pj AS (SELECT e.id, px.pos, CAST(substr(e.dataemissao, 1, 10) AS DATE) AS d,
              json_extract(e.produto, '$[' || px.pos || ']') AS j FROM px JOIN e USING (id)),
pt AS (SELECT id, pos, d, CAST(j->>'id' AS BIGINT) AS id_produto, j->>'nomeProdutoGenerico' AS nome,
              j->>'unidadeFornecimentoGenerico' AS unidade FROM pj),
dp AS (SELECT DISTINCT ON (id_produto) CAST(id_produto AS INTEGER) AS id_produto_origem, nome AS nome_produto,
              nullif(unidade, '') AS unidade_fornecimento
       FROM pt WHERE id_produto IS NOT NULL AND nome IS NOT NULL ORDER BY id_produto, d DESC NULLS LAST, id DESC, pos)
"""

DIM_PRODUCT_SQL = "WITH e AS (SELECT DISTINCT ON (id) * FROM empenhos)," + _PRODUCTS_SQL + "SELECT * FROM dp"

# The fact with each surrogate key replaced by its dimension's natural key.
FACT_COMMITMENT_NATURAL_SQL = _CLS_SQL + "," + _PRODUCTS_SQL + "," + _UNITS_SQL + """,
pm AS (SELECT id, min(id_produto) AS produto_id FROM pt GROUP BY id)
SELECT e.id AS id_origem,
       CAST(strftime(CAST(substr(e.dataemissao, 1, 10) AS DATE), '%Y%m%d') AS INTEGER) AS sk_tempo_emissao,
       CAST(strftime(CAST(substr(nullif(e.datacontabilizacao, 'NULL'), 1, 10) AS DATE), '%Y%m%d') AS INTEGER) AS sk_tempo_contabilizacao,
       e.codigoug AS codigo_ug, nullif(e.codigocredor, 'NULL') AS documento, piv.natureza AS codigo_natureza,
       piv.fonte AS codigo_fonte, piv.programa AS codigo_programa,
       (SELECT id_produto_origem FROM dp WHERE dp.id_produto_origem = pm.produto_id) AS id_produto_origem,
       e.codigo AS codigo_empenho, e.modalidade, e.statusdocumento AS status_documento,
       e.tipoalteracao AS tipo_alteracao, e.codparcela AS cod_parcela, e.valor AS valor_empenhado,
       CAST(e.ano AS SMALLINT) AS ano_exercicio
FROM e JOIN piv USING (id) LEFT JOIN pm USING (id)
WHERE e.codigoug IN (SELECT codigo_ug FROM du)
"""

MONTHLY_SUMMARY_SQL = f"""
WITH f AS ({FACT_COMMITMENT_NATURAL_SQL}),
u AS (WITH {_UNITS_SQL} SELECT codigo_ug, nome_ug FROM du),
p AS (SELECT f.*, CAST(strptime(CAST(sk_tempo_emissao AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM f
      WHERE status_documento = 'CONTABILIZADO' AND sk_tempo_emissao IS NOT NULL AND codigo_natureza IS NOT NULL)
SELECT CAST(year(d) AS SMALLINT) AS ano, CAST(month(d) AS SMALLINT) AS mes_num, ({_MONTHS_SQL})[month(d)] AS mes_nome,
       CAST(quarter(d) AS SMALLINT) AS trimestre, p.codigo_ug, u.nome_ug, p.codigo_natureza,
       count(*) AS qtd_empenhos, CAST(sum(valor_empenhado) AS DECIMAL(28,2)) AS total_empenhado,
       CAST(round(sum(valor_empenhado) / count(valor_empenhado), 6) AS DECIMAL(22,6)) AS media_valor,
       min(valor_empenhado) AS menor_valor, max(valor_empenhado) AS maior_valor
FROM p JOIN u USING (codigo_ug)
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

# The payment fact with its keys as natural values.
PAYMENT_FACT_SQL = _CLS_SQL + """,
o AS (SELECT DISTINCT * FROM ordem_bancaria_orcamentaria WHERE codigoug IS NOT NULL),
units AS (SELECT codigo FROM unidade_gestora UNION SELECT codigoug FROM empenhos),
c AS (SELECT codigo, codigoug, min(id) AS id FROM empenhos GROUP BY ALL)
SELECT o.codigo AS codigo_ordem, CAST(strftime(o.dataemissao, '%Y%m%d') AS INTEGER) AS sk_tempo, o.codigoug AS codigo_ug,
       c.id AS id_origem, nullif(d.codigocredor, 'NULL') AS documento, piv.natureza, piv.fonte, piv.programa,
       o.tipo AS tipo_ordem, o.valor AS valor_pago, CAST(o.ano AS SMALLINT) AS ano_exercicio
FROM o JOIN units u ON o.codigoug = u.codigo LEFT JOIN c ON o.codigone = c.codigo AND o.codigoug = c.codigoug
       LEFT JOIN (SELECT DISTINCT ON (id) id, codigocredor FROM empenhos) d ON d.id = c.id LEFT JOIN piv ON piv.id = c.id
"""
