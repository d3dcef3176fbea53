"""Declared schemas of the nine data-mart tables.

Each column has a type, a nullability and a comment; text columns with a
declared maximum length carry it as ``max_length`` metadata.  Parquet
cannot enforce NOT NULL, CHECK or lengths, so the load audits them
(:mod:`erario.operators.audits`) before publishing.
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DateType, DecimalType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType)

MONEY = DecimalType(18, 2)


def _f(name: str, dtype: DataType, nullable: bool, comment: str, max_length: int | None = None) -> StructField:
    meta = {"comment": comment}
    if max_length:
        meta["max_length"] = max_length
    return StructField(name, dtype, nullable, meta)


MART_SCHEMAS: dict[str, StructType] = {
    "dim_tempo": StructType([
        _f("sk_tempo", IntegerType(), False, "Surrogate key: the date as YYYYMMDD"),
        _f("data_completa", DateType(), False, "Calendar day"),
        _f("dia", ShortType(), False, "Day of the month"),
        _f("mes_num", ShortType(), False, "Month number, 1-12"),
        _f("mes_nome", StringType(), False, "Month name", 20),
        _f("trimestre", ShortType(), False, "Quarter, 1-4"),
        _f("semestre", ShortType(), False, "Half-year, 1 (January-June) or 2"),
        _f("ano", ShortType(), False, "Year"),
        _f("dia_semana", StringType(), False, "Weekday name", 20),
        _f("flag_fds", ShortType(), False, "1 on Saturday and Sunday, else 0"),
    ]),
    "dim_unidade_gestora": StructType([
        _f("sk_ug", IntegerType(), False, "Surrogate key"),
        _f("codigo_ug", StringType(), False, "Managing-unit code (natural key)", 20),
        _f("nome_ug", StringType(), False, "Unit name", 200),
        _f("sigla_ug", StringType(), True, "Unit acronym", 30),
        _f("tipo_ug", StringType(), True, "Unit type", 50),
        _f("poder", StringType(), True, "Branch of government", 50),
        _f("orgao_superior", StringType(), True, "Parent body (not filled by the load)", 200),
        _f("municipio", StringType(), True, "Town", 100),
    ]),
    "dim_credor": StructType([
        _f("sk_credor", IntegerType(), False, "Surrogate key"),
        _f("documento", StringType(), False, "Creditor tax id as written (natural key)", 20),
        _f("nome_credor", StringType(), False, "Name on the latest commitment", 200),
        _f("tipo_pessoa", StringType(), True, "FISICA (11-digit CPF) or JURIDICA", 10),
        _f("uf_credor", StringType(), True, "Creditor state (not filled by the load)", 2),
    ]),
    "dim_natureza_despesa": StructType([
        _f("sk_natureza", IntegerType(), False, "Surrogate key"),
        _f("codigo_natureza", StringType(), False, "Expense-nature code (natural key)", 20),
        _f("categoria", StringType(), True, "Economic category, segment 1", 1),
        _f("grupo", StringType(), True, "Expense group, segment 2", 1),
        _f("modalidade_aplicacao", StringType(), True, "Application mode, segment 3", 5),
        _f("elemento", StringType(), True, "Expense element, segment 4", 5),
        _f("descricao_categoria", StringType(), True, "Category label", 80),
        _f("descricao_grupo", StringType(), True, "Group label", 80),
        _f("descricao_elemento", StringType(), True, "Element label (not filled by the load)", 80),
    ]),
    "dim_fonte_recurso": StructType([
        _f("sk_fonte", IntegerType(), False, "Surrogate key"),
        _f("codigo_fonte", StringType(), False, "Funding-source code (natural key)", 10),
        _f("tipo_fonte", StringType(), True, "Source kind, segment 1", 1),
        _f("subtipo_fonte", StringType(), True, "Source subkind, segment 2", 5),
        _f("descricao_fonte", StringType(), True, "Source label", 100),
    ]),
    "dim_programa_trabalho": StructType([
        _f("sk_programa", IntegerType(), False, "Surrogate key"),
        _f("codigo_programa", StringType(), False, "Work-programme code (natural key)", 60),
        _f("esfera", StringType(), True, "Budget sphere", 5),
        _f("orgao", StringType(), True, "Body", 15),
        _f("unidade_orcamentaria", StringType(), True, "Budget unit", 15),
        _f("funcao", StringType(), True, "Government function", 5),
        _f("subfuncao", StringType(), True, "Subfunction", 5),
        _f("programa", StringType(), True, "Programme", 10),
        _f("acao", StringType(), True, "Action", 10),
    ]),
    "dim_produto": StructType([
        _f("sk_produto", IntegerType(), False, "Surrogate key"),
        _f("id_produto_origem", IntegerType(), True, "Generic product id in the source (natural key)"),
        _f("nome_produto", StringType(), False, "Name on the latest commitment", 300),
        _f("unidade_fornecimento", StringType(), True, "Supply unit", 30),
    ]),
    "fato_empenho": StructType([
        _f("sk_empenho", LongType(), False, "Surrogate key"),
        _f("id_origem", LongType(), True, "Source commitment row id; a reload skips ids already loaded"),
        _f("sk_tempo_emissao", IntegerType(), True, "Issue date key (dim_tempo)"),
        _f("sk_tempo_contabilizacao", IntegerType(), True, "Posting date key (dim_tempo)"),
        _f("sk_ug", IntegerType(), True, "Managing unit (dim_unidade_gestora)"),
        _f("sk_credor", IntegerType(), True, "Creditor (dim_credor)"),
        _f("sk_natureza", IntegerType(), True, "Expense nature (dim_natureza_despesa)"),
        _f("sk_fonte", IntegerType(), True, "Funding source (dim_fonte_recurso)"),
        _f("sk_programa", IntegerType(), True, "Work programme (dim_programa_trabalho)"),
        _f("sk_produto", IntegerType(), True, "First product (dim_produto)"),
        _f("codigo_empenho", StringType(), False, "Commitment number", 20),
        _f("modalidade", StringType(), True, "ORDINARIO, ESTIMATIVO or GLOBAL", 20),
        _f("status_documento", StringType(), True, "CONTABILIZADO or CANCELADO", 30),
        _f("tipo_alteracao", StringType(), True, "NENHUMA, ANULACAO or REFORCO", 20),
        _f("cod_parcela", StringType(), True, "Instalment number", 20),
        _f("valor_empenhado", MONEY, True, "Committed value"),
        _f("ano_exercicio", ShortType(), False, "Fiscal year (partition column)"),
    ]),
    "mv_empenho_ug_mes": StructType([
        _f("ano", ShortType(), True, "Issue year"),
        _f("mes_num", ShortType(), True, "Issue month"),
        _f("mes_nome", StringType(), True, "Issue month name"),
        _f("trimestre", ShortType(), True, "Issue quarter"),
        _f("codigo_ug", StringType(), True, "Managing-unit code"),
        _f("nome_ug", StringType(), True, "Unit name"),
        _f("codigo_natureza", StringType(), True, "Expense-nature code"),
        _f("qtd_empenhos", LongType(), True, "Number of posted commitments"),
        _f("total_empenhado", DecimalType(28, 2), True, "Sum of committed value"),
        _f("media_valor", DecimalType(22, 6), True, "Mean committed value"),
        _f("menor_valor", MONEY, True, "Smallest committed value"),
        _f("maior_valor", MONEY, True, "Largest committed value"),
    ]),
}

# The payment fact, which only loads with payment orders write.
PAYMENT_SCHEMA = StructType([
    _f("sk_pagamento", LongType(), False, "Surrogate key"),
    _f("codigo_ordem", StringType(), False, "Payment-order number (natural key); a reload skips orders already loaded", 20),
    _f("sk_tempo", IntegerType(), False, "Issue date key (dim_tempo)"),
    _f("sk_ug", IntegerType(), False, "Managing unit (dim_unidade_gestora)"),
    _f("id_origem", LongType(), True, "Source row id of the commitment paid (fato_empenho)"),
    _f("sk_credor", IntegerType(), True, "Creditor of that commitment (dim_credor)"),
    _f("sk_natureza", IntegerType(), True, "Its expense nature (dim_natureza_despesa)"),
    _f("sk_fonte", IntegerType(), True, "Its funding source (dim_fonte_recurso)"),
    _f("sk_programa", IntegerType(), True, "Its work programme (dim_programa_trabalho)"),
    _f("tipo_ordem", StringType(), False, "PAGAMENTO, ESTORNO or RETENCAO", 20),
    _f("valor_pago", MONEY, True, "Value of the order, with its stored sign"),
    _f("ano_exercicio", ShortType(), False, "Fiscal year (partition column)"),
])

# Sums from which the monthly summary is made, by month (year * 100 + month), unit and expense nature.
SUMS_SCHEMA = StructType([
    _f("mes", IntegerType(), True, "Issue month"),
    _f("sk_ug", IntegerType(), True, "Managing unit"),
    _f("sk_natureza", IntegerType(), True, "Expense nature"),
    _f("qtd", LongType(), True, "Posted commitments"),
    _f("com_valor", LongType(), True, "Those with a value"),
    _f("total", DecimalType(28, 2), True, "Sum of committed value"),
    _f("menor", MONEY, True, "Smallest committed value"),
    _f("maior", MONEY, True, "Largest committed value"),
])

# Mart table -> name used in the row-count report (the same names).
MART_TABLES = sorted(MART_SCHEMAS)

# Natural keys (unique, NOT NULL) of each dimension and of the fact.
NATURAL_KEYS = {
    "dim_tempo": ["data_completa"],
    "dim_unidade_gestora": ["codigo_ug"],
    "dim_credor": ["documento"],
    "dim_natureza_despesa": ["codigo_natureza"],
    "dim_fonte_recurso": ["codigo_fonte"],
    "dim_programa_trabalho": ["codigo_programa"],
    "dim_produto": ["id_produto_origem"],
    "fato_empenho": ["id_origem"],
    "mv_empenho_ug_mes": ["ano", "mes_num", "codigo_ug", "codigo_natureza"],
}

SURROGATE_KEYS = {
    "dim_tempo": "sk_tempo",
    "dim_unidade_gestora": "sk_ug",
    "dim_credor": "sk_credor",
    "dim_natureza_despesa": "sk_natureza",
    "dim_fonte_recurso": "sk_fonte",
    "dim_programa_trabalho": "sk_programa",
    "dim_produto": "sk_produto",
    "fato_empenho": "sk_empenho",
}

# CHECK rules: column -> allowed values (NULL passes a check).
CHECKS = {
    "dim_tempo": {"trimestre": [1, 2, 3, 4], "semestre": [1, 2], "flag_fds": [0, 1]},
    "dim_credor": {"tipo_pessoa": ["FISICA", "JURIDICA"]},
}

# Fact foreign keys: column -> (dimension, its surrogate key).
FACT_FOREIGN_KEYS = {
    "sk_tempo_emissao": ("dim_tempo", "sk_tempo"),
    "sk_tempo_contabilizacao": ("dim_tempo", "sk_tempo"),
    "sk_ug": ("dim_unidade_gestora", "sk_ug"),
    "sk_credor": ("dim_credor", "sk_credor"),
    "sk_natureza": ("dim_natureza_despesa", "sk_natureza"),
    "sk_fonte": ("dim_fonte_recurso", "sk_fonte"),
    "sk_programa": ("dim_programa_trabalho", "sk_programa"),
    "sk_produto": ("dim_produto", "sk_produto"),
}

PAYMENT_FOREIGN_KEYS = {
    "sk_tempo": ("dim_tempo", "sk_tempo"),
    "sk_ug": ("dim_unidade_gestora", "sk_ug"),
    "sk_credor": ("dim_credor", "sk_credor"),
    "sk_natureza": ("dim_natureza_despesa", "sk_natureza"),
    "sk_fonte": ("dim_fonte_recurso", "sk_fonte"),
    "sk_programa": ("dim_programa_trabalho", "sk_programa"),
    "id_origem": ("fato_empenho", "id_origem"),
}
