"""Declared schemas of the raw source tables and a reader that applies them.

Tables are read with an explicit schema, never inferred, so a column that
drifts in type fails loudly instead of changing every query downstream.
Each table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
Parquet parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(18,2)"

# Column names and types of the raw tables, in stored order (Spark DDL).
RAW_SCHEMAS: dict[str, str] = {
    # Sales
    "estado": ("id bigint, sigla string, nome string"),
    "cidade": ("id bigint, descricao string, id_estado bigint"),
    "bairro": ("id bigint, nome string, id_cidade bigint"),
    "categoria": ("id bigint, descricao string"),
    "produto": (
        f"id bigint, nome string, id_categoria bigint, valor_custo {MONEY}, valor_venda {MONEY}"
    ),
    "pessoa_fisica": ("id bigint, nome string, cpf string, data_nascimento date"),
    "endereco": ("id_pessoa bigint, id_bairro bigint, tipo string, cep string"),
    "nota_fiscal": (
        "numero_nf bigint, serie string, data_venda date, id_vendedor bigint, "
        f"id_cliente bigint, id_forma_pagto int, valor {MONEY}"
    ),
    "item_nota_fiscal": (
        f"numero_nf bigint, numero_item int, id_produto bigint, quantidade int, valor_venda_real {MONEY}"
    ),
    # Spending
    "empenhos": (
        "id bigint, codigo string, ano int, codigoug string, nomeug string, "
        "codigocredor string, nomecredor string, dataemissao string, datacontabilizacao string, "
        "modalidade string, statusdocumento string, tipoalteracao string, codparcela string, "
        f"valor {MONEY}, classificadores string, itens string, produto string"
    ),
    "unidade_gestora": (
        "codigo string, ano int, titulo string, sigla string, tipoug string, "
        "nomepoder string, nomemunicipio string"
    ),
    "ordem_bancaria_orcamentaria": (
        "codigo string, ano int, codigone string, codigoug string, dataemissao date, "
        f"tipo string, valor {MONEY}"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]
