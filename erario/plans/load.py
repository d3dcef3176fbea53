"""The mart load job: build, audit, publish atomically, report row counts.

A load writes new folders under ``<target>/runs/<run>/`` and publishes a list of all folders that make up the mart
(:mod:`erario.operators.snapshots`) as its last step.  It only does what the source's changes ask for:

* fiscal years whose source rows are the same as at the last load are neither parsed nor staged again;
* only new facts are written, by fiscal year, and the folders of earlier loads are taken over;
* the monthly summary adds the new facts to the sums kept from the last load;
* domain and foreign-key audits read the new facts, and unique keys are audited over all.

Dimensions are written anew, as names may change.  A failed or interrupted load is never seen, and the previous mart stays
readable.  Restarting an interrupted load simply runs it again from the last published state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.audits import audit_domain, audit_foreign_keys, fact_audit, table_audit
from erario.operators.snapshots import Part, new_run, publish, published_parts, published_run, read_parts, year_parts
from erario.plans import mart
from erario.plans.spending import commitment_id_audit
from erario.plans.staging import STAGED, invalid_ids, stage_changed_years, staged_schema
from erario.session import new_run_dir
from erario.sources.mart_schema import (CHECKS, FACT_FOREIGN_KEYS, MART_SCHEMAS, MART_TABLES, NATURAL_KEYS,
                                        PAYMENT_FOREIGN_KEYS, PAYMENT_SCHEMA, SUMS_SCHEMA, SURROGATE_KEYS)
from erario.sources.tables import read_table

DIMENSIONS = ["dim_tempo", "dim_unidade_gestora", "dim_credor", "dim_natureza_despesa", "dim_fonte_recurso",
              "dim_programa_trabalho", "dim_produto"]
FACT = "fato_empenho"
SUMMARY = "mv_empenho_ug_mes"
PAYMENTS = "fato_pagamento"
#: The summary's sums by key, from which the next load goes on.
SUMS = "somas_mensais"
#: A year spread over this many folders is written together by the next load.
MAX_FOLDERS = 16

StepHook = Callable[[str], None]


class MartLoadError(RuntimeError):
    """A load stopped before publishing: a source check or an audit failed."""


def table_dir(run_dir: str, table: str) -> str:
    return f"{run_dir}/{table}"


def read_mart_table(spark: SparkSession, run_dir: str, table: str) -> DataFrame:
    """What one run has written of a mart table, with its declared schema (the partition column keeps its type)."""
    return spark.read.schema(MART_SCHEMAS[table]).parquet(table_dir(run_dir, table))


def _tables(spark: SparkSession, parts: Sequence[Part]) -> dict[str, DataFrame]:
    return {t: read_parts(spark, _of(parts, t), MART_SCHEMAS[t]) for t in MART_TABLES if _of(parts, t) or t == FACT}


def _of(parts: Sequence[Part], table: str) -> list[Part]:
    return [p for p in parts if p.table == table]


def read_published(spark: SparkSession, target: str) -> dict[str, DataFrame] | None:
    """All nine tables of the newest completed load, or ``None``."""
    parts = published_parts(spark, target)
    return _tables(spark, parts) if parts else None


def read_payments(spark: SparkSession, target: str) -> DataFrame:
    """The published payment fact; empty if no load has had payment orders."""
    return read_parts(spark, _of(published_parts(spark, target), PAYMENTS), PAYMENT_SCHEMA)


def load_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(tabela, linhas)`` for the nine mart tables, by table name."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(t).alias("tabela"), "linhas")
             for t in MART_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("tabela")


def audit_mart(tables: Mapping[str, DataFrame], added: DataFrame | None = None) -> DataFrame:
    """``(auditoria, alvo, violacoes)``: key uniqueness, domain rules and fact foreign keys of a built mart.

    ``added`` are the facts that no earlier audit has seen; all of them by default.
    """
    added = tables[FACT] if added is None else added
    parts = [table_audit(tables[t], t, MART_SCHEMAS[t], CHECKS.get(t), NATURAL_KEYS[t], SURROGATE_KEYS.get(t))
             for t in MART_TABLES if t != FACT]
    parts.append(fact_audit(tables[FACT], added, FACT, MART_SCHEMAS[FACT], NATURAL_KEYS[FACT], SURROGATE_KEYS[FACT]))
    return _with_foreign_keys(parts, added, tables, FACT_FOREIGN_KEYS)


def audit_payments(payments: DataFrame, tables: Mapping[str, DataFrame], added: DataFrame) -> DataFrame:
    """The same for the payment fact."""
    part = fact_audit(payments, added, PAYMENTS, PAYMENT_SCHEMA, ["codigo_ordem"], "sk_pagamento")
    return _with_foreign_keys([part], added, tables, PAYMENT_FOREIGN_KEYS)


def _with_foreign_keys(parts: list[DataFrame], fact: DataFrame, tables: Mapping[str, DataFrame], keys: Mapping) -> DataFrame:
    found = audit_foreign_keys(fact, tables, keys)
    out = found.select(F.lit("foreign_key").alias("auditoria"), F.col("chave").alias("alvo"), "violacoes")
    for p in parts:
        out = out.unionByName(p)
    return out


def _failures(audits: DataFrame) -> list[str]:
    return [f"{r.auditoria} {r.alvo}: {r.violacoes}" for r in audits.where(F.col("violacoes") > 0).collect()]


def check_source_ids(empenhos: DataFrame) -> None:
    """Rows sharing a commitment id must be identical; otherwise the load stops."""
    conflicts = commitment_id_audit(empenhos).where(~F.col("copias_identicas"))
    sample = conflicts.select("id").limit(5).collect()
    if sample:
        raise MartLoadError(f"commitment ids with conflicting rows, e.g. {[r.id for r in sample]}")


def write_fact(fact: DataFrame, path: str) -> None:
    """Write facts laid out for year, unit and date filters.

    A range shuffle on (year, unit, issue date) spreads each year over many
    tasks, so no task writes a whole year; sorting inside the tasks gives
    each file narrow min/max statistics on unit and date; one folder per
    fiscal year lets a year filter prune every other year's files.
    """
    date = "sk_tempo" if "sk_tempo" in fact.columns else "sk_tempo_emissao"
    (fact.repartitionByRange("ano_exercicio", "sk_ug", date).sortWithinPartitions("ano_exercicio", "sk_ug", date)
     .write.partitionBy("ano_exercicio").parquet(path))


def _add_facts(spark: SparkSession, table: str, new: DataFrame, old: Sequence[Part], run: str) -> tuple[list[Part], DataFrame]:
    """Write ``new`` facts beside the ``old`` folders; returns all parts of the table and the new facts read back."""
    folder = table_dir(run, table)
    write_fact(new, folder)
    parts = year_parts(spark, table, folder, "ano_exercicio")
    added = read_parts(spark, parts, new.schema)
    spread = {y for y, n in Counter(p.year for p in old).items() if n >= MAX_FOLDERS}
    if spread:
        joined = [p for p in [*old, *parts] if p.year in spread]
        write_fact(read_parts(spark, joined, new.schema), f"{folder}-joined")
        parts = [p for p in parts if p.year not in spread] + year_parts(spark, table, f"{folder}-joined", "ano_exercicio")
    return [p for p in old if p.year not in spread] + parts, added


def build_mart(spark: SparkSession, empenhos: DataFrame, unidade_gestora: DataFrame, run: str,
               current: Sequence[Part] = (), mode: str = "skip_existing", on_step: StepHook | None = None,
               calendar_includes_posting: bool = False, parallel_dimensions: int = 4, require_valid_json: bool = False,
               more_dates: DataFrame | None = None) -> tuple[list[Part], DataFrame]:
    """Write what is new in the nine mart tables into the folder ``run``, neither audited nor published.

    Returns the parts of all tables and the new facts.  ``current`` is the snapshot to start from.  Commitments with invalid
    JSON are set apart in ``<run>/quarantine``; with ``require_valid_json`` they end the build.
    """
    def step(name: str) -> None:
        if on_step:
            on_step(name)

    step("stage")
    stage = stage_changed_years(spark, empenhos, table_dir(run, STAGED), f"{run}/quarantine", _of(current, STAGED))
    staged = read_parts(spark, stage, staged_schema(spark))
    if require_valid_json and any(p.path.startswith(run) for p in stage):
        bad = invalid_ids(spark, f"{run}/quarantine")
        if bad:
            raise MartLoadError(f"commitments with invalid JSON, e.g. {bad}")

    before = _tables(spark, current) if current else {}
    builders = {
        "dim_tempo": lambda p: mart.dim_calendar(staged, p, include_posting=calendar_includes_posting, more_dates=more_dates),
        "dim_unidade_gestora": lambda p: mart.dim_managing_unit(unidade_gestora, staged, p),
        "dim_credor": lambda p: mart.dim_creditor(staged, p),
        "dim_natureza_despesa": lambda p: mart.dim_expense_nature(staged, p),
        "dim_fonte_recurso": lambda p: mart.dim_funding_source(staged, p),
        "dim_programa_trabalho": lambda p: mart.dim_work_program(staged, p),
        "dim_produto": lambda p: mart.dim_product(staged, p),
    }

    def build(t: str) -> None:
        step(t)
        mart.insert_select(builders[t](before.get(t)), t, table_dir(run, t))

    # The dimensions are independent of each other: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=max(1, parallel_dimensions)) as pool:
        for done in [pool.submit(build, t) for t in DIMENSIONS]:
            done.result()
    parts = [Part(t, None, table_dir(run, t)) for t in DIMENSIONS]
    tables = _tables(spark, parts)

    step(FACT)
    new = mart.fact_commitment(staged, tables, before.get(FACT), mode)
    facts, added = _add_facts(spark, FACT, new, _of(current, FACT), run)

    step(SUMMARY)
    sums = mart.monthly_sums(added, read_parts(spark, old, SUMS_SCHEMA) if (old := _of(current, SUMS)) else None)
    sums.write.parquet(table_dir(run, SUMS))
    sums = spark.read.schema(sums.schema).parquet(table_dir(run, SUMS))
    summary = mart.monthly_summary(sums, tables["dim_tempo"], tables["dim_unidade_gestora"], tables["dim_natureza_despesa"])
    mart.insert_select(summary, SUMMARY, table_dir(run, SUMMARY))
    return [*parts, *stage, *facts, Part(SUMS, None, table_dir(run, SUMS)), Part(SUMMARY, None, table_dir(run, SUMMARY))], added


def load_mart(spark: SparkSession, empenhos: DataFrame, unidade_gestora: DataFrame, target: str,
              mode: str = "skip_existing", on_step: StepHook | None = None,
              calendar_includes_posting: bool = False, parallel_dimensions: int = 4,
              ordens: DataFrame | None = None) -> DataFrame:
    """Load the commitment mart from raw tables into ``target`` and publish it atomically.

    Steps: check that repeated ids are exact copies; build all tables from the
    last published state; audit keys, domains and foreign keys; publish.  Any
    failure, a commitment with invalid JSON included, raises
    :class:`MartLoadError` (or the underlying error) and publishes nothing.
    ``on_step`` is called with each step's name before it runs.
    ``calendar_includes_posting`` widens the calendar to the posting dates'
    years (by default it spans the issue years only, and a posting date
    outside them fails the foreign-key audit).  ``parallel_dimensions`` is how
    many dimension jobs run at once.  With ``ordens``, payment orders, the
    payment fact is loaded, audited and published together with the rest, and
    the calendar covers their years too; a load without them leaves it as it is.
    Returns the row counts of the nine published tables.
    """
    def step(name: str) -> None:
        if on_step:
            on_step(name)

    run = new_run(target)
    current = published_parts(spark, target)
    step("check_ids")
    check_source_ids(empenhos)
    parts, added = build_mart(spark, empenhos, unidade_gestora, run, current, mode, on_step, calendar_includes_posting,
                              parallel_dimensions, require_valid_json=True,
                              more_dates=None if ordens is None else ordens.select("dataemissao"))
    tables = _tables(spark, parts)
    payments = _of(current, PAYMENTS)
    audits = audit_mart(tables, added)
    if ordens is not None:
        step(PAYMENTS)
        paid = read_parts(spark, payments, PAYMENT_SCHEMA) if payments else None
        new = mart.payment_fact(ordens, tables[FACT], tables["dim_unidade_gestora"], paid)
        payments, added = _add_facts(spark, PAYMENTS, new, payments, run)
        audits = audits.unionByName(audit_payments(read_parts(spark, payments, PAYMENT_SCHEMA), tables, added))

    step("audit")
    if mode == "append":
        audits = audits.where(~((F.col("auditoria") == "natural_key") & (F.col("alvo") == FACT)))
    failures = _failures(audits)
    if failures:
        raise MartLoadError("mart audit failed, nothing published: " + "; ".join(failures))

    step("publish")
    publish(spark, target, run, [*parts, *payments])
    return load_row_counts(tables)


def load_payment_mart(spark: SparkSession, ordens: DataFrame, empenhos: DataFrame, unidade_gestora: DataFrame, target: str,
                      on_step: StepHook | None = None) -> DataFrame:
    """Load the mart with its payment fact into ``target``; returns that fact with natural keys, as published.

    One row per payment order with a known unit.  Orders loaded before are not added again.  The calendar covers all years
    of issue, posting and payment.
    """
    load_mart(spark, empenhos, unidade_gestora, target, on_step=on_step, calendar_includes_posting=True, ordens=ordens)
    tables = read_published(spark, target)
    out = read_payments(spark, target)
    for dim, sk, key, name in (("dim_unidade_gestora", "sk_ug", "codigo_ug", "codigo_ug"), ("dim_credor", "sk_credor", "documento", "documento"),
                               ("dim_natureza_despesa", "sk_natureza", "codigo_natureza", "natureza"),
                               ("dim_fonte_recurso", "sk_fonte", "codigo_fonte", "fonte"),
                               ("dim_programa_trabalho", "sk_programa", "codigo_programa", "programa")):
        out = out.join(tables[dim].select(sk, F.col(key).alias(name)), sk, "left")
    return out.select("codigo_ordem", "sk_tempo", "codigo_ug", "id_origem", "documento", "natureza", "fonte", "programa",
                      "tipo_ordem", "valor_pago", "ano_exercicio")


# ------------------------------------------------------------------ queries

def mart_domain_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``(tabela, violacoes)``: rows breaking NOT NULL, CHECK or length rules, per mart table."""
    return audit_domain(tables, MART_SCHEMAS, CHECKS, NATURAL_KEYS).orderBy("tabela")


def fact_foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``(chave, violacoes)``: fact keys pointing to no dimension row, one row per foreign key."""
    return audit_foreign_keys(tables[FACT], {t: tables[t] for t in DIMENSIONS}, FACT_FOREIGN_KEYS)


def fact_source_reconciliation(empenhos: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows and totals against the raw commitments with a unit, per fiscal year."""
    e = empenhos.dropDuplicates(["id"])
    src = (e.groupBy("ano")
           .agg(F.count(F.when(F.col("codigoug").isNotNull(), F.lit(1))).alias("linhas_fonte"),
                F.sum(F.when(F.col("codigoug").isNotNull(), F.col("valor"))).cast("decimal(28,2)").alias("valor_fonte")))
    fat = (fact.groupBy(F.col("ano_exercicio").cast("int").alias("ano"))
           .agg(F.count(F.lit(1)).alias("linhas_fato"),
                F.sum("valor_empenhado").cast("decimal(28,2)").alias("valor_fato")))
    zero = F.lit(0).cast("decimal(28,2)")
    return (src.join(fat, "ano", "left")
            .select("ano", "linhas_fonte", "valor_fonte",
                    F.coalesce("linhas_fato", F.lit(0)).cast("bigint").alias("linhas_fato"), "valor_fato",
                    (F.coalesce("valor_fonte", zero) - F.coalesce("valor_fato", zero)).cast("decimal(29,2)")
                    .alias("diferenca")))


def fact_rows_by_year(fact: DataFrame) -> DataFrame:
    """``(ano_exercicio, linhas, valor_total)`` read from the year-partitioned fact."""
    return (fact.groupBy("ano_exercicio")
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.sum("valor_empenhado").cast("decimal(28,2)").alias("valor_total")))


def create_mart_tables(spark: SparkSession, target: str) -> DataFrame:
    """Create the nine mart tables as empty Parquet folders under ``target``, leaving existing ones untouched.

    Returns one row per column: table, position, name, type, declared
    nullability, comment, and whether this call created the table.  Column
    comments travel in the Parquet schema metadata.
    """
    rows = []
    for t in MART_TABLES:
        path = table_dir(target.rstrip("/"), t)
        created = False
        try:
            spark.read.parquet(path).schema
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) \
                    and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            # An empty table is one schema-carrying file; the load lays the fact out by year.
            spark.createDataFrame([], MART_SCHEMAS[t]).write.mode("errorifexists").parquet(path)
            created = True
        for i, f in enumerate(MART_SCHEMAS[t].fields):
            rows.append((t, i + 1, f.name, f.dataType.simpleString(), f.nullable,
                         f.metadata.get("comment"), f.metadata.get("max_length"), created))
    return spark.createDataFrame(
        rows, "tabela string, posicao int, coluna string, tipo string, anulavel boolean, comentario string, "
              "tamanho_maximo int, criada boolean")


# ------------------------------------------------------------------ runners

def _built(spark: SparkSession, base_dir: str, require_valid_json: bool = True) -> dict[str, DataFrame]:
    """The mart's tables.  Invalid JSON ends the build, as facts, sums and counts would lack its commitments; audits go on."""
    parts, _ = build_mart(spark, read_table(spark, base_dir, "empenhos"), read_table(spark, base_dir, "unidade_gestora"),
                          new_run_dir(spark, "mart-build"), require_valid_json=require_valid_json)
    return _tables(spark, parts)


def run_load_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_mart(spark, read_table(spark, base_dir, "empenhos"), read_table(spark, base_dir, "unidade_gestora"),
                     new_run_dir(spark, "mart"))


def run_load_payment_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_payment_mart(spark, read_table(spark, base_dir, "ordem_bancaria_orcamentaria"), read_table(spark, base_dir, "empenhos"),
                             read_table(spark, base_dir, "unidade_gestora"), new_run_dir(spark, "mart-payments"))


def run_load_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_row_counts(_built(spark, base_dir))


def run_fact_commitment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _built(spark, base_dir)[FACT]


def run_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _built(spark, base_dir)[SUMMARY]


def run_mart_domain_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return mart_domain_audit(_built(spark, base_dir, require_valid_json=False))


def run_fact_foreign_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_foreign_key_audit(_built(spark, base_dir, require_valid_json=False))


def run_fact_source_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_source_reconciliation(read_table(spark, base_dir, "empenhos"),
                                      _built(spark, base_dir, require_valid_json=False)[FACT])


def run_fact_partitioned_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_rows_by_year(_built(spark, base_dir)[FACT])


def run_create_mart_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return create_mart_tables(spark, new_run_dir(spark, "mart-empty"))
