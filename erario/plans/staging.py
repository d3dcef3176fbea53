"""Typed staging of raw commitments.

The raw ``empenhos`` table carries dates as text and three JSON arrays as
text.  Staging reads it once into a typed table (dates parsed, arrays
parsed into structs with exact decimals) that the mart load and later jobs
read instead of re-parsing JSON.  Rows whose JSON is not an array of objects
are written to a quarantine table with the reason and are not staged.

The staged table has a folder for each fiscal year (``ano``), and a manifest says
which folders make it up (:mod:`erario.operators.snapshots`), so merging a batch
writes only the years that the batch touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.functions import commitment_json as cj
from erario.functions.expressions import date_from_text, null_sentinel, posting_date
from erario.operators.snapshots import Part, new_run, publish, published_parts, read_parts, year_parts
from erario.plans.commitments import distinct_commitments
from erario.session import materialise, new_run_dir
from erario.sources.tables import RAW_SCHEMAS, read_table

#: Name of the staged table in a snapshot.
STAGED = "staged"
JSON_COLUMNS = ("classificadores", "itens", "produto")

STAGED_COLUMNS = ["id", "codigo", "ano", "codigoug", "nomeug", "codigocredor", "nomecredor", "data_emissao",
                  "data_contabilizacao", "modalidade", "statusdocumento", "tipoalteracao", "codparcela", "valor",
                  "classificadores", "itens", "produto"]


# ----------------------------------------------------------------- validation

def json_problem(c: Column | str) -> Column:
    """Why a JSON text column is not an array of objects, or NULL when it is (or is NULL).

    ``malformed``: not strict JSON (empty and blank strings included);
    ``not_array``: valid JSON whose top value is not an array (JSON ``null``
    included); ``not_object``: an array with a non-object element.
    """
    text = F.col(c) if isinstance(c, str) else c
    # Wrapped in an array, a text with anything behind its first value does not parse or has two elements.
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    parsed = F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))
    arr = F.try_variant_get(parsed, "$", "array<variant>")
    non_object = F.exists(arr, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNull())
    return (F.when(text.isNull(), F.lit(None).cast("string"))
             .when(parsed.isNull(), F.lit("malformed"))
             .when(arr.isNull(), F.lit("not_array"))
             .when(non_object, F.lit("not_object")))


def _raw(c: str) -> str:
    return f"_raw_{c}"


def _suspicious(c: str) -> Column:
    """Rows whose typed parse may hide a problem; only these get the full check.

    The parse is NULL for malformed text, for anything but one array and for
    arrays with scalar elements, and has a NULL element for a JSON ``null``.
    """
    text, raw = F.col(c), F.col(_raw(c))
    return text.isNotNull() & (raw.isNull() | F.exists(raw, lambda x: x.isNull()))


def with_json_problems(e: DataFrame) -> DataFrame:
    """Add the raw parse of each JSON column and ``_problems``: one ``(coluna, problema)`` per failing column.

    The full variant-based check runs only on rows the ordinary parse flags,
    so clean rows are parsed once.
    """
    for c in JSON_COLUMNS:
        e = e.withColumn(_raw(c), cj.parse_raw(c, c))
    checks = F.array(*[F.struct(F.lit(c).alias("coluna"),
                                F.when(_suspicious(c), json_problem(c)).alias("problema"))
                       for c in JSON_COLUMNS])
    return e.withColumn("_problems", F.filter(checks, lambda x: x["problema"].isNotNull()))


def validate_commitment_json(empenhos: DataFrame) -> DataFrame:
    """One row per (id, JSON column) that does not hold a JSON array of objects."""
    e = with_json_problems(empenhos.select("id", *JSON_COLUMNS))
    return (e.select("id", F.explode("_problems").alias("p"))
             .select("id", F.col("p.coluna").alias("coluna"), F.col("p.problema").alias("problema"))
             .distinct())


# -------------------------------------------------------------------- typing

def _typed_select(empenhos: DataFrame, json_cols: list[Column]) -> DataFrame:
    return empenhos.select(
        "id", "codigo", "ano", "codigoug", "nomeug",
        null_sentinel("codigocredor").alias("codigocredor"), "nomecredor",
        date_from_text("dataemissao").alias("data_emissao"),
        posting_date("datacontabilizacao").alias("data_contabilizacao"),
        "modalidade", "statusdocumento", "tipoalteracao", "codparcela", "valor", *json_cols)


def typed_commitments(empenhos: DataFrame) -> DataFrame:
    """Raw commitment rows to the staged column set, with dates and JSON arrays parsed."""
    return _typed_select(empenhos, [cj.classifiers("classificadores").alias("classificadores"),
                                    cj.items("itens").alias("itens"),
                                    cj.products("produto").alias("produto")])


def typed_checked(checked: DataFrame) -> DataFrame:
    """Typed rows from :func:`with_json_problems` output, reusing its parse."""
    return _typed_select(checked, [cj.type_raw(F.col(_raw(c)), c).alias(c) for c in JSON_COLUMNS])


def stage_commitments(empenhos: DataFrame) -> DataFrame:
    """One typed row per distinct commitment id (no validation; see :func:`split_valid`)."""
    return typed_commitments(distinct_commitments(empenhos))


def split_valid(empenhos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed valid rows, quarantined raw rows with their problems)``, one row per id."""
    checked = with_json_problems(distinct_commitments(empenhos))
    valid = typed_checked(checked.where(F.size("_problems") == 0))
    bad = (checked.where(F.size("_problems") > 0).withColumnRenamed("_problems", "problemas")
           .drop(*[_raw(c) for c in JSON_COLUMNS]))
    return valid, bad


def stage_to(spark: SparkSession, empenhos: DataFrame, folder: str, quarantine: str) -> list[Part]:
    """Validate, type and write commitments under ``folder``, by year; returns the parts.

    Invalid rows are counted while the valid ones are written, so the raw table is parsed once.  Only if there are any is it
    read again, to write them to ``quarantine``.
    """
    seen = Observation()
    checked = with_json_problems(distinct_commitments(empenhos))
    counted = checked.observe(seen, F.count_if(F.size("_problems") > 0).alias("invalid"))
    typed_checked(counted.where(F.size("_problems") == 0)).write.partitionBy("ano").parquet(folder)
    if seen.get["invalid"]:
        bad = split_valid(empenhos)[1]
    else:
        bad = spark.createDataFrame([], empenhos.schema).withColumn("problemas", F.lit(None).cast(PROBLEMS))
    bad.write.mode("overwrite").parquet(quarantine)
    return year_parts(spark, STAGED, folder, "ano")


def year_marks(empenhos: DataFrame) -> dict[int, str]:
    """For every fiscal year a mark that changes with its rows, whatever their order."""
    marks = empenhos.groupBy("ano").agg(F.concat_ws(":", F.count("*"), F.sum(
        F.xxhash64(*empenhos.columns).cast("decimal(20,0)"))).alias("mark"))
    return {r.ano: r.mark for r in marks.collect()}


def stage_changed_years(spark: SparkSession, empenhos: DataFrame, folder: str, quarantine: str, staged: Sequence[Part]) -> list[Part]:
    """Stage the years whose rows are not those that the parts in ``staged`` were made from; the others are taken over."""
    marks = year_marks(empenhos)
    kept = [p for p in staged if p.mark is not None and marks.get(p.year) == p.mark]
    changed = [y for y in marks if y not in {p.year for p in kept}]
    if not changed and staged:
        return kept
    rows = empenhos.where(F.col("ano").isin([y for y in changed if y is not None]) | (F.col("ano").isNull() if None in changed else F.lit(False)))
    return kept + [p._replace(mark=marks[p.year]) for p in stage_to(spark, rows, folder, quarantine)]


#: Why a row is in the quarantine.
PROBLEMS = "array<struct<coluna:string,problema:string>>"


def invalid_ids(spark: SparkSession, quarantine: str, n: int = 5) -> list[int]:
    """Up to ``n`` ids of a quarantine."""
    return [r.id for r in spark.read.schema("id long").parquet(quarantine).limit(n).collect()]


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """The staged table that was last published under ``target``."""
    return read_parts(spark, published_parts(spark, target), staged_schema(spark))


@cache
def staged_schema(spark: SparkSession) -> StructType:
    return typed_commitments(spark.createDataFrame([], RAW_SCHEMAS["empenhos"])).schema


def stage_parsed_commitments(spark: SparkSession, empenhos: DataFrame, target: str) -> DataFrame:
    """Validate, type and write commitments under ``target``; return the staged table read back."""
    run = new_run(target)
    publish(spark, target, run, stage_to(spark, empenhos, f"{run}/{STAGED}", f"{target}/quarantine"))
    return read_staged(spark, target)


# --------------------------------------------------------------------- merge

def merge_commitment_batch(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Upsert raw commitment rows into the staged table under ``target`` by id.

    Batch ids replace their staged rows, new ids are added, other staged ids stay.  Only the years that hold a batch id,
    before or after, are written anew, into folders of their own; the table then changes to them in one step, so a merge
    that is stopped at any point loses nothing and can be run again.  Invalid rows are quarantined once.  A batch whose
    rows are all staged already changes nothing and writes nothing.
    Returns the number of batch rows that changed the table.
    """
    parts, schema = published_parts(spark, target), staged_schema(spark)
    # Invalid rows are counted while the valid ones are written; only if there are any is the batch parsed again.
    seen = Observation()
    checked = with_json_problems(distinct_commitments(batch)).observe(seen, F.count_if(F.size("_problems") > 0).alias("invalid"))
    valid = materialise(typed_checked(checked.where(F.size("_problems") == 0)).select(*STAGED_COLUMNS), "batch")
    staged = read_parts(spark, parts, schema)
    # One row per id on both sides, so a distinct EXCEPT finds exactly the new or changed rows.
    changed = materialise(valid.subtract(staged.join(valid.select("id"), "id", "left_semi")), "changed")
    n_changed = changed.count()
    if seen.get["invalid"]:
        _quarantine(spark, split_valid(batch)[1], target)
    if n_changed == 0:
        return 0
    before = staged.select("id", "ano").join(changed.select("id"), "id", "left_semi").select("ano")
    years = {r.ano for r in before.union(changed.select("ano")).distinct().collect()}
    touched = read_parts(spark, [p for p in parts if p.year in years], schema)
    run = new_run(target)
    (touched.join(changed.select("id"), "id", "left_anti").select(*STAGED_COLUMNS).unionByName(changed)
     .write.partitionBy("ano").parquet(f"{run}/{STAGED}"))
    publish(spark, target, run, [p for p in parts if p.year not in years] + year_parts(spark, STAGED, f"{run}/{STAGED}", "ano"))
    return n_changed


def _quarantine(spark: SparkSession, bad: DataFrame, target: str) -> None:
    """Add the invalid rows that are not in the quarantine yet, by their whole content."""
    content = F.sha2(F.to_json(F.struct(*bad.columns)), 256)
    known = spark.read.schema(bad.schema).parquet(f"{target}/quarantine").select(content.alias("_content"))
    new = materialise(bad.withColumn("_content", content).join(known, "_content", "left_anti").drop("_content"), "quarantined")
    if new.take(1):
        new.write.mode("append").parquet(f"{target}/quarantine")


# ------------------------------------------------------------------- runners

def run_validate_commitment_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_commitment_json(read_table(spark, base_dir, "empenhos"))


def run_stage_parsed_commitments(spark: SparkSession, base_dir: str) -> DataFrame:
    target = new_run_dir(spark, "staging")
    return stage_parsed_commitments(spark, read_table(spark, base_dir, "empenhos"), target)
