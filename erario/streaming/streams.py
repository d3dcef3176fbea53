"""Structured Streaming jobs over the raw tables.

Each job reads a table as a file stream, keeps its progress and state in a
checkpoint folder, and writes every micro-batch through ``foreachBatch``
into a sink folder ``<sink>/batch_id=<n>/``.  A batch that is replayed after
a failure overwrites its own folder, so the sink stays exactly-once; no row
is dropped as late because no watermark discards state.

Aggregating jobs run in update mode: a batch writes only the groups it
changed, and :func:`read_latest` takes each key's row from the newest batch
that wrote it.  Deduplication (a commitment id seen twice, one classifier
counted once per commitment) is streaming state, so it holds across batches
and restarts.  At scale, configure the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.functions import commitment_json as cj
from erario.functions.expressions import date_from_text
from erario.operators.unnest import unnest
from erario.plans.staging import JSON_COLUMNS, STAGED_COLUMNS, typed_checked, with_json_problems
from erario.session import new_run_dir
from erario.sources.tables import RAW_SCHEMAS

MONEY_SUM = "decimal(28,2)"


def stream_path(base_dir: str, name: str) -> str:
    """The table path as a pattern, so the file source accepts a single file as well as a folder of parts."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(base_dir, name))


def _changelog_writer(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
    return write


def start(df: DataFrame, sink_dir: str, checkpoint_dir: str, output_mode: str = "update",
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` into a changelog sink; ``available_now`` drains what exists and stops."""
    w = (df.writeStream.outputMode(output_mode).foreachBatch(_changelog_writer(sink_dir))
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def read_latest(spark: SparkSession, sink_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value of each key: its row from the newest batch that wrote it."""
    log = spark.read.parquet(sink_dir)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _read_batches(spark: SparkSession, sink_dir: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(sink_dir).select(*columns)


# ------------------------------------------------------------------ queries

def sales_by_day_updates(nota_fiscal: DataFrame) -> DataFrame:
    """Daily invoice count and value; each invoice number occurs once in the table."""
    return (nota_fiscal.where(F.col("data_venda").isNotNull())
            .groupBy("data_venda")
            .agg(F.count(F.lit(1)).alias("qtde_notas"), F.sum("valor").cast(MONEY_SUM).alias("valor_total")))


def classifier_usage_updates(empenhos: DataFrame, types: Sequence[int] = (cj.EXPENSE_NATURE, cj.FUNDING_SOURCE)
                             ) -> DataFrame:
    """Distinct commitments per classifier, deduplicated on (classifier, id) in streaming state."""
    cls = unnest(empenhos, cj.classifiers("classificadores", ["cod_tipo", "nome_tipo", "nome"]), ["id"], "_pos", "c")
    pairs = (cls.where(F.col("c.cod_tipo").isin(list(types)))
             .select(F.col("c.nome_tipo").alias("nome_tipo"), F.col("c.nome").alias("valor_classificador"), "id")
             .dropDuplicates(["nome_tipo", "valor_classificador", "id"]))
    return pairs.groupBy("nome_tipo", "valor_classificador").agg(F.count(F.lit(1)).alias("qtde_empenhos"))


def unit_daily_updates(empenhos: DataFrame) -> DataFrame:
    """Distinct commitments and value per unit and issue date (ids deduplicated in state)."""
    e = (empenhos.select("id", "codigoug", "dataemissao", "valor").dropDuplicates(["id"])
         .withColumn("data_emissao", date_from_text("dataemissao"))
         .where(F.col("codigoug").isNotNull() & F.col("data_emissao").isNotNull()))
    return (e.groupBy("codigoug", "data_emissao")
            .agg(F.count(F.lit(1)).alias("qtde_linhas"), F.sum("valor").cast(MONEY_SUM).alias("valor_total")))


def run_stream_sales_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-sales-by-day")
    start(sales_by_day_updates(read_stream(spark, base_dir, "nota_fiscal")), f"{run}/sink",
          f"{run}/checkpoint").awaitTermination()
    return read_latest(spark, f"{run}/sink", ["data_venda"], ["qtde_notas", "valor_total"])


def run_stream_classifier_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-classifier-usage")
    start(classifier_usage_updates(read_stream(spark, base_dir, "empenhos")), f"{run}/sink",
          f"{run}/checkpoint").awaitTermination()
    return read_latest(spark, f"{run}/sink", ["nome_tipo", "valor_classificador"], ["qtde_empenhos"])


def run_stream_unit_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-unit-daily")
    start(unit_daily_updates(read_stream(spark, base_dir, "empenhos")), f"{run}/sink",
          f"{run}/checkpoint").awaitTermination()
    out = read_latest(spark, f"{run}/sink", ["codigoug", "data_emissao"], ["qtde_linhas", "valor_total"])
    return out.withColumn("valor_total", F.coalesce("valor_total", F.lit(0).cast(MONEY_SUM)))


# ------------------------------------------------------------------ ingest

def ingest_commitments(spark: SparkSession, empenhos_stream: DataFrame, target: str,
                       available_now: bool = True) -> StreamingQuery:
    """Validate and type arriving commitments into ``<target>/staged``, bad rows into ``<target>/quarantine``.

    Ids are deduplicated in streaming state, so an id arriving again (an
    exact repeat) adds nothing.  Each batch writes its own folders, which a
    replay overwrites.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = with_json_problems(batch).persist()
        typed_checked(checked.where(F.size("_problems") == 0)) \
            .write.mode("overwrite").parquet(f"{target}/staged/batch_id={batch_id}")
        (checked.where(F.size("_problems") > 0).withColumnRenamed("_problems", "problemas")
         .drop(*[f"_raw_{c}" for c in JSON_COLUMNS])
         .write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}"))
        checked.unpersist()

    w = (empenhos_stream.dropDuplicates(["id"]).writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", f"{target}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return _read_batches(spark, f"{target}/staged", STAGED_COLUMNS)


def run_stream_commitment_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-ingest")
    ingest_commitments(spark, read_stream(spark, base_dir, "empenhos"), run).awaitTermination()
    return read_ingested(spark, run)


# SQL statements of the final results, once every row has been read.
STREAM_SALES_BY_DAY_SQL = """
SELECT data_venda, count(*) AS qtde_notas, CAST(sum(valor) AS DECIMAL(28,2)) AS valor_total
FROM nota_fiscal WHERE data_venda IS NOT NULL GROUP BY data_venda
"""

STREAM_UNIT_DAILY_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, codigoug, CAST(substr(dataemissao, 1, 10) AS DATE) AS data_emissao, valor FROM empenhos)
SELECT codigoug, data_emissao, count(*) AS qtde_linhas, CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS valor_total
FROM e WHERE codigoug IS NOT NULL AND data_emissao IS NOT NULL GROUP BY 1, 2
"""
