import pytest

from erario.plans import sales, staging
from erario.plans.commitments import classifier_usage
from erario.sources.tables import read_table
from erario.streaming import streams


def _split_copy(spark, src_dir, name, dst_dir, parts):
    """Write a table into ``parts`` files in two halves; return a function that adds the second half."""
    df = read_table(spark, src_dir, name)
    a, b = df.randomSplit([0.5, 0.5], seed=7)
    a.repartition(parts).write.mode("overwrite").parquet(f"{dst_dir}/{name}.parquet")
    return lambda: b.repartition(parts).write.mode("append").parquet(f"{dst_dir}/{name}.parquet")


def _same(a, b):
    return a.subtract(b).count() == 0 and b.subtract(a).count() == 0 and a.count() == b.count()


@pytest.mark.parametrize("job", ["sales_by_day", "classifier_usage", "ingest"])
def test_stream_survives_restart_and_batch_split(spark, sf001, scratch, job):
    src = f"{scratch}/src"
    name = "nota_fiscal" if job == "sales_by_day" else "empenhos"
    add_rest = _split_copy(spark, sf001, name, src, parts=3)
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"

    def run_once():
        stream = streams.read_stream(spark, src, name, max_files_per_trigger=1)
        if job == "sales_by_day":
            q = streams.start(streams.sales_by_day_updates(stream), sink, ck)
        elif job == "classifier_usage":
            q = streams.start(streams.classifier_usage_updates(stream), sink, ck)
        else:
            q = streams.ingest_commitments(spark, stream, f"{scratch}/ingest")
        q.awaitTermination()

    run_once()
    add_rest()
    run_once()
    if job == "sales_by_day":
        got = streams.read_latest(spark, sink, ["data_venda"], ["qtde_notas", "valor_total"])
        assert _same(got, sales.daily_sales(read_table(spark, sf001, "nota_fiscal")))
    elif job == "classifier_usage":
        got = streams.read_latest(spark, sink, ["nome_tipo", "valor_classificador"], ["qtde_empenhos"])
        assert _same(got, classifier_usage(read_table(spark, sf001, "empenhos")))
    else:
        got = streams.read_ingested(spark, f"{scratch}/ingest")
        assert _same(got, staging.stage_commitments(read_table(spark, sf001, "empenhos")))


def test_repeated_ids_across_batches_count_once(spark, sf001, scratch):
    src = f"{scratch}/src"
    e = read_table(spark, sf001, "empenhos")
    e.write.parquet(f"{src}/empenhos.parquet")
    e.limit(50).write.mode("append").parquet(f"{src}/empenhos.parquet")
    q = streams.start(streams.unit_daily_updates(streams.read_stream(spark, src, "empenhos", 1)),
                      f"{scratch}/sink", f"{scratch}/ck")
    q.awaitTermination()
    got = streams.read_latest(spark, f"{scratch}/sink", ["codigoug", "data_emissao"], ["qtde_linhas", "valor_total"])
    assert got.groupBy().sum("qtde_linhas").first()[0] == (
        e.dropDuplicates(["id"]).where("codigoug IS NOT NULL AND dataemissao IS NOT NULL").count())
