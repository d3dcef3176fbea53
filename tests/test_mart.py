from decimal import Decimal

import fixtures
import pytest
from pyspark.sql import functions as F

from erario.plans import load, mart
from erario.plans.staging import stage_commitments
from erario.sources.tables import read_table
from oracle_compare import assert_same, duck

SK = {"dim_calendar": None, "dim_managing_unit": "sk_ug", "dim_creditor": "sk_credor",
      "dim_expense_nature": "sk_natureza", "dim_funding_source": "sk_fonte", "dim_work_program": "sk_programa",
      "dim_product": "sk_produto"}


@pytest.mark.parametrize("name", list(SK))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_dimension_matches_sql(spark, sf001, odd_dir, name, dataset):
    base = sf001 if dataset == "sf0.01" else odd_dir
    df = getattr(mart, f"run_{name}")(spark, base)
    sk = SK[name]
    if sk:
        assert df.where(F.col(sk) <= 0).count() == 0
        assert df.select(sk).distinct().count() == df.count()
        df = df.drop(sk)
    assert_same(df, duck(base), getattr(mart, f"{name.upper()}_SQL"))


def _natural_fact(t):
    f = t["fato_empenho"]
    for dim, sk, nk in [("dim_unidade_gestora", "sk_ug", "codigo_ug"), ("dim_credor", "sk_credor", "documento"),
                        ("dim_natureza_despesa", "sk_natureza", "codigo_natureza"),
                        ("dim_fonte_recurso", "sk_fonte", "codigo_fonte"),
                        ("dim_programa_trabalho", "sk_programa", "codigo_programa"),
                        ("dim_produto", "sk_produto", "id_produto_origem")]:
        f = f.join(t[dim].select(sk, nk), sk, "left")
    return f.select("id_origem", "sk_tempo_emissao", "sk_tempo_contabilizacao", "codigo_ug", "documento",
                    "codigo_natureza", "codigo_fonte", "codigo_programa", "id_produto_origem", "codigo_empenho",
                    "modalidade", "status_documento", "tipo_alteracao", "cod_parcela", "valor_empenhado",
                    "ano_exercicio")


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    from erario.session import new_run_dir
    target = new_run_dir(spark, "test-mart")
    e, ug = read_table(spark, sf001, "empenhos"), read_table(spark, sf001, "unidade_gestora")
    counts = load.load_mart(spark, e, ug, target).collect()
    return target, counts


def test_fact_summary_and_audits(spark, sf001, loaded):
    target, counts = loaded
    t = load.read_published(spark, target)
    con = duck(sf001)
    assert_same(_natural_fact(t), con, mart.FACT_COMMITMENT_NATURAL_SQL)
    assert_same(t["mv_empenho_ug_mes"], con, mart.MONTHLY_SUMMARY_SQL)
    assert all(r.violacoes == 0 for r in load.mart_domain_audit(t).collect())
    assert all(r.violacoes == 0 for r in load.fact_foreign_key_audit(t).collect())
    rec = load.fact_source_reconciliation(read_table(spark, sf001, "empenhos"), t["fato_empenho"]).collect()
    assert all(r.linhas_fonte == r.linhas_fato and r.diferenca == 0 for r in rec)
    assert [r.tabela for r in counts] == sorted(r.tabela for r in counts) and len(counts) == 9


def test_fact_written_by_year_and_pruned(spark, loaded):
    target, _ = loaded
    run = load.published_run(spark, target)
    fact = load.read_mart_table(spark, run, "fato_empenho")
    assert dict(fact.dtypes)["ano_exercicio"] == "smallint"
    plan = fact.where(F.col("ano_exercicio") == 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano_exercicio" in plan and "= 2020" in plan
    by_year = load.fact_rows_by_year(fact).collect()
    assert sum(r.linhas for r in by_year) == fact.count()


def test_second_load_changes_nothing_and_keeps_keys(spark, sf001, loaded):
    target, counts = loaded
    before = load.read_published(spark, target)
    keys_before = {r.documento: r.sk_credor for r in before["dim_credor"].collect()}
    e, ug = read_table(spark, sf001, "empenhos"), read_table(spark, sf001, "unidade_gestora")
    again = load.load_mart(spark, e, ug, target).collect()
    assert again == counts
    after = load.read_published(spark, target)
    assert {r.documento: r.sk_credor for r in after["dim_credor"].collect()} == keys_before
    assert after["fato_empenho"].groupBy("id_origem").count().where("count > 1").count() == 0


def test_hand_fixture_load(spark, scratch):
    e = fixtures.commitments_df(spark)
    ug = fixtures.registry_df(spark)
    counts = {r.tabela: r.linhas for r in load.load_mart(spark, e, ug, scratch).collect()}
    assert counts == {"dim_credor": 2, "dim_fonte_recurso": 2, "dim_natureza_despesa": 2, "dim_produto": 2,
                      "dim_programa_trabalho": 1, "dim_tempo": 731, "dim_unidade_gestora": 3, "fato_empenho": 5,
                      "mv_empenho_ug_mes": 2}
    t = load.read_published(spark, scratch)
    cal = {r.sk_tempo: r for r in t["dim_tempo"].collect()}
    assert cal[20231231].flag_fds == 1 and cal[20240302].flag_fds == 1 and cal[20240701].semestre == 2
    assert cal[20240229].dia_semana == "Quinta-feira" and cal[20240301].mes_nome == "Março"
    units = {r.codigo_ug: r.nome_ug for r in t["dim_unidade_gestora"].collect()}
    assert units == {"010": "Secretaria da Saúde", "020": "UG 020", "030": "Fazenda"}
    cred = {r.documento: (r.nome_credor, r.tipo_pessoa) for r in t["dim_credor"].collect()}
    assert cred == {fixtures.CPF: ("Ana Nova", "FISICA"), fixtures.CNPJ: ("Beta SA", "JURIDICA")}
    prod = {r.id_produto_origem: (r.nome_produto, r.unidade_fornecimento) for r in t["dim_produto"].collect()}
    assert prod == {7: ("Papel A4", None), 9: ("Caneta", "UN")}
    fonte = {r.codigo_fonte: r.descricao_fonte for r in t["dim_fonte_recurso"].collect()}
    assert fonte == {"5.00": "Recursos Próprios", "4.01": "Outros Recursos"}
    fact = t["fato_empenho"]
    assert fact.agg(F.sum("valor_empenhado")).first()[0] == Decimal("270.50")
    f6 = fact.where("id_origem = 6").first()
    assert f6.sk_produto is None
    summary = {(r.ano, r.mes_num): r for r in t["mv_empenho_ug_mes"].collect()}
    feb = summary[(2024, 2)]
    assert (feb.qtd_empenhos, feb.total_empenhado, feb.media_valor, feb.menor_valor, feb.maior_valor) == (
        2, Decimal("70.50"), Decimal("35.250000"), Decimal("20.00"), Decimal("50.50"))
    assert load.load_mart(spark, e, ug, scratch, mode="append").collect()[7].linhas == 10


@pytest.mark.parametrize("case", ["late_posting", "null_latest_name", "long_document", "conflicting_id", "broken_json"])
def test_failed_load_publishes_nothing(spark, scratch, case):
    e = fixtures.commitments_df(spark)
    ug = fixtures.registry_df(spark)
    load.load_mart(spark, e, ug, scratch)
    first = load.published_run(spark, scratch)
    rows = fixtures.commitments_rows()
    if case == "late_posting":
        rows.append(fixtures.empenho(7, "010", "999", "X", "2024-05-01", "2025-01-02", "1.00", "[]"))
    elif case == "null_latest_name":
        rows.append(fixtures.empenho(7, "010", fixtures.CPF, None, "2024-12-01", None, "1.00", "[]"))
    elif case == "long_document":
        rows.append(fixtures.empenho(7, "010", "1" * 21, "X", "2024-05-01", None, "1.00", "[]"))
    elif case == "broken_json":
        rows.append(fixtures.empenho(7, "010", "1", "X", "2024-05-01", None, "1.00", "[{"))
    else:
        changed = list(rows[0])
        changed[13] = Decimal("999.00")
        rows.append(tuple(changed))
    with pytest.raises(load.MartLoadError):
        load.load_mart(spark, fixtures.commitments_df(spark, rows), ug, scratch)
    assert load.published_run(spark, scratch) == first


def test_reload_with_early_years_first_keeps_keys(spark, sf001, scratch):
    e, ug = read_table(spark, sf001, "empenhos"), read_table(spark, sf001, "unidade_gestora")
    load.load_mart(spark, e.where("ano <= 2021"), ug, scratch, calendar_includes_posting=True)
    first = load.read_published(spark, scratch)
    first_keys = {t: {tuple(r) for r in first[t].select(*load.NATURAL_KEYS[t], load.SURROGATE_KEYS[t]).collect()}
                  for t in load.SURROGATE_KEYS if t != "fato_empenho"}
    counts = load.load_mart(spark, e, ug, scratch, calendar_includes_posting=True).collect()
    second = load.read_published(spark, scratch)
    for t, keys in first_keys.items():
        now = {tuple(r) for r in second[t].select(*load.NATURAL_KEYS[t], load.SURROGATE_KEYS[t]).collect()}
        assert keys <= now, t
    assert second["fato_empenho"].groupBy("id_origem").count().where("count > 1").count() == 0
    from erario.session import new_run_dir
    single = new_run_dir(spark, "test-single")
    assert counts == load.load_mart(spark, e, ug, single).collect()


def test_interrupted_load_is_invisible_and_restart_completes(spark, sf0001, scratch):
    e, ug = read_table(spark, sf0001, "empenhos"), read_table(spark, sf0001, "unidade_gestora")

    def stop(step):
        if step == "fato_empenho":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load.load_mart(spark, e, ug, scratch, on_step=stop)
    assert load.read_published(spark, scratch) is None
    counts = load.load_mart(spark, e, ug, scratch).collect()
    assert sum(r.linhas for r in counts) > 0


def test_create_mart_tables_leaves_existing(spark, scratch):
    first = load.create_mart_tables(spark, scratch).collect()
    assert all(r.criada for r in first) and {r.tabela for r in first} == set(load.MART_TABLES)
    again = load.create_mart_tables(spark, scratch).collect()
    assert not any(r.criada for r in again)
    schema = spark.read.parquet(f"{scratch}/dim_credor").schema
    assert schema["documento"].metadata["comment"].startswith("Creditor tax id")


def test_surrogate_keys_are_dense_and_unique(spark):
    from erario.operators.keyed import assign_surrogate_keys
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    out = assign_surrogate_keys(df, ["k"], "sk", base=10, buckets=7)
    got = sorted(r.sk for r in out.collect())
    assert got == list(range(11, 1011))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_dim_calendar_keeps_existing_days(spark):
    staged = stage_commitments(fixtures.commitments_df(spark))
    first = mart.dim_calendar(staged.where("id = 1"))
    assert first.count() == 365
    both = mart.dim_calendar(staged, first)
    assert both.count() == 731


def test_insert_select_fills_defaults(spark, scratch):
    import datetime as dt
    days = spark.createDataFrame([(20240106, dt.date(2024, 1, 6))], "sk_tempo int, data_completa date")
    mart.insert_select(days, "dim_tempo", f"{scratch}/dim_tempo")
    row = spark.read.parquet(f"{scratch}/dim_tempo").first()
    assert row.flag_fds == 0 and row.mes_nome is None and row.sk_tempo == 20240106


def test_audits_report_a_mart_that_cannot_be_published(spark, odd_dir, scratch):
    assert {r.tabela: r.violacoes for r in load.run_mart_domain_audit(spark, odd_dir).collect()}["dim_credor"] > 0
    assert load.run_fact_foreign_key_audit(spark, odd_dir).count() == 8
    with pytest.raises(load.MartLoadError):
        load.load_mart(spark, read_table(spark, odd_dir, "empenhos"), read_table(spark, odd_dir, "unidade_gestora"), scratch)
    assert load.published_run(spark, scratch) is None


def test_facts_sums_and_counts_stop_on_invalid_json(spark, sf0001, scratch):
    e = read_table(spark, sf0001, "empenhos")
    # A made-up commitment whose JSON is broken on purpose.
    broken = e.where("codigoug is not null").limit(1).withColumns({"id": F.lit(-1).cast("long"), "classificadores": F.lit("[{")})
    e.unionByName(broken).write.parquet(f"{scratch}/empenhos.parquet")
    read_table(spark, sf0001, "unidade_gestora").write.parquet(f"{scratch}/unidade_gestora.parquet")
    for run in (load.run_fact_commitment, load.run_monthly_summary, load.run_load_row_counts, load.run_fact_partitioned_by_year):
        with pytest.raises(load.MartLoadError, match="invalid JSON"):
            run(spark, scratch)
    assert load.run_fact_source_reconciliation(spark, scratch).where("linhas_fonte > linhas_fato").count() == 1


def test_reload_writes_only_the_new_year(spark, sf0001, scratch):
    e, ug = read_table(spark, sf0001, "empenhos"), read_table(spark, sf0001, "unidade_gestora")
    load.load_mart(spark, e.where("ano <= 2023"), ug, scratch, calendar_includes_posting=True)
    before = load.published_parts(spark, scratch)
    load.load_mart(spark, e, ug, scratch, calendar_includes_posting=True)
    after = load.published_parts(spark, scratch)
    for table in ("fato_empenho", "staged"):
        old, new = ({p for p in parts if p.table == table} for parts in (before, after))
        assert old < new and {p.year for p in new - old} == {2024}
    t = load.read_published(spark, scratch)
    assert_same(t["mv_empenho_ug_mes"], duck(sf0001), mart.MONTHLY_SUMMARY_SQL)
    assert_same(_natural_fact(t), duck(sf0001), mart.FACT_COMMITMENT_NATURAL_SQL)


def test_years_in_many_folders_are_joined(spark, scratch, monkeypatch):
    monkeypatch.setattr(load, "MAX_FOLDERS", 2)
    e, ug = fixtures.commitments_df(spark), fixtures.registry_df(spark)
    for _ in range(4):
        rows = load.load_mart(spark, e, ug, scratch, mode="append").collect()[7].linhas
    assert rows == 20 and max(sum(p.year == y for p in load.published_parts(spark, scratch) if p.table == "fato_empenho")
                              for y in (2023, 2024)) <= 2


def test_audit_reports_repeated_and_unknown_keys(spark, loaded):
    target, _ = loaded
    t = load.read_published(spark, target)
    t["dim_unidade_gestora"] = t["dim_unidade_gestora"].unionByName(t["dim_unidade_gestora"].limit(1))
    few = t["fato_empenho"].limit(3)
    t["fato_empenho"] = t["fato_empenho"].unionByName(few.withColumn("sk_credor", F.lit(-5)))
    found = {(r.auditoria, r.alvo): r.violacoes for r in load.audit_mart(t).collect() if r.violacoes}
    assert found == {("natural_key", "dim_unidade_gestora"): 1, ("surrogate_key", "dim_unidade_gestora"): 1,
                     ("natural_key", "fato_empenho"): 3, ("surrogate_key", "fato_empenho"): 3, ("foreign_key", "sk_credor"): 3}


def test_payment_fact_matches_sql_and_reruns_add_nothing(spark, sf0001, scratch):
    o, e, ug = (read_table(spark, sf0001, t) for t in ("ordem_bancaria_orcamentaria", "empenhos", "unidade_gestora"))
    first = load.load_payment_mart(spark, o.where("ano <= 2022"), e, ug, scratch).count()
    assert_same(load.load_payment_mart(spark, o, e, ug, scratch), duck(sf0001), mart.PAYMENT_FACT_SQL)
    rows = load.read_payments(spark, scratch).count()
    assert 0 < first < rows == load.load_payment_mart(spark, o, e, ug, scratch).count()
    load.load_mart(spark, e, ug, scratch, calendar_includes_posting=True)
    assert load.read_payments(spark, scratch).count() == rows


def test_failed_payment_load_publishes_nothing(spark, sf0001, scratch):
    o, e, ug = (read_table(spark, sf0001, t) for t in ("ordem_bancaria_orcamentaria", "empenhos", "unidade_gestora"))
    with pytest.raises(load.MartLoadError, match="domain fato_pagamento"):
        load.load_payment_mart(spark, o.withColumn("tipo", F.lit(None).cast("string")), e, ug, scratch)
    assert load.read_published(spark, scratch) is None
