import re
from decimal import Decimal

import fixtures
import pytest
from pyspark.sql import functions as F

from erario.functions import commitment_json as cj
from erario.plans import commitments, spending


@pytest.fixture(scope="module")
def emp(spark):
    rows = fixtures.commitments_rows()
    # Exact repeat of a row: must not change any per-commitment result.
    return fixtures.commitments_df(spark, rows + [rows[0]])


def test_unnest_row_counts(emp):
    assert commitments.commitment_items(emp).count() == 3
    assert commitments.item_classifiers(emp).count() == 2
    assert commitments.commitment_products(emp).count() == 4
    assert commitments.commitment_classifiers(emp).count() == 11
    assert commitments.classifier_segments(emp).count() == 28


def test_items_exact_decimals_and_positions(emp):
    rows = {(r.id, r.posicao): r for r in commitments.commitment_items(emp).collect()}
    assert rows[(1, 1)].valor_item == Decimal("40.00")
    assert rows[(2, 0)].valor_item == Decimal("50.50")
    assert rows[(1, 0)].valor_total_empenho == Decimal("100.00")


def test_products_quoted_id_and_empty_unit(emp):
    rows = {(r.id, r.posicao): r for r in commitments.commitment_products(emp).collect()}
    assert rows[(2, 0)].id_produto == 7 and rows[(2, 0)].unidade == ""
    assert rows[(6, 0)].produto is None


def test_classifier_usage_counts(emp):
    got = {r.valor_classificador: r.qtde_empenhos for r in commitments.classifier_usage(emp).collect()}
    assert got == {"3.3.90.39": 5, "5.00": 2, "4.4.90.52": 1, "4.01": 1}


def test_quoted_type_code_is_an_integer(emp):
    types = {r.valor_classificador: r.cod_tipo for r in commitments.commitment_classifiers(emp).collect()}
    assert types["4.4.90.52"] == 33


def test_exact_decimal_leaf_keeps_digits(spark):
    # A value a double would round: 0.1 + 0.2 style digits must survive.
    df = spark.createDataFrame([('[{"valor":12345678901234.1234567891}]',)], "itens string")
    v = df.select(F.explode(cj.items("itens", ["valor"])).alias("i")).first().i.valor
    assert v == Decimal("12345678901234.1234567891")


def test_malformed_number_fails(spark):
    df = spark.createDataFrame([('[{"valor":"1,5"}]',)], "itens string")
    with pytest.raises(Exception):
        df.select(F.explode(cj.items("itens", ["valor"]))).collect()


def test_commitment_payments_joins_year_registry(spark, emp):
    out = commitments.commitment_payments(emp, fixtures.orders_df(spark), fixtures.registry_df(spark)).collect()
    assert len(out) == 3
    assert {r.ug_titulo for r in out} == {"Sec. Saúde"}
    assert len(set(commitments.commitment_payments(emp, fixtures.orders_df(spark),
                                                   fixtures.registry_df(spark)).columns)) == 31


def test_pivot_greatest_name_and_smallest_product(emp):
    got = {r.id: r for r in spending.commitment_classifier_pivot(emp).collect()}
    assert got[3].natureza == "4.4.90.52" and got[1].produto_id == 7
    assert got[4].natureza is None and got[4].produto_id is None


def test_payment_balance(spark, emp):
    got = {(r.codigo, r.codigoug): r for r in spending.commitment_payment_balance(emp, fixtures.orders_df(spark)).collect()}
    r = got[("NE1", "010")]
    assert (r.qtde_ordens, r.valor_pago, r.valor_estornado, r.saldo) == (2, Decimal("60.00"), Decimal("10.00"),
                                                                          Decimal("50.00"))
    assert got[("NE4", "020")].qtde_ordens == 0


def test_creditor_name_history_marks_kept_name(emp):
    got = {(r.documento, r.nome_credor): r.atual for r in spending.creditor_name_history(emp).collect()}
    assert got[(fixtures.CPF, "Ana Nova")] and not got[(fixtures.CPF, "Ana Antiga")]
    assert got[(fixtures.CNPJ, "Beta SA")] and not got[(fixtures.CNPJ, "Beta Ltda")]


def test_posting_before_issue_and_bounds(spark):
    rows = [fixtures.empenho(1, "010", "1", "A", "2024-05-10", "2024-05-01", "1.00", "[]")]
    df = fixtures.commitments_df(spark, rows)
    assert spending.posting_before_issue(df).first().dias == -9
    b = spending.issue_date_bounds(fixtures.commitments_df(spark)).first()
    assert (str(b.inicio), str(b.fim), b.dias) == ("2023-01-01", "2024-12-31", 731)


def test_id_audit_tells_copies_from_conflicts(spark):
    rows = fixtures.commitments_rows()
    changed = list(rows[1])
    changed[13] = Decimal("1.00")
    df = fixtures.commitments_df(spark, rows + [rows[0], tuple(changed)])
    got = {r.id: (r.linhas, r.versoes, r.copias_identicas) for r in spending.commitment_id_audit(df).collect()}
    assert got == {1: (2, 1, True), 2: (2, 2, False)}


def test_strict_reading_rejects_non_arrays(spark):
    # Made-up broken texts: a lone object and a truncated array.
    for text in ['{"nomeClassificador":"x"}', '[{"nomeClassificador":"x"']:
        df = spark.createDataFrame([(text,)], "classificadores string")
        assert df.select(F.size(cj.classifiers(strict=False)).alias("n")).first().n in (1, -1, None)
        with pytest.raises(Exception):
            df.select(F.explode(cj.classifiers(strict=True))).collect()
    ok = spark.createDataFrame([("[]",), (None,)], "classificadores string")
    assert ok.select(F.explode(cj.classifiers(strict=True))).count() == 0


def test_unnest_matches_posexplode_and_parses_once(spark):
    from erario.operators.unnest import unnest
    rows = [(1, '[{"valor": 1}, null, {"valor": 2}]'), (2, "[]"), (3, None), (4, "[null]")]
    df = spark.createDataFrame(rows, "id long, itens string")
    arr = cj.items("itens", fields=["valor"])
    got = sorted(tuple(r) for r in unnest(df, arr, ["id"], "p", "it").select("id", "p", "it.valor").collect())
    want = sorted(tuple(r) for r in df.select("id", F.posexplode(arr).alias("p", "it"))
                  .select("id", "p", "it.valor").collect())
    assert got == want and len(got) == 4
    plan = unnest(df, arr, ["id"], "p", "it")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_distinct_commitments_keeps_one_row_per_id(spark):
    # Made-up rows: ids 1 and 3 repeated as exact copies, id NULL repeated too.
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c"), (None, "z"), (None, "z"), (4, "d")]
    df = spark.createDataFrame(rows, "id long, v string")
    got = sorted(commitments.distinct_commitments(df).collect(),
                 key=lambda r: (r.id is not None, r.id or 0))
    assert [tuple(r) for r in got] == [(None, "z"), (1, "a"), (2, "b"), (3, "c"), (4, "d")]
    clean = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert sorted(tuple(r) for r in commitments.distinct_commitments(clean).collect()) \
        == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("query,column", [
    (commitments.commitment_items, "itens"), (commitments.item_classifiers, "itens"), (commitments.commitment_products, "produto"),
    (commitments.commitment_classifiers, "classificadores"), (commitments.classifier_usage, "classificadores"),
    (commitments.classifier_segments, "classificadores")])
def test_text_that_is_no_json_array_ends_the_query(emp, query, column):
    # Deliberately broken JSON texts.
    for text in ("[{", "", "null", '{"valor": 1}', "[] x", "[],[]"):
        damaged = emp.where("id = 1").limit(1).withColumns({"id": F.lit(99).cast("long"), column: F.lit(text)})
        with pytest.raises(Exception, match="not a JSON array"):
            query(emp.unionByName(damaged)).collect()
    empty = emp.where("id = 1").limit(1).withColumns({"id": F.lit(99).cast("long"), column: F.lit(" [ ] ")})
    assert query(emp.unionByName(empty)).count() == query(emp).count()


@pytest.mark.parametrize("n", [1, 2, 3, 100])
def test_previews_are_the_first_rows(emp, n):
    for preview, query, order in (
            (commitments.commitment_items_preview, commitments.commitment_items, ["id", "posicao"]),
            (commitments.commitment_products_preview, commitments.commitment_products, ["id", "posicao"]),
            (commitments.item_classifiers_preview, commitments.item_classifiers, ["id", "posicao_item", "posicao_classificador"])):
        assert preview(emp, n).collect() == query(emp).orderBy(*order).limit(n).collect()
    assert commitments.commitment_items_preview(emp.limit(0), n).count() == 0


def test_preview_reads_only_the_first_ids(spark, sf001):
    plan = commitments.run_commitment_items_preview(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(id," in plan


def test_payments_shuffle_the_json_text_once(spark, sf001):
    df = commitments.run_commitment_payments(spark, sf001)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # Orders, units and keys have 15 columns together; only whole commitments have more.
    assert sum(int(n) > 15 for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)) == 1
