"""Approximate queries against exact counts, itemsets and creditor groups against brute force;
concentration, payment lag, cancelled shares, branch totals and budget execution on hand-made cases."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import fixtures
from erario.plans import baskets, commitments, spending
from erario.sources.tables import read_table


def _brute_itemsets(rows, threshold):
    per_basket = {}
    for nf, p in rows:
        if p is not None:
            per_basket.setdefault(nf, set()).add(p)
    counts = Counter()
    for items in per_basket.values():
        items = sorted(items)
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= threshold}, len(per_basket)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_frequent_itemsets_match_brute_force(spark, sf001, odd_dir, dataset):
    base = sf001 if dataset == "sf0.01" else odd_dir
    items = read_table(spark, base, "item_nota_fiscal")
    rows = [(r.numero_nf, r.id_produto) for r in items.select("numero_nf", "id_produto").collect()]
    n_baskets = len({nf for nf, _ in rows})
    want, _ = _brute_itemsets(rows, math.ceil(0.005 * n_baskets))
    got = {tuple(r.itens): r.suporte for r in baskets.basket_frequent_itemsets(items).collect()}
    assert got == want
    pairs = {(r.produto_a, r.produto_b): r.qtde_notas for r in baskets.product_pair_affinity(items, 3).collect()}
    want_pairs, _ = _brute_itemsets(rows, 3)
    assert pairs == {k: v for k, v in want_pairs.items() if len(k) == 2}


def test_linked_creditor_groups_match_union_find(spark, sf001):
    import re
    e = read_table(spark, sf001, "empenhos")
    rows = [(r.codigocredor, r.nomecredor) for r in e.select("codigocredor", "nomecredor").collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for doc, name in rows:
        if doc is None or doc == "NULL":
            continue
        d = re.sub(r"[^0-9]", "", doc)
        if not d:
            continue
        parent.setdefault(d, d)
        if name is not None:
            by_name.setdefault(name, set()).add(d)
    for ds in by_name.values():
        ds = sorted(ds)
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for d in parent:
        comps.setdefault(find(d), []).append(d)
    want = {d: (min(m), len(m)) for m in comps.values() for d in m}
    got = {r.digitos: (r.grupo, r.tamanho) for r in spending.linked_creditor_groups(e).collect()}
    assert got == want


def test_connected_components_long_chain(spark):
    from erario.operators.graph import connected_components
    n = 200
    nodes = spark.range(n).select(F.col("id").alias("node"))
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    extra = spark.createDataFrame([(500,)], "node long")
    comp = connected_components(nodes.unionByName(extra), edges).collect()
    assert {r.node: r.component for r in comp} == {**{i: 0 for i in range(n)}, 500: 500}



def _unit_rows():
    """Made-up commitments of unit 010 in 2024: seven creditors, one written two ways."""
    e = fixtures.empenho
    day = "2024-01-01"
    return [
        e(1, "010", fixtures.CPF, "A", day, day, "40.00", "[]"),
        e(2, "010", "12345678901", "A", day, day, "30.00", "[]"),
        e(2, "010", "12345678901", "A", day, day, "30.00", "[]"),  # an exact copy of id 2
        e(3, "010", "2", "B", day, day, "10.00", "[]"),
        e(4, "010", "3", "C", day, day, "5.00", "[]"),
        e(5, "010", "4", "D", day, day, "5.00", "[]"),
        e(6, "010", "5", "E", day, day, "4.00", "[]"),
        e(7, "010", "6", "F", day, day, "3.00", "[]"),
        e(8, "010", "7", "G", day, day, "3.00", "[]"),
        e(9, "010", "8", "H", day, day, "500.00", "[]", status="CANCELADO"),
        e(10, "010", "NULL", "I", day, day, "500.00", "[]"),
        e(11, None, "9", "J", day, day, "500.00", "[]"),
    ]


def test_supplier_concentration_hand_case(spark):
    got = spending.supplier_concentration_by_unit(fixtures.commitments_df(spark, _unit_rows())).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.codigoug, r.ano, r.qtde_credores) == ("010", 2024, 7)
    assert float(r.valor_total) == 100.0 and float(r.valor_maiores) == 94.0
    assert math.isclose(r.participacao_maiores, 0.94)
    assert math.isclose(r.indice_herfindahl, 0.49 + 0.01 + 0.0025 + 0.0025 + 0.0016 + 0.0009 + 0.0009)


def test_payment_lag_hand_case(spark):
    import datetime as dt
    from decimal import Decimal

    from erario.sources.tables import RAW_SCHEMAS
    e = fixtures.empenho
    rows = [e(1, "010", "1", "A", "2024-01-01", "2024-01-01", "10.00", "[]", codigo="NE1"),
            e(2, "010", "1", "A", "2024-01-11 00:00:00", "2024-01-11", "10.00", "[]", codigo="NE2"),
            e(3, "010", "1", "A", "2024-03-01", "2024-03-01", "10.00", "[]", codigo="NE3"),
            e(4, "010", "1", "A", "2024-02-01", None, "10.00", "[]", codigo="NE4", status="CANCELADO")]
    d = dt.date
    orders = [("OB1", 2024, "NE1", "010", d(2024, 1, 20), "PAGAMENTO", Decimal("1")),
              ("OB2", 2024, "NE1", "010", d(2024, 1, 5), "PAGAMENTO", Decimal("1")),
              ("OB3", 2024, "NE2", "010", d(2024, 1, 12), "ESTORNO", Decimal("1")),
              ("OB4", 2024, "NE2", "010", d(2024, 1, 31), "PAGAMENTO", Decimal("1")),
              ("OB5", 2024, "NE4", "010", d(2024, 2, 2), "PAGAMENTO", Decimal("1")),
              ("OB6", 2024, "NE1", "999", d(2024, 1, 2), "PAGAMENTO", Decimal("1"))]
    o = spark.createDataFrame(orders, RAW_SCHEMAS["ordem_bancaria_orcamentaria"])
    got = spending.payment_lag_by_unit(fixtures.commitments_df(spark, rows), o).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.codigoug, r.ano, r.qtde_empenhos, r.qtde_pagos) == ("010", 2024, 3, 2)
    assert (r.mediana_dias, r.media_dias) == (12.0, 12.0)
    assert math.isclose(r.p90_dias, 18.4)


def test_cancelled_shares_add_up_to_unit_totals(spark, sf001):
    e = read_table(spark, sf001, "empenhos")
    by_nature = (spending.cancelled_value_by_nature(e).groupBy("ano")
                 .agg(F.sum("valor_total").alias("t"), F.sum("valor_cancelado").alias("c")))
    by_unit = (spending.unit_year_totals(e).groupBy("ano")
               .agg(F.sum("valor_total").alias("t"), F.sum("valor_cancelado").alias("c")))
    assert sorted(by_nature.collect()) == sorted(by_unit.collect())


def test_branch_totals_ignore_registry_copies(spark):
    reg = fixtures.registry_df(spark)
    got = spending.committed_value_by_branch(fixtures.commitments_df(spark), reg.unionByName(reg)).collect()
    rows = {(r.nomepoder, r.ano): (r.qtde_linhas, r.qtde_unidades, float(r.valor_total), float(r.valor_contabilizado))
            for r in got}
    assert rows == {("EXECUTIVO", 2023): (1, 1, 100.0, 100.0),
                    ("EXECUTIVO", 2024): (2, 1, 70.5, 70.5),
                    (None, 2024): (2, 1, 100.0, 30.0)}


def test_unit_budget_execution_hand_case(spark):
    got = spending.unit_budget_execution(fixtures.commitments_df(spark), fixtures.orders_df(spark)).collect()
    rows = {(r.codigoug, r.ano): (r.qtde_empenhos, r.qtde_com_ordens, float(r.valor_empenhado),
                                  float(r.valor_pago), float(r.valor_estornado), float(r.valor_pago_liquido),
                                  r.participacao_paga) for r in got}
    assert rows == {("010", 2023): (1, 1, 100.0, 60.0, 10.0, 50.0, 0.5),
                    ("010", 2024): (2, 0, 70.5, 0.0, 0.0, 0.0, 0.0),
                    ("020", 2024): (2, 1, 100.0, 0.0, 0.0, 0.0, 0.0)}


def test_products_and_sums_are_exact(spark):
    from decimal import Decimal

    from erario.plans.spending import exact_product
    cases = [("12345678901", "1"), ("-3.3333333333", "3.0000000001"), ("0.005", "1"), ("-0.005", "1"),
             ("1234567890123.4567890123", "98765.4321098765"), ("0.0049999999", "1.00000002")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in cases], "a decimal(38,10), b decimal(38,10)")
    got = [r[0] for r in df.select(exact_product(df.a, df.b)).collect()]
    import decimal
    with decimal.localcontext(prec=60):
        assert got == [(Decimal(a) * Decimal(b)).quantize(Decimal("0.01"), decimal.ROUND_HALF_UP) for a, b in cases]


def test_pairs_of_large_equal_baskets(spark):
    from erario.plans.baskets import product_pair_affinity
    lines = spark.createDataFrame([(n, p) for n in range(20) for p in range(40)], "numero_nf long, id_produto long")
    out = product_pair_affinity(lines).collect()
    assert len(out) == 40 * 39 // 2 and {(r.qtde_notas, r.confianca_a_b) for r in out} == {(20, 1.0)}
