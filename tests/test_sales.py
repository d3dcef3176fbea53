from datetime import date
from decimal import Decimal

import fixtures
from pyspark.sql import functions as F

from erario.plans import sales
from erario.sources.tables import RAW_SCHEMAS


def test_product_catalog_null_category_last(spark):
    t = fixtures.sales_tables(spark)
    rows = sales.product_catalog(t["produto"], t["categoria"]).collect()
    assert [r.nome_produto for r in rows] == ["Suco", "Fone", "Avulso"]
    assert rows[-1].categoria_produto is None


def test_invoice_statement_drops_unknown_people_newest_first(spark):
    t = fixtures.sales_tables(spark)
    rows = sales.invoice_statement(t["nota_fiscal"], t["pessoa_fisica"]).collect()
    assert [r.numero_nota_fiscal for r in rows] == [104, 102, 101]


def test_seller_ranking_merges_namesakes(spark):
    t = fixtures.sales_tables(spark)
    rows = sales.seller_ranking(t["nota_fiscal"], t["pessoa_fisica"]).collect()
    got = [(r.nome_vendedor, r.qtde_notas_fiscais, r.valor_total_vendido, r.ticket_medio) for r in rows]
    assert got == [("Ana", 2, Decimal("300.00"), Decimal("150.000000")),
                   ("Bia", 2, Decimal("50.00"), Decimal("50.000000"))]


def test_category_profit_threshold_is_strict(spark):
    t = fixtures.sales_tables(spark)
    out = sales.category_profit(t["item_nota_fiscal"], t["produto"], t["categoria"]).collect()
    # Bebidas: 700 - 2*100 = 500.00 exactly, so it is out.
    assert [(r.categoria, r.quantidade_vendida, r.lucro_bruto) for r in out] == [("Áudio", 3, Decimal("600.00"))]


def test_customers_by_city_inclusive_threshold_and_distinct_people(spark):
    t = fixtures.sales_tables(spark)
    out = sales.customers_by_city(t["pessoa_fisica"], t["endereco"], t["bairro"], t["cidade"], t["estado"],
                                  min_people=2).collect()
    assert [(r.estado, r.cidade, r.qtde_clientes) for r in out] == [("CE", "Fortaleza", 2)]


def test_invoice_line_reconciliation_flags_missing_and_mismatched(spark):
    t = fixtures.sales_tables(spark)
    out = {r.numero_nf: r for r in sales.invoice_line_reconciliation(t["nota_fiscal"], t["item_nota_fiscal"]).collect()}
    assert set(out) == {101, 102, 103, 104}
    assert out[102].qtde_itens == 1 and out[102].soma_itens == Decimal("2.00")
    assert out[103].qtde_itens == 0 and out[103].soma_itens is None and out[103].diferenca is None


def test_daily_running_total_restarts_each_year(spark):
    import datetime as dt
    from erario.sources.tables import RAW_SCHEMAS
    rows = [(1, "1", dt.date(2023, 12, 31), 1, 1, 1, Decimal("5.00")),
            (2, "1", dt.date(2024, 1, 1), 1, 1, 1, Decimal("7.00")),
            (3, "1", dt.date(2024, 1, 2), 1, 1, 1, None),
            (4, "1", dt.date(2024, 1, 2), 1, 1, 1, Decimal("1.00"))]
    nf = spark.createDataFrame(rows, RAW_SCHEMAS["nota_fiscal"])
    got = [(str(r.dia), r.valor_dia, r.acumulado_ano) for r in sales.daily_sales_running_total(nf).orderBy("dia").collect()]
    assert got == [("2023-12-31", Decimal("5.00"), Decimal("5.00")), ("2024-01-01", Decimal("7.00"), Decimal("7.00")),
                   ("2024-01-02", Decimal("1.00"), Decimal("8.00"))]


def test_top_products_ties_break_on_smaller_id(spark):
    from erario.sources.tables import RAW_SCHEMAS
    prod = spark.createDataFrame([(i, f"p{i}", 1, Decimal("1.00"), Decimal("2.00")) for i in range(1, 6)],
                                 RAW_SCHEMAS["produto"])
    items = spark.createDataFrame([(1, i, i, 1, Decimal("10.00")) for i in range(1, 6)], RAW_SCHEMAS["item_nota_fiscal"])
    got = [(r.posicao, r.id_produto) for r in sales.top_products_per_category(items, prod).orderBy("posicao").collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_monthly_rank_continues_across_value_ranges(spark):
    rows = [(d, seller, value) for d in (date(2024, 1, 5), date(2024, 2, 5))
            for seller, value in [(1, 10), (2, 30), (3, 30), (4, None), (5, 20), (6, 0), (7, -5), (8, None), (9, 10)]]
    invoices = spark.createDataFrame(rows, "data_venda date, id_vendedor bigint, valor int").withColumn(
        "valor", F.col("valor").cast("decimal(18,2)"))
    for ranges in (2, 4, 50):
        got = {(r.mes.month, r.id_vendedor): r.posicao for r in sales.seller_monthly_rank(invoices, ranges).collect()}
        assert got == {(m, s): p for m in (1, 2)
                       for s, p in {1: 3, 2: 1, 3: 1, 4: 6, 5: 2, 6: 4, 7: 5, 8: 6, 9: 3}.items()}


def test_abc_classes_continue_over_ranges(spark):
    """Ranks and sums go on from one value range to the next, also among products of equal revenue."""
    lines = [(n, 1, n, 1, Decimal(100 if n <= 60 else 7)) for n in range(1, 201)]
    items = spark.createDataFrame(lines + lines[:5], RAW_SCHEMAS["item_nota_fiscal"])
    products = spark.createDataFrame([(1, "a", None, None, None)], RAW_SCHEMAS["produto"])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small ranges apart
    try:
        rows = sales.product_abc_classes(items, products).orderBy("posicao").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    total = 60 * 100 + 140 * 7
    assert [(r.posicao, r.id_produto) for r in rows] == [(n, n) for n in range(1, 201)]
    above = 0
    for r in rows:
        assert r.classe == ("A" if above * 5 < total * 4 else "B" if above * 20 < total * 19 else "C")
        above += int(r.receita)
        assert abs(r.participacao_acumulada - above / total) < 1e-12
    assert rows[0].nome == "a" and rows[1].nome is None
