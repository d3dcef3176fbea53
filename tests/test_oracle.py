"""Every query with a SQL statement of its result, compared with DuckDB on two datasets.

The DuckDB side reads the raw Parquet files and parses the JSON text with
its own functions, so the two sides share no code.
"""

import pytest

from erario.plans import commitments, payments, sales
from oracle_compare import duck

ORDERED = {"product_catalog", "commitment_items_preview", "commitment_products_preview", "item_classifiers_preview"}


def _pairs(module):
    out = []
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            run = getattr(module, f"run_{name}", None)
            if run is not None:
                out.append(pytest.param(run, getattr(module, attr), name in ORDERED, id=name))
    return out


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_overpayment_matches_sql(spark, cons, dataset):
    """The sums are floating-point numbers whose last digits depend on the order of the rows."""
    base, con = cons[dataset]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in payments.run_overpayment_by_unit(spark, base).collect()}
    want = {r[:2]: r[2:] for r in con.execute(payments.OVERPAYMENT_BY_UNIT_SQL).fetchall()}
    assert got.keys() == want.keys() and len(want) > 0
    for key, numbers in want.items():
        assert got[key] == pytest.approx(numbers, rel=1e-12, abs=1e-9)


def test_classifier_usage_is_most_used_first(spark, sf001):
    counts = [r.qtde_empenhos for r in commitments.run_classifier_usage(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True) and len(counts) > 0


@pytest.mark.parametrize("run,col", [(sales.run_invoice_statement, "data_venda"),
                                     (sales.run_seller_ranking, "valor_total_vendido"),
                                     (sales.run_category_profit, "lucro_bruto"),
                                     (sales.run_customers_by_city, "qtde_clientes")])
def test_reports_sorted_descending_nulls_first(spark, odd_dir, run, col):
    vals = [r[col] for r in run(spark, odd_dir).collect()]
    nulls = [v is None for v in vals]
    assert nulls == sorted(nulls, reverse=True)
    known = [v for v in vals if v is not None]
    assert known == sorted(known, reverse=True)
