"""Plan checks: no Python evaluation, no Cartesian products, filters and columns pushed into the scan."""

import pytest

from erario.plans import commitments, sales, spending


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [commitments.run_classifier_usage, commitments.run_commitment_items,
                                 spending.run_expense_category_totals, spending.run_top_creditors_per_year,
                                 sales.run_category_profit, sales.run_customer_purchase_summary,
                                 spending.run_commitment_payment_balance])
def test_no_python_or_cartesian(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(sales.run_monthly_sales_by_payment_method(spark, sf001))
    assert "PushedFilters: [IsNotNull(data_venda)]" in plan
    assert "ReadSchema: struct<data_venda:date,id_forma_pagto:int,valor:decimal(18,2)>" in plan
    plan = _plan(commitments.run_classifier_usage(spark, sf001))
    assert "ReadSchema: struct<id:bigint,classificadores:string>" in plan


def test_json_parsed_once_per_row(spark, sf001):
    plan = commitments.run_classifier_usage(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_json_parsed_once_in_the_executed_plan(spark, sf001):
    for run in (commitments.run_classifier_usage, commitments.run_commitment_items,
                commitments.run_commitment_classifiers, spending.run_product_total_mismatch,
                spending.run_classifier_segment_conflicts):
        assert _plan(run(spark, sf001)).count("from_json") == 1


@pytest.mark.parametrize("run", [spending.run_supplier_concentration_by_unit, spending.run_top_creditors_per_year,
                                 sales.run_top_products_per_category])
def test_top_k_is_limited_before_the_window_shuffle(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("run", [spending.run_expense_category_totals, spending.run_year_over_year_by_nature,
                                 spending.run_cancelled_value_by_nature])
def test_copies_dropped_after_json_is_reduced(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    assert "first(classificadores" not in plan
    assert "first(seg_natureza" in plan or "first(natureza" in plan
