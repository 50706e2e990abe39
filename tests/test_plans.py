"""Physical plans stay JVM-side: no Python evaluation, no cartesian product or nested-loop join."""

import pytest

from dimsmith.plans import customer, product, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [customer.customer_dimension_job, product.product_summary_job, sales.sales_fact_job])
def test_pipeline_plans_are_native(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_code_lookups_are_broadcast(spark, sf0001):
    plan = _plan(sales.sales_decode(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(sales.sales_offer_spec(spark, sf0001))
    assert "ReadSchema: struct<cust_ord_item_id:bigint,prod_ofr_id:bigint>" in plan
