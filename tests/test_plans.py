"""Plan checks: no Python UDFs and no Cartesian products in the packaged jobs."""

import pytest

from stockwise.plans import jobs

QUERIES = ["inventory_valuation", "posting_unit_cost", "period_lookup", "transaction_cost_detail",
           "absorption_detail", "wip_gl_entries", "purchase_price_variance", "latest_batch_completions",
           "in_transit_expansion", "correction_allocation", "resource_usage_update", "yield_usage_variance",
           "code_crosswalk", "invoice_price_variance"]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_jvm_side(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_valuation_scan_is_pruned(spark, sf_small):
    plan = jobs.inventory_valuation(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "onhand_quantity" in plan and "last_update_date" not in plan


def test_staged_movements_are_shuffled_once(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # items and costs as if they were large
    try:
        run = jobs.inventory_interface_run(spark, sf_small)
        plan = run._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # a join deals out both of its sides; one join for the movements, two for the costs of items
    assert plan.count("SortMergeJoin") == 3
    assert plan.count("hashpartitioning(item_segment1") == 1
