"""Physical plans stay JVM-side, pair nothing with everything, and results ignore partitioning."""

from __future__ import annotations

import pytest

from martlens.plans import jobs
from tests.compare import rows_of
from tests.conftest import table_dir

QUERIES = [
    "executive_kpis", "average_order_value", "revenue_by_customer_type", "days_to_repeat", "repeat_buckets",
    "days_to_second_order", "cohort_retention", "monthly_new_vs_returning_orders", "person_order_summary",
    "category_items_by_customer_type", "category_repeat_share", "category_cumulative_share",
    "category_revenue_vs_repeat", "seller_revenue_pareto", "revenue_by_customer_state", "monthly_repeat_revenue_share",
    "approx_total_customers", "approx_repeat_gap_quantiles", "approx_order_value_quantiles", "order_grain_check",
    "category_repeat_timing", "repeat_rate_by_first_category", "repeat_rate_by_first_state",
]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_and_no_cartesian_product(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, table_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


@pytest.mark.parametrize("name", ["executive_kpis", "category_cumulative_share", "repeat_buckets", "cohort_retention"])
def test_result_independent_of_shuffle_partitions(spark, name):
    path = table_dir("odd")
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(sorted(rows_of(getattr(jobs, name)(spark, path).collect()), key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_scans_prune_columns_and_push_filters(spark):
    df = jobs.monthly_orders(spark, table_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in plan
    fact_plan = jobs.fact_order_items(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id)]" in fact_plan
