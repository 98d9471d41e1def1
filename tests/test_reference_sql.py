"""Every query with a SQL statement of its result matches DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from martlens.operators import categories, concentration, growth, lifecycle, model, persons, places, prices, profiling, quality, shipping, worth
from martlens.plans import extracts, jobs
from tests.compare import assert_same_bag, duckdb_over
from tests.conftest import table_dir

CASES = {
    "fact_order_items": model.FACT_ORDER_ITEMS_SQL,
    "dim_customers": model.DIM_CUSTOMERS_SQL,
    "dim_products": model.DIM_PRODUCTS_SQL,
    "dim_sellers": model.DIM_SELLERS_SQL,
    "raw_row_counts": profiling.RAW_ROW_COUNTS_SQL,
    "orders_with_items": profiling.ORDERS_WITH_ITEMS_SQL,
    "order_grain_check": profiling.ORDER_GRAIN_CHECK_SQL,
    "multi_item_orders": profiling.MULTI_ITEM_ORDERS_SQL,
    "model_row_counts": profiling.MODEL_ROW_COUNTS_SQL,
    "orphan_items": quality.ORPHAN_ITEMS_SQL,
    "orders_without_items": quality.ORDERS_WITHOUT_ITEMS_SQL,
    "duplicate_item_lines": quality.DUPLICATE_ITEM_LINES_SQL,
    "conflicting_product_rows": quality.CONFLICTING_PRODUCT_ROWS_SQL,
    "orders_without_customer": quality.ORDERS_WITHOUT_CUSTOMER_SQL,
    "total_revenue": growth.TOTAL_REVENUE_SQL,
    "total_orders": growth.TOTAL_ORDERS_SQL,
    "total_customers": growth.TOTAL_CUSTOMERS_SQL,
    "average_order_value": growth.AVERAGE_ORDER_VALUE_SQL,
    "monthly_revenue": growth.MONTHLY_REVENUE_SQL,
    "monthly_orders": growth.MONTHLY_ORDERS_SQL,
    "monthly_revenue_orders": growth.MONTHLY_REVENUE_ORDERS_SQL,
    "order_totals": growth.ORDER_TOTALS_SQL,
    "customer_type_counts": persons.CUSTOMER_TYPE_COUNTS_SQL,
    "revenue_by_customer_type": persons.REVENUE_BY_CUSTOMER_TYPE_SQL,
    "first_order_date": persons.FIRST_ORDER_DATE_SQL,
    "days_to_repeat": persons.DAYS_TO_REPEAT_SQL,
    "repeat_buckets": persons.REPEAT_BUCKETS_SQL,
    "customer_type": persons.CUSTOMER_TYPE_SQL,
    "days_to_second_order": persons.DAYS_TO_SECOND_ORDER_SQL,
    "second_order_timing": persons.SECOND_ORDER_TIMING_SQL,
    "monthly_new_vs_returning_orders": persons.MONTHLY_NEW_VS_RETURNING_ORDERS_SQL,
    "cohort_retention": persons.COHORT_RETENTION_SQL,
    "cohort_revenue_retention": persons.COHORT_REVENUE_RETENTION_SQL,
    "person_order_summary": persons.PERSON_ORDER_SUMMARY_SQL,
    "monthly_active_persons": persons.MONTHLY_ACTIVE_PERSONS_SQL,
    "monthly_revenue_by_customer_type": persons.MONTHLY_REVENUE_BY_CUSTOMER_TYPE_SQL,
    "monthly_repeat_revenue_share": persons.MONTHLY_REPEAT_REVENUE_SHARE_SQL,
    "category_items_by_customer_type": categories.CATEGORY_ITEMS_BY_CUSTOMER_TYPE_SQL,
    "category_repeat_share": categories.CATEGORY_REPEAT_SHARE_SQL,
    "category_revenue_share": categories.CATEGORY_REVENUE_SHARE_SQL,
    "category_cumulative_share": categories.CATEGORY_CUMULATIVE_SHARE_SQL,
    "category_revenue_vs_repeat": categories.CATEGORY_REVENUE_VS_REPEAT_SQL,
    "monthly_category_revenue": categories.MONTHLY_CATEGORY_REVENUE_SQL,
    "category_repeat_timing": categories.CATEGORY_REPEAT_TIMING_SQL,
    "repeat_rate_by_first_category": categories.REPEAT_RATE_BY_FIRST_CATEGORY_SQL,
    "repeat_rate_by_first_state": persons.REPEAT_RATE_BY_FIRST_STATE_SQL,
    "seller_revenue_pareto": concentration.SELLER_REVENUE_PARETO_SQL,
    "seller_repeat_share": concentration.SELLER_REPEAT_SHARE_SQL,
    "revenue_by_customer_state": concentration.REVENUE_BY_CUSTOMER_STATE_SQL,
    "executive_kpis": extracts.EXECUTIVE_KPIS_SQL,
    "monthly_growth": extracts.MONTHLY_GROWTH_SQL,
    "repeat_timing": extracts.REPEAT_TIMING_SQL,
    "category_repeat_extract": extracts.CATEGORY_REPEAT_EXTRACT_SQL,
    "category_pareto": extracts.CATEGORY_PARETO_SQL,
    "revenue_growth_drivers": growth.REVENUE_GROWTH_DRIVERS_SQL,
    "return_curve": persons.RETURN_CURVE_SQL,
    "category_cross_sell": categories.CATEGORY_CROSS_SELL_SQL,
    "delivery_time_percentiles": lifecycle.DELIVERY_TIME_PERCENTILES_SQL,
    "order_status_funnel": lifecycle.ORDER_STATUS_FUNNEL_SQL,
    "seller_open_orders": lifecycle.SELLER_OPEN_ORDERS_SQL,
    "price_change_effect": prices.PRICE_CHANGE_EFFECT_SQL,
    "seller_scorecard": shipping.SELLER_SCORECARD_SQL,
    "freight_by_route": shipping.FREIGHT_BY_ROUTE_SQL,
    "customer_rfm_scores": worth.CUSTOMER_RFM_SCORES_SQL,
    "person_place_history": places.PERSON_PLACE_HISTORY_SQL,
}

TABLE_SETS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=TABLE_SETS)
def source(request):
    path = table_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, source, name):
    path, con = source
    assert_same_bag(getattr(jobs, name)(spark, path), con, CASES[name])
