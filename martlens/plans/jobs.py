"""Runnable jobs: each reads the raw tables from a source folder and returns one result.

Every function takes ``(spark, source_dir)``, loads the five raw Parquet tables
with their declared schemas and returns a lazy DataFrame; nothing runs until
the caller collects or writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.operators import (
    approximate,
    categories,
    concentration,
    forecast,
    growth,
    journeys,
    lifecycle,
    model,
    persons,
    places,
    prices,
    profiling,
    quality,
    shipping,
    worth,
)
from martlens.plans import extracts
from martlens.sources.readers import RawTables, load_raw_tables


def _tables(spark: SparkSession, source_dir: str) -> RawTables:
    return load_raw_tables(spark, source_dir)


def _fact(raw: RawTables) -> DataFrame:
    return model.fact_order_items(raw.items, raw.orders)


# Star schema -------------------------------------------------------------------------


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-item fact."""
    return _fact(_tables(spark, source_dir))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension."""
    return model.dim_customers(_tables(spark, source_dir).customers)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension."""
    return model.dim_products(_tables(spark, source_dir).products)


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller dimension."""
    return model.dim_sellers(_tables(spark, source_dir).sellers)


# Profiling ---------------------------------------------------------------------------


def preview_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five raw orders."""
    return profiling.preview(_tables(spark, source_dir).orders)


def raw_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the item, customer, product and seller tables."""
    raw = _tables(spark, source_dir)
    return profiling.raw_row_counts(raw.items, raw.customers, raw.products, raw.sellers)


def orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders among item lines."""
    return profiling.orders_with_items(_tables(spark, source_dir).items)


def order_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the order and item tables."""
    raw = _tables(spark, source_dir)
    return profiling.order_grain_check(raw.orders, raw.items)


def multi_item_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten orders with the most item lines."""
    return profiling.multi_item_orders(_tables(spark, source_dir).items)


def model_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the fact and the three dimensions."""
    raw = _tables(spark, source_dir)
    return profiling.model_row_counts(
        _fact(raw), model.dim_customers(raw.customers), model.dim_products(raw.products), model.dim_sellers(raw.sellers)
    )


def preview_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five fact rows."""
    raw = _tables(spark, source_dir)
    return profiling.preview_fact(raw.orders, raw.items)


# Quality -----------------------------------------------------------------------------


def orphan_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines without an order."""
    raw = _tables(spark, source_dir)
    return quality.orphan_items(raw.items, raw.orders)


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without item lines."""
    raw = _tables(spark, source_dir)
    return quality.orders_without_items(raw.orders, raw.items)


def duplicate_item_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines that occur more than once."""
    return quality.duplicate_item_lines(_tables(spark, source_dir).items)


def conflicting_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids with several versions."""
    return quality.conflicting_product_rows(_tables(spark, source_dir).products)


def orders_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer id has no customer row."""
    raw = _tables(spark, source_dir)
    return quality.orders_without_customer(raw.orders, raw.customers)


# Growth ------------------------------------------------------------------------------


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total fact revenue."""
    return growth.total_revenue(_fact(_tables(spark, source_dir)))


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders of the order table."""
    return growth.total_orders(_tables(spark, source_dir).orders)


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct per-order customer ids."""
    return growth.total_customers(_tables(spark, source_dir).orders)


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value to two places."""
    raw = _tables(spark, source_dir)
    return growth.average_order_value(_fact(raw), raw.orders)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per purchase month."""
    return growth.monthly_revenue(_fact(_tables(spark, source_dir)))


def monthly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per purchase month."""
    return growth.monthly_orders(_tables(spark, source_dir).orders)


def monthly_revenue_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, orders and unrounded average."""
    raw = _tables(spark, source_dir)
    return growth.monthly_revenue_orders(_fact(raw), raw.orders)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines, value and freight per order."""
    return growth.order_totals(_fact(_tables(spark, source_dir)))


# Persons -----------------------------------------------------------------------------


def customer_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons per buyer label."""
    raw = _tables(spark, source_dir)
    return persons.customer_type_counts(raw.orders, raw.customers)


def revenue_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per buyer label."""
    raw = _tables(spark, source_dir)
    return persons.revenue_by_customer_type(_fact(raw), raw.orders, raw.customers)


def first_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """First purchase date per person."""
    raw = _tables(spark, source_dir)
    return persons.first_order_date(raw.orders, raw.customers)


def days_to_repeat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of days to later-day purchases."""
    raw = _tables(spark, source_dir)
    return persons.days_to_repeat(raw.orders, raw.customers)


def repeat_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat purchases per timing bucket."""
    raw = _tables(spark, source_dir)
    return persons.repeat_buckets(raw.orders, raw.customers)


def customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label of every person."""
    raw = _tables(spark, source_dir)
    return persons.customer_type(raw.orders, raw.customers)


def days_to_second_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first to second purchase date per person."""
    raw = _tables(spark, source_dir)
    return persons.days_to_second_order(raw.orders, raw.customers)


def second_order_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons per timing bucket of their second purchase."""
    raw = _tables(spark, source_dir)
    return persons.second_order_timing(raw.orders, raw.customers)


def monthly_new_vs_returning_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders of new and returning persons."""
    raw = _tables(spark, source_dir)
    return persons.monthly_new_vs_returning_orders(raw.orders, raw.customers)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort retention."""
    raw = _tables(spark, source_dir)
    return persons.cohort_retention(raw.orders, raw.customers)


def cohort_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per cohort and months since."""
    raw = _tables(spark, source_dir)
    return persons.cohort_revenue_retention(_fact(raw), raw.orders, raw.customers)


def person_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-person orders, dates, revenue and label."""
    raw = _tables(spark, source_dir)
    return persons.person_order_summary(_fact(raw), raw.orders, raw.customers)


def monthly_active_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct persons per month."""
    raw = _tables(spark, source_dir)
    return persons.monthly_active_persons(raw.orders, raw.customers)


def monthly_revenue_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per buyer label."""
    raw = _tables(spark, source_dir)
    return persons.monthly_revenue_by_customer_type(_fact(raw), raw.orders, raw.customers)


def monthly_repeat_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of revenue from repeat persons."""
    raw = _tables(spark, source_dir)
    return persons.monthly_repeat_revenue_share(_fact(raw), raw.orders, raw.customers)


# Categories and concentration --------------------------------------------------------


def category_items_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines per category and buyer label."""
    raw = _tables(spark, source_dir)
    return categories.category_items_by_customer_type(_fact(raw), raw.orders, raw.customers, raw.products)


def category_repeat_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat-buyer share of item lines per category."""
    raw = _tables(spark, source_dir)
    return categories.category_repeat_share(_fact(raw), raw.orders, raw.customers, raw.products)


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue share per category."""
    raw = _tables(spark, source_dir)
    return categories.category_revenue_share(_fact(raw), raw.products)


def category_cumulative_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category Pareto curve as a fraction."""
    raw = _tables(spark, source_dir)
    return categories.category_cumulative_share(_fact(raw), raw.products)


def category_revenue_vs_repeat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue share beside repeat share per category."""
    raw = _tables(spark, source_dir)
    return categories.category_revenue_vs_repeat(_fact(raw), raw.orders, raw.customers, raw.products)


def category_repeat_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later-day item lines per category and timing bucket."""
    raw = _tables(spark, source_dir)
    return categories.category_repeat_timing(_fact(raw), raw.orders, raw.customers, raw.products)


def repeat_rate_by_first_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-day buyers per category and the share who bought again later."""
    raw = _tables(spark, source_dir)
    return categories.repeat_rate_by_first_category(_fact(raw), raw.orders, raw.customers, raw.products)


def repeat_rate_by_first_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-day buyers per customer state and the share who bought again later."""
    raw = _tables(spark, source_dir)
    return persons.repeat_rate_by_first_state(raw.orders, raw.customers)


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month and category."""
    raw = _tables(spark, source_dir)
    return categories.monthly_category_revenue(_fact(raw), raw.products)


def seller_revenue_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller revenue with its running share."""
    return concentration.seller_revenue_pareto(_fact(_tables(spark, source_dir)))


def seller_repeat_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat-buyer share of item lines per seller."""
    raw = _tables(spark, source_dir)
    return concentration.seller_repeat_share(_fact(raw), raw.orders, raw.customers)


def revenue_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders per customer state."""
    raw = _tables(spark, source_dir)
    return concentration.revenue_by_customer_state(_fact(raw), raw.customers)


# Approximate -------------------------------------------------------------------------


def approx_total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customer ids and persons."""
    raw = _tables(spark, source_dir)
    return approximate.approx_total_customers(raw.orders, raw.customers)


def approx_monthly_active_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct persons per month."""
    raw = _tables(spark, source_dir)
    return approximate.approx_monthly_active_persons(raw.orders, raw.customers)


def approx_repeat_gap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of repeat gaps."""
    raw = _tables(spark, source_dir)
    return approximate.approx_repeat_gap_quantiles(raw.orders, raw.customers)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentiles of order value."""
    return approximate.approx_order_value_quantiles(_fact(_tables(spark, source_dir)))


# Dashboard extracts ------------------------------------------------------------------


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row executive summary."""
    raw = _tables(spark, source_dir)
    return extracts.executive_kpis(_fact(raw), raw.orders, raw.customers)


def revenue_growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue change by more orders and by higher spend per order."""
    raw = _tables(spark, source_dir)
    return growth.revenue_growth_drivers(_fact(raw), raw.orders)


def return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of persons who bought again by each day after their first purchase."""
    raw = _tables(spark, source_dir)
    return persons.return_curve(raw.orders, raw.customers)


def category_cross_sell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories bought together in one order."""
    raw = _tables(spark, source_dir)
    return categories.category_cross_sell(_fact(raw), raw.products)


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly growth extract."""
    raw = _tables(spark, source_dir)
    return extracts.monthly_growth(_fact(raw), raw.orders)


def repeat_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat timing extract."""
    raw = _tables(spark, source_dir)
    return extracts.repeat_timing(raw.orders, raw.customers)


def category_repeat_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category repeat-share extract."""
    raw = _tables(spark, source_dir)
    return extracts.category_repeat_extract(_fact(raw), raw.orders, raw.customers, raw.products)


def category_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category Pareto extract."""
    raw = _tables(spark, source_dir)
    return extracts.category_pareto(_fact(raw), raw.products)


# Order lifecycle and prices ----------------------------------------------------------


def delivery_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of delivery days, by the state orders are sent from."""
    raw = _tables(spark, source_dir)
    return lifecycle.delivery_time_percentiles(raw.orders, raw.items, raw.sellers)


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that reached each lifecycle step, and the median days between steps, per purchase month."""
    return lifecycle.order_status_funnel(_tables(spark, source_dir).orders)


def seller_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most orders that each seller had in transit at once, and when."""
    raw = _tables(spark, source_dir)
    return lifecycle.seller_open_orders(raw.orders, raw.items)


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale beside the last different price of its product."""
    raw = _tables(spark, source_dir)
    return prices.price_change_effect(raw.orders, raw.items)


# Shipping ----------------------------------------------------------------------------


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of each seller, and how often lines were dispatched or delivered late."""
    raw = _tables(spark, source_dir)
    return shipping.seller_scorecard(raw.orders, raw.items)


def freight_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight between states against revenue and weight."""
    raw = _tables(spark, source_dir)
    return shipping.freight_by_route(_fact(raw), raw.customers, raw.products, raw.sellers)


# Persons over time -------------------------------------------------------------------


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons scored by how recently, how often and for how much they bought."""
    raw = _tables(spark, source_dir)
    return worth.customer_rfm_scores(persons.person_order_summary(_fact(raw), raw.orders, raw.customers))


def person_place_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places each person bought from, one row per stay."""
    raw = _tables(spark, source_dir)
    return places.person_place_history(raw.orders, raw.customers)


# Journeys of buyers ------------------------------------------------------------------


def category_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths of categories that buyers commonly follow over their purchase dates."""
    raw = _tables(spark, source_dir)
    return journeys.category_sequences(raw.orders, raw.items, raw.customers, raw.products)


def seller_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by the buyers that they pass on to other sellers."""
    raw = _tables(spark, source_dir)
    return journeys.seller_influence(raw.orders, raw.items, raw.customers)


# Forecasts ---------------------------------------------------------------------------


def revenue_forecast_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each category in the next three months, with a band and the error on held-back months."""
    raw = _tables(spark, source_dir)
    monthly = categories.monthly_category_revenue(_fact(raw), raw.products)
    return forecast.revenue_forecast_by_category(monthly)
