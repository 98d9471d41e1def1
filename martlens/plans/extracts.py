"""The five dashboard extracts.

Each extract is a lazy DataFrame in its dashboard's row order.  Near-duplicate
metrics (monthly growth, category repeat share, Pareto) are recomputed from
unrounded inputs with their own rounding, never by rounding a rounded value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import month_start, ratio
from martlens.functions.sql_text import FACT_SQL, PERSON_LABELS_SQL, PRODUCT_VERSIONS_SQL, exact_ratio_sql
from martlens.operators.categories import _category_running_totals, category_repeat_counts
from martlens.operators.growth import REVENUE, monthly_revenue_orders
from martlens.operators.persons import REPEAT_BUCKETS_SQL, repeat_buckets, repeat_customer_rows, revenue_by_customer_id

EXTRACT_NAMES = ("executive_kpis", "monthly_growth", "repeat_timing", "category_repeat_extract", "category_pareto")

# Same rows as the repeat-bucket histogram.
REPEAT_TIMING_SQL = REPEAT_BUCKETS_SQL

EXECUTIVE_KPIS_SQL = f"""
WITH f AS ({FACT_SQL}),
rev AS (SELECT SUM(item_revenue) AS total_revenue FROM f),
ord AS (SELECT COUNT(DISTINCT order_id) AS total_orders FROM market_orders),
rp AS (SELECT customer_unique_id FROM ({PERSON_LABELS_SQL}) WHERE order_count > 1 AND customer_unique_id IS NOT NULL),
rr AS (
  SELECT SUM(f.item_revenue) AS repeat_revenue
  FROM f JOIN customers c ON f.customer_id = c.customer_id
  JOIN rp ON c.customer_unique_id = rp.customer_unique_id
)
SELECT CAST(rev.total_revenue AS DECIMAL(28,2)) AS total_revenue, ord.total_orders,
       CAST({exact_ratio_sql("rev.total_revenue", "ord.total_orders", 2)} AS DECIMAL(38,2)) AS average_order_value,
       CAST({exact_ratio_sql("rr.repeat_revenue", "rev.total_revenue", 2, 100)} AS DECIMAL(38,2))
         AS repeat_revenue_share_perc
FROM rev, ord, rr
"""

MONTHLY_GROWTH_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(item_revenue) AS revenue
           FROM ({FACT_SQL}) GROUP BY 1),
o AS (SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS month,
             COUNT(DISTINCT order_id) AS orders FROM market_orders GROUP BY 1)
SELECT r.month, CAST(r.revenue AS DECIMAL(28,2)) AS revenue, o.orders,
       CAST({exact_ratio_sql("r.revenue", "o.orders", 2)} AS DECIMAL(38,2)) AS average_order_value
FROM r JOIN o ON r.month = o.month ORDER BY 1
"""

_CATEGORY_COUNTS_SQL = f"""
WITH x AS (
  SELECT v.product_category_name AS category, l.customer_type
  FROM ({FACT_SQL}) f
  JOIN customers c ON f.customer_id = c.customer_id
  JOIN ({PERSON_LABELS_SQL}) l ON c.customer_unique_id = l.customer_unique_id
  JOIN ({PRODUCT_VERSIONS_SQL}) v ON f.product_id = v.product_id
)
SELECT category, COUNT(*) AS total_order_items,
       COUNT(*) FILTER (WHERE customer_type = 'Repeat') AS repeat_order_items
FROM x GROUP BY category
"""

CATEGORY_REPEAT_EXTRACT_SQL = f"""
SELECT category AS product_category_name, total_order_items, repeat_order_items,
       CAST({exact_ratio_sql("repeat_order_items", "total_order_items", 2, 100)} AS DECIMAL(38,2))
         AS repeat_share_percentage
FROM ({_CATEGORY_COUNTS_SQL}) ORDER BY 4 DESC
"""

CATEGORY_PARETO_SQL = f"""
WITH r AS (
  SELECT v.product_category_name AS category, SUM(f.item_revenue) AS revenue
  FROM ({FACT_SQL}) f JOIN ({PRODUCT_VERSIONS_SQL}) v ON f.product_id = v.product_id GROUP BY 1
)
SELECT category AS product_category_name, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST({exact_ratio_sql(
           "SUM(revenue) OVER (ORDER BY revenue DESC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
           "SUM(revenue) OVER ()", 2, 100)} AS DECIMAL(38,2)) AS cumulative_revenue_share_percentage
FROM r ORDER BY revenue DESC NULLS FIRST
"""


def executive_kpis(fact: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: revenue, orders, average order value and the percent of revenue from repeat persons.

    Fact revenue is summed per customer id, each id learns how many of its
    customer rows belong to a person with more than one order, and a single
    aggregation over those rows stacked with the order ids yields every figure.
    Repeat revenue counts every pairing of a fact row with such a customer row;
    the denominator is the whole fact.
    """
    per_customer = revenue_by_customer_id(fact).join(repeat_customer_rows(orders, customers), "customer_id", "left")
    revenue_rows = per_customer.select(
        "revenue",
        F.when(F.col("repeat_rows").isNotNull(), F.col("revenue") * F.col("repeat_rows")).alias("repeat_revenue"),
        F.lit(None).cast("string").alias("order_id"),
    )
    order_rows = orders.select(
        F.lit(None).cast("decimal(28,2)").alias("revenue"),
        F.lit(None).cast("decimal(38,2)").alias("repeat_revenue"),
        "order_id",
    )
    totals = revenue_rows.unionByName(order_rows).agg(
        F.sum("revenue").cast(REVENUE).alias("total_revenue"),
        F.sum("repeat_revenue").alias("repeat_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return totals.select(
        "total_revenue",
        "total_orders",
        ratio(F.col("total_revenue"), F.col("total_orders"), 2).alias("average_order_value"),
        ratio(F.col("repeat_revenue"), F.col("total_revenue"), 2, scale=100).alias("repeat_revenue_share_perc"),
    )


def monthly_growth(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly revenue, orders and average order value to two places; month as a date."""
    monthly = monthly_revenue_orders(fact, orders)
    return monthly.select(
        month_start(F.col("month")).alias("month"),
        "revenue",
        "orders",
        ratio(F.col("revenue"), F.col("orders"), 2).alias("average_order_value"),
    ).orderBy("month")


def repeat_timing(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Repeat purchases per timing bucket after the first purchase, largest first."""
    return repeat_buckets(orders, customers)


def category_repeat_extract(
    fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Each category's repeat-buyer share of item lines, to two places, highest first."""
    counts = category_repeat_counts(fact, orders, customers, products)
    return counts.select(
        F.col("category").alias("product_category_name"),
        "total_order_items",
        F.col("repeat_items").alias("repeat_order_items"),
        ratio(F.col("repeat_items"), F.col("total_order_items"), 2, scale=100).alias("repeat_share_percentage"),
    ).orderBy(F.col("repeat_share_percentage").desc(), F.col("product_category_name").asc_nulls_first())


def category_pareto(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Category Pareto curve as a percent to two places, highest revenue first."""
    totals = _category_running_totals(fact, products)
    return totals.select(
        F.col("category").alias("product_category_name"),
        "revenue",
        ratio(F.col("cumulative_revenue"), F.col("total_revenue"), 2, scale=100).alias(
            "cumulative_revenue_share_percentage"
        ),
    ).orderBy(F.col("revenue").desc_nulls_first(), F.col("product_category_name").asc_nulls_first())
