"""Growth and revenue metrics: totals, average order value and monthly series.

Revenue is the price of fact rows (freight is never revenue, and order status
is never filtered).  Order counts come from the order table, so orders without
item lines lower the average order value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martlens.functions.expressions import month_start, month_start_midnight, ratio, whole_ratio
from martlens.functions.sql_text import FACT_SQL, exact_ratio_sql

REVENUE = DecimalType(28, 2)

TOTAL_REVENUE_SQL = f"""
SELECT CAST(SUM(item_revenue) AS DECIMAL(28,2)) AS total_revenue FROM ({FACT_SQL})
"""

TOTAL_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS total_orders FROM market_orders"

TOTAL_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_id) AS total_customers FROM market_orders"

AVERAGE_ORDER_VALUE_SQL = f"""
WITH r AS (SELECT SUM(item_revenue) AS rev FROM ({FACT_SQL})),
     o AS (SELECT COUNT(DISTINCT order_id) AS n FROM market_orders)
SELECT {exact_ratio_sql("r.rev", "o.n", 2)} AS average_order_value FROM r, o
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month,
       CAST(SUM(item_revenue) AS DECIMAL(28,2)) AS monthly_revenue
FROM ({FACT_SQL}) GROUP BY 1 ORDER BY 1 NULLS LAST
"""

MONTHLY_ORDERS_SQL = """
SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS TIMESTAMP) AS month,
       COUNT(DISTINCT order_id) AS monthly_orders
FROM market_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""

MONTHLY_REVENUE_ORDERS_SQL = f"""
WITH r AS ({MONTHLY_REVENUE_SQL.replace("ORDER BY 1 NULLS LAST", "")}),
     o AS ({MONTHLY_ORDERS_SQL.replace("ORDER BY 1 NULLS LAST", "")})
SELECT r.month, r.monthly_revenue AS revenue, o.monthly_orders AS orders,
       CAST(r.monthly_revenue AS DOUBLE) / o.monthly_orders AS avg_order_value
FROM r JOIN o ON r.month = o.month ORDER BY r.month
"""

ORDER_TOTALS_SQL = f"""
SELECT order_id, MIN(order_date) AS order_date, COUNT(*) AS item_lines,
       CAST(SUM(item_revenue) AS DECIMAL(28,2)) AS order_value,
       CAST(SUM(freight_value) AS DECIMAL(28,2)) AS freight_total
FROM ({FACT_SQL}) GROUP BY order_id
"""


REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH m AS (
  SELECT CAST(month AS DATE) AS month, revenue, orders, CAST(revenue * 100 AS HUGEINT) AS r, CAST(orders AS HUGEINT) AS n
  FROM ({MONTHLY_REVENUE_ORDERS_SQL})
), p AS (
  SELECT *, LAG(revenue) OVER (ORDER BY month) AS pv, LAG(r) OVER (ORDER BY month) AS pr, LAG(n) OVER (ORDER BY month) AS pn
  FROM m
), e AS (SELECT *, (n - pn) * pr AS volume, r * pn - n * pr AS value FROM p)
SELECT month, revenue, CAST(revenue - pv AS DECIMAL(38,2)) AS revenue_change,
       CAST(CAST(sign(volume) * ((2 * abs(volume) + pn) // (2 * pn)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS volume_effect,
       CAST(CAST(sign(value) * ((2 * abs(value) + pn) // (2 * pn)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS value_effect
FROM e ORDER BY month
"""


def _revenue_and_orders(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """One row with fact revenue and distinct orders, computed in a single aggregation.

    Revenue rows and order ids are stacked into one frame and aggregated once,
    so the two totals need no join of one-row results.
    """
    revenue_rows = fact.select(F.col("item_revenue").alias("revenue"), F.lit(None).cast("string").alias("order_id"))
    order_rows = orders.select(F.lit(None).cast(fact.schema["item_revenue"].dataType).alias("revenue"), "order_id")
    return revenue_rows.unionByName(order_rows).agg(
        F.sum("revenue").cast(REVENUE).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def total_revenue(fact: DataFrame) -> DataFrame:
    """Sum of item revenue over all fact rows; null if no price is known."""
    return fact.agg(F.sum("item_revenue").cast(REVENUE).alias("total_revenue"))


def total_orders(orders: DataFrame) -> DataFrame:
    """Distinct non-null order ids of the order table, with or without items."""
    return orders.agg(F.count_distinct("order_id").alias("total_orders"))


def total_customers(orders: DataFrame) -> DataFrame:
    """Distinct per-order customer ids (this tracks orders, not persons)."""
    return orders.agg(F.count_distinct("customer_id").alias("total_customers"))


def average_order_value(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Total revenue over total orders, exact, to two places."""
    totals = _revenue_and_orders(fact, orders)
    return totals.select(ratio(F.col("total_revenue"), F.col("total_orders"), 2).alias("average_order_value"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per purchase month (midnight of its first day), oldest first; null month last."""
    return (
        fact.groupBy(month_start_midnight(F.col("order_date")).alias("month"))
        .agg(F.sum("item_revenue").cast(REVENUE).alias("monthly_revenue"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase month, oldest first; null month last."""
    return (
        orders.groupBy(month_start_midnight(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.count_distinct("order_id").alias("monthly_orders"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def monthly_revenue_orders(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Months with both revenue and orders, with the unrounded average order value."""
    revenue = monthly_revenue(fact).where(F.col("month").isNotNull())
    counts = monthly_orders(orders).where(F.col("month").isNotNull())
    avg = F.col("monthly_revenue").cast("decimal(20,2)") / F.col("monthly_orders").cast("decimal(20,2)")
    return (
        revenue.join(counts, "month", "inner")
        .select(
            "month",
            F.col("monthly_revenue").alias("revenue"),
            F.col("monthly_orders").alias("orders"),
            avg.cast("double").alias("avg_order_value"),
        )
        .orderBy("month")
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """Per order in the fact: earliest date, item lines, order value and freight."""
    return fact.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.count("*").alias("item_lines"),
        F.sum("item_revenue").cast(REVENUE).alias("order_value"),
        F.sum("freight_value").cast(REVENUE).alias("freight_total"),
    )


def revenue_growth_drivers(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Each month's revenue change, split into the parts from more orders and from higher spend per order.

    New orders count at the previous month's spend per order; the rest of the change comes from
    spend.  The window runs over one row per month.
    """
    by_month = Window.orderBy("month")
    cents = F.col("revenue").cast("decimal(30,2)") * 100
    monthly = monthly_revenue_orders(fact, orders).select(
        month_start(F.col("month")).alias("month"),
        "revenue",
        F.lag("revenue").over(by_month).alias("before"),
        cents.cast("decimal(24,0)").alias("now_cents"),
        F.lag(cents.cast("decimal(24,0)")).over(by_month).alias("before_cents"),
        F.col("orders").cast("decimal(14,0)").alias("now_orders"),
        F.lag(F.col("orders").cast("decimal(14,0)")).over(by_month).alias("before_orders"),
    )
    volume = (F.col("now_orders") - F.col("before_orders")) * F.col("before_cents")
    value = F.col("now_cents") * F.col("before_orders") - F.col("now_orders") * F.col("before_cents")
    return monthly.select(
        "month",
        "revenue",
        (F.col("revenue") - F.col("before")).cast("decimal(38,2)").alias("revenue_change"),
        (whole_ratio(volume, F.col("before_orders"), 0) / 100).cast("decimal(38,2)").alias("volume_effect"),
        (whole_ratio(value, F.col("before_orders"), 0) / 100).cast("decimal(38,2)").alias("value_effect"),
    ).orderBy("month")
