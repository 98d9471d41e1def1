"""Shipping: sellers against their deadlines, and what freight costs between states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import month_start, purchase_date, ratio
from martlens.functions.sql_text import FACT_SQL, PRODUCT_VERSIONS_SQL, exact_ratio_sql
from martlens.operators.growth import REVENUE
from martlens.operators.model import dim_customers, dim_products, dim_sellers

SELLER_SCORECARD_SQL = f"""
WITH f AS (
  SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, i.price,
         o.order_delivered_carrier_date > i.shipping_limit_date AS late_dispatch,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late_delivery
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
  WHERE i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
)
SELECT seller_id, month, COUNT(*) AS item_lines, CAST(SUM(price) AS DECIMAL(28,2)) AS revenue,
       {exact_ratio_sql("COUNT(*) FILTER (late_dispatch)", "NULLIF(COUNT(late_dispatch), 0)", 2, 100)} AS late_dispatch_perc,
       {exact_ratio_sql("COUNT(*) FILTER (late_delivery)", "NULLIF(COUNT(late_delivery), 0)", 2, 100)} AS late_delivery_perc
FROM f GROUP BY seller_id, month
"""

FREIGHT_BY_ROUTE_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM customers),
s AS (SELECT DISTINCT seller_id, seller_city, seller_state FROM sellers),
r AS (
  SELECT s.seller_state, c.customer_state, COUNT(*) AS item_lines, SUM(f.item_revenue) AS revenue,
         SUM(f.freight_value) AS freight, SUM(p.product_weight_g) AS grams
  FROM ({FACT_SQL}) f JOIN c ON f.customer_id = c.customer_id
  JOIN ({PRODUCT_VERSIONS_SQL}) p ON f.product_id = p.product_id JOIN s ON f.seller_id = s.seller_id
  GROUP BY 1, 2
)
SELECT seller_state, customer_state, item_lines, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(freight AS DECIMAL(28,2)) AS freight, {exact_ratio_sql("freight", "NULLIF(revenue, 0)", 2, 100)} AS freight_perc,
       {exact_ratio_sql("freight", "NULLIF(grams, 0)", 2, 1000)} AS freight_per_kg
FROM r ORDER BY freight DESC
"""


def _percent_true(late: str) -> Column:
    """Percent of the rows that know whether they were late which were."""
    return ratio(F.count_if(late), F.nullif(F.count(late), F.lit(0)), 2, scale=100)


def seller_scorecard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sales of each seller and purchase month, and the percent of lines dispatched or delivered late.

    Dispatch is late when the carrier got the parcel after the line's shipping limit, delivery when
    the buyer got it on a later day than promised.  Lines that lack either time don't count for
    that percent.
    """
    times = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        month_start(F.col("order_purchase_timestamp")).alias("month"),
        F.col("order_delivered_carrier_date").alias("dispatched"),
        (purchase_date(F.col("order_delivered_customer_date")) > purchase_date(F.col("order_estimated_delivery_date"))).alias("late_delivery"),
    )
    lines = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id", "price", "shipping_limit_date")
    sales = lines.join(times, "order_id").withColumn("late_dispatch", F.col("dispatched") > F.col("shipping_limit_date"))
    return sales.groupBy("seller_id", "month").agg(
        F.count("*").alias("item_lines"),
        F.sum("price").cast(REVENUE).alias("revenue"),
        _percent_true("late_dispatch").alias("late_dispatch_perc"),
        _percent_true("late_delivery").alias("late_delivery_perc"),
    )


def freight_by_route(fact: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Freight from each seller state to each customer state, beside revenue and weight; most freight first.

    Every pairing of a fact row with a customer, product and seller record counts.  Sums shrink
    before each join: lines per customer id, seller and product first, then per seller, product and
    customer state, then per seller and customer state.  So neither a popular product nor a large
    seller brings many rows to one task.
    """
    lines = fact.groupBy("customer_id", "seller_id", "product_id").agg(
        F.count("*").alias("lines"), F.sum("item_revenue").alias("revenue"), F.sum("freight_value").alias("freight")
    )
    to_state = lines.join(dim_customers(customers).select("customer_id", "customer_state"), "customer_id")
    to_state = to_state.groupBy("seller_id", "product_id", "customer_state").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("freight").cast(REVENUE).alias("freight")
    )
    versions = dim_products(products).groupBy("product_id").agg(
        F.count("*").alias("versions"), F.sum("product_weight_g").alias("grams")
    )
    weighed = to_state.join(versions, "product_id").groupBy("seller_id", "customer_state").agg(
        F.sum(F.col("lines") * F.col("versions")).alias("lines"),
        F.sum(F.col("revenue") * F.col("versions")).cast(REVENUE).alias("revenue"),
        F.sum(F.col("freight") * F.col("versions")).cast(REVENUE).alias("freight"),
        F.sum(F.col("lines") * F.col("grams")).alias("grams"),
    )
    routes = weighed.join(dim_sellers(sellers).select("seller_id", "seller_state"), "seller_id")
    totals = routes.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("item_lines"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("freight").cast(REVENUE).alias("freight"),
        F.sum("grams").alias("grams"),
    )
    return totals.select(
        "seller_state",
        "customer_state",
        "item_lines",
        "revenue",
        "freight",
        ratio(F.col("freight"), F.nullif(F.col("revenue"), F.lit(0)), 2, scale=100).alias("freight_perc"),
        ratio(F.col("freight"), F.nullif(F.col("grams"), F.lit(0)), 2, scale=1000).alias("freight_per_kg"),
    ).orderBy(F.col("freight").desc())
