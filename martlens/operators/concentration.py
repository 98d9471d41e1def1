"""Revenue concentration and buyer loyalty by seller and geography.

One seller holds about a tenth of all item lines, so seller revenue is a
plain grouped sum (partial aggregation absorbs the hot seller) followed by the
distributed running total of ``martlens.functions.cumulative``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.cumulative import descending_cumulative
from martlens.functions.expressions import REPEAT, ratio
from martlens.functions.sql_text import FACT_SQL, PERSON_LABELS_SQL, exact_ratio_sql
from martlens.operators.growth import REVENUE
from martlens.operators.model import dim_customers
from martlens.operators.persons import labelled_customer_rows

SELLER_REVENUE_PARETO_SQL = f"""
WITH s AS (SELECT seller_id, SUM(item_revenue) AS revenue FROM ({FACT_SQL}) GROUP BY seller_id)
SELECT seller_id, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST({exact_ratio_sql(
           "SUM(revenue) OVER (ORDER BY revenue DESC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
           "SUM(revenue) OVER ()", 4)} AS DECIMAL(38,4)) AS cumulative_revenue_share
FROM s ORDER BY revenue DESC NULLS FIRST, seller_id NULLS FIRST
"""

REVENUE_BY_CUSTOMER_STATE_SQL = f"""
WITH r AS (SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM customers)
SELECT r.customer_state, CAST(SUM(f.item_revenue) AS DECIMAL(28,2)) AS revenue,
       COUNT(DISTINCT f.order_id) AS orders
FROM ({FACT_SQL}) f JOIN r ON f.customer_id = r.customer_id
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST
"""

SELLER_REPEAT_SHARE_SQL = f"""
WITH x AS (
  SELECT f.seller_id, l.customer_type
  FROM ({FACT_SQL}) f
  JOIN customers c ON f.customer_id = c.customer_id
  JOIN ({PERSON_LABELS_SQL}) l ON c.customer_unique_id = l.customer_unique_id
), s AS (
  SELECT seller_id, COUNT(*) AS total_order_items,
         COUNT(*) FILTER (WHERE customer_type = 'Repeat') AS repeat_items
  FROM x GROUP BY seller_id
)
SELECT seller_id, total_order_items, repeat_items,
       CAST({exact_ratio_sql("repeat_items", "total_order_items", 3, 100)} AS DECIMAL(38,3)) AS repeat_share_perc
FROM s ORDER BY repeat_share_perc DESC, seller_id NULLS FIRST
"""


def seller_revenue_pareto(fact: DataFrame) -> DataFrame:
    """Revenue per seller and its running share of all revenue from the largest seller down."""
    sellers = fact.groupBy("seller_id").agg(F.sum("item_revenue").cast(REVENUE).alias("revenue"))
    totals = descending_cumulative(sellers, "revenue", "cumulative_revenue", "total_revenue")
    return totals.select(
        "seller_id",
        "revenue",
        ratio(F.col("cumulative_revenue"), F.col("total_revenue"), 4).alias("cumulative_revenue_share"),
    ).orderBy(F.col("revenue").desc_nulls_first(), F.col("seller_id").asc_nulls_first())


def revenue_by_customer_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer state, via the customer dimension."""
    per_order = fact.groupBy("customer_id", "order_id").agg(F.sum("item_revenue").alias("revenue"))
    return (
        per_order.join(dim_customers(customers).select("customer_id", "customer_state"), "customer_id", "inner")
        .groupBy("customer_state")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.count_distinct("order_id").alias("orders"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("customer_state").asc_nulls_first())
    )


def seller_repeat_share(fact: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller: item-line pairings with buyers, those of repeat persons, and their percent to three places.

    Counts pair fact rows with customer rows and the label of their person, as
    category loyalty does, so sellers whose buyers come back stand out.  Lines
    are counted per customer id and seller before the label join.
    """
    per_customer = fact.groupBy("customer_id", "seller_id").agg(F.count("*").alias("lines"))
    counts = (
        per_customer.join(labelled_customer_rows(orders, customers), "customer_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("total_order_items"),
            F.sum(F.when(F.col("customer_type") == REPEAT, F.col("lines")).otherwise(0)).alias("repeat_items"),
        )
    )
    return counts.withColumn(
        "repeat_share_perc", ratio(F.col("repeat_items"), F.col("total_order_items"), 3, scale=100)
    ).orderBy(F.col("repeat_share_perc").desc(), F.col("seller_id").asc_nulls_first())
