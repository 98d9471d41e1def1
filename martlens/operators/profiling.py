"""Data profiling: previews and row counts to eyeball a fresh load and the model.

Counts of several tables are stacked with ``unionByName`` into one result, so a
single job scans each table once and no one-row results are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.sql_text import FACT_SQL, PRODUCT_VERSIONS_SQL
from martlens.operators.model import fact_order_items

PREVIEW_ROWS = 5
# So many item lines at most reach the driver for a preview of the fact.
MOST_PREVIEW_LINES = 100_000
TOP_ORDERS = 10

RAW_ROW_COUNTS_SQL = """
SELECT 'order_items' AS table_name, COUNT(*) AS row_count FROM order_items
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'sellers', COUNT(*) FROM sellers
"""

ORDERS_WITH_ITEMS_SQL = "SELECT COUNT(DISTINCT order_id) AS distinct_order_count FROM order_items"

ORDER_GRAIN_CHECK_SQL = """
SELECT (SELECT COUNT(*) FROM market_orders) AS distinct_orders_in_orders,
       (SELECT COUNT(*) FROM order_items) AS distinct_orders_in_order_items
"""

MULTI_ITEM_ORDERS_SQL = """
SELECT order_id, COUNT(*) AS item_count FROM order_items GROUP BY order_id
HAVING COUNT(*) > 1 ORDER BY item_count DESC, order_id ASC NULLS FIRST LIMIT 10
"""

MODEL_ROW_COUNTS_SQL = f"""
SELECT 'fact_order_items' AS table_name, COUNT(*) AS row_count FROM ({FACT_SQL})
UNION ALL SELECT 'dim_customers', COUNT(*) FROM
  (SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM customers)
UNION ALL SELECT 'dim_products', COUNT(*) FROM ({PRODUCT_VERSIONS_SQL})
UNION ALL SELECT 'dim_sellers', COUNT(*) FROM (SELECT DISTINCT seller_id, seller_city, seller_state FROM sellers)
"""


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, repeated and null rows included."""
    frames = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def preview(df: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``rows`` rows of a table, unchanged, to eyeball it."""
    return df.limit(rows)


def preview_fact(orders: DataFrame, items: DataFrame, rows: int = PREVIEW_ROWS, lines: int = 1000) -> DataFrame:
    """A few rows of the fact, without building it.

    A handful of item lines is joined with the orders, which are read only until there are enough
    matches.  If those lines have too few, ten times as many are taken.
    """
    while True:
        some = items.where(F.col("order_id").isNotNull()).head(lines)
        found = fact_order_items(items.sparkSession.createDataFrame(some, items.schema), orders)
        first = found.head(rows)
        if len(first) == rows or len(some) < lines:
            return items.sparkSession.createDataFrame(first, found.schema)
        if lines >= MOST_PREVIEW_LINES:  # matches are rare, so look through all lines
            return preview(fact_order_items(items, orders), rows)
        lines *= 10


def raw_row_counts(items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Row counts of the item, customer, product and seller tables."""
    return row_counts({"order_items": items, "customers": customers, "products": products, "sellers": sellers})


def orders_with_items(items: DataFrame) -> DataFrame:
    """Distinct non-null order ids among item lines."""
    return items.agg(F.count_distinct("order_id").alias("distinct_order_count"))


def order_grain_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Row counts of the order and item tables side by side (both are row counts, as named)."""
    tagged = orders.select(F.lit(True).alias("is_order")).unionByName(items.select(F.lit(False).alias("is_order")))
    return tagged.agg(
        F.count(F.when(F.col("is_order"), 1)).alias("distinct_orders_in_orders"),
        F.count(F.when(~F.col("is_order"), 1)).alias("distinct_orders_in_order_items"),
    )


def multi_item_orders(items: DataFrame, top: int = TOP_ORDERS) -> DataFrame:
    """The ``top`` orders with the most item lines among those with more than one; ties by order id."""
    return (
        items.groupBy("order_id")
        .agg(F.count("*").alias("item_count"))
        .where(F.col("item_count") > 1)
        .orderBy(F.col("item_count").desc(), F.col("order_id").asc_nulls_first())
        .limit(top)
    )


def model_row_counts(fact: DataFrame, customers_dim: DataFrame, products_dim: DataFrame, sellers_dim: DataFrame):
    """Row counts of the fact table and the three dimensions."""
    return row_counts(
        {
            "fact_order_items": fact,
            "dim_customers": customers_dim,
            "dim_products": products_dim,
            "dim_sellers": sellers_dim,
        }
    )
