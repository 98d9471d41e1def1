"""Star-schema modelling: the order-item fact and three dimensions.

The fact keeps the item-line grain: every item line is paired with every order
row of the same non-null ``order_id``, so repeated rows multiply and orphans on
either side vanish.  Dimensions deduplicate whole rows, never keys, so a key
with conflicting attributes keeps one row per version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import purchase_date
from martlens.functions.sql_text import FACT_SQL, PRODUCT_VERSIONS_SQL
from martlens.sources.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, DIM_SELLERS_COLUMNS

FACT_ORDER_ITEMS_SQL = FACT_SQL
DIM_PRODUCTS_SQL = PRODUCT_VERSIONS_SQL
DIM_CUSTOMERS_SQL = "SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM customers"
DIM_SELLERS_SQL = "SELECT DISTINCT seller_id, seller_city, seller_state FROM sellers"


def fact_order_items(items: DataFrame, orders: DataFrame, landed: bool = False) -> DataFrame:
    """Item lines with their order's customer id and purchase date; price becomes revenue.

    An inner equi-join on ``order_id``: Spark filters null keys before the
    shuffle, and adaptive execution splits a hot order id if one appears.
    With ``landed``, the fact also has ``landed_at``, the later one of line and order.
    """
    order_landed = [F.col("landed_at").alias("order_landed_at")] if landed else []
    order_side = orders.select("order_id", "customer_id", "order_purchase_timestamp", *order_landed)
    return items.join(order_side, "order_id", "inner").select(
        "order_id",
        "product_id",
        "seller_id",
        "customer_id",
        purchase_date(F.col("order_purchase_timestamp")).alias("order_date"),
        F.col("price").alias("item_revenue"),
        "freight_value",
        *([F.greatest("landed_at", "order_landed_at").alias("landed_at")] if landed else []),
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """Distinct customer records without the zip prefix."""
    return customers.select(*DIM_CUSTOMERS_COLUMNS).distinct()


def dim_products(products: DataFrame) -> DataFrame:
    """Distinct product versions: id, category, weight and package size."""
    return products.select(*DIM_PRODUCTS_COLUMNS).distinct()


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct seller records without the zip prefix."""
    return sellers.select(*DIM_SELLERS_COLUMNS).distinct()


def product_versions(products: DataFrame) -> DataFrame:
    """Product id and category of every distinct product version (the join side of category metrics)."""
    return dim_products(products).select("product_id", F.col("product_category_name").alias("category"))
