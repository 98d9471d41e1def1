"""Raw-data quality: orphans, duplicates, conflicting keys and missing references.

Each check is an anti join, a whole-row grouping or a key grouping, so it runs
as an ordinary shuffle and never collects rows to the driver.  Comparisons
are exact: case, spaces and accents make ids differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.skew import join_per_key
from martlens.functions.sql_text import PRODUCT_VERSIONS_SQL
from martlens.operators.model import dim_products
from martlens.sources.readers import RawTables

ORPHAN_ITEMS_SQL = """
SELECT i.* FROM order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = i.order_id)
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.order_id, MIN(o.order_status) AS order_status, MIN(o.order_purchase_timestamp) AS order_purchase_timestamp
FROM market_orders o
WHERE o.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
GROUP BY o.order_id
"""

DUPLICATE_ITEM_LINES_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       COUNT(*) AS copies
FROM order_items GROUP BY ALL HAVING COUNT(*) >= 2
"""

CONFLICTING_PRODUCT_ROWS_SQL = f"""
SELECT product_id, COUNT(*) AS versions FROM ({PRODUCT_VERSIONS_SQL})
WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) >= 2
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT DISTINCT o.order_id, o.customer_id FROM market_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""


def _keys(df: DataFrame, column: str) -> DataFrame:
    """Keys for an anti join; left as they are, since adaptive execution splits hot keys only of plain inputs."""
    return df.select(column).where(F.col(column).isNotNull())


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item lines whose order id is null or absent from the order table, repeats kept."""
    return items.join(_keys(orders, "order_id"), "order_id", "left_anti").select(*items.columns)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders with no item line, with their smallest status and earliest purchase time."""
    return (
        orders.where(F.col("order_id").isNotNull())
        .join(_keys(items, "order_id"), "order_id", "left_anti")
        .groupBy("order_id")
        .agg(
            F.min("order_status").alias("order_status"),
            F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
        )
    )


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct whole rows occurring at least twice, with their multiplicity (nulls compare equal)."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(copies)).where(F.col(copies) >= 2)


def duplicate_item_lines(items: DataFrame) -> DataFrame:
    """Item lines occurring more than once as identical rows."""
    return duplicate_rows(items)


def conflicting_keys(df: DataFrame, key: str, versions: str = "versions") -> DataFrame:
    """Non-null keys with more than one distinct whole row."""
    return (
        df.distinct()
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(versions))
        .where(F.col(versions) >= 2)
    )


def conflicting_product_rows(products: DataFrame) -> DataFrame:
    """Product ids with two or more versions in the product dimension."""
    return conflicting_keys(dim_products(products), "product_id")


def unmatched(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """Whole rows whose non-null ``column`` occurs in no row of ``others``."""
    known = rows.where(F.col(column).isNotNull())
    return known.join(_keys(others, column), column, "left_anti").select(*rows.columns)


def conflicting_rows(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows, with their ``copies``, of non-null keys that have more than one."""
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    several = versions.groupBy(key).agg(F.count("*").alias("versions")).where("versions > 1")
    return join_per_key(versions, several, key, "versions").select(*df.columns, "copies")


def failing_rows(raw: RawTables) -> list[tuple[str, str, DataFrame, Column]]:
    """Every key and reference check: table, check, whole failing rows and the aggregate that counts failures.

    Repeated and conflicting rows come once with their ``copies``.  Orders without items or
    customer and conflicting keys are counted by key, everything else by row.
    """
    rows, surplus = F.count("*"), F.sum(F.col("copies") - 1)
    by_order, by_customer, by_product = (F.count_distinct(c) for c in ("order_id", "customer_id", "product_id"))
    orders, items, customers, products = raw.orders, raw.items, raw.customers, raw.products
    return [
        ("market_orders", "null_key", orders.where("order_id IS NULL"), rows),
        ("market_orders", "duplicate_rows", duplicate_rows(orders), surplus),
        ("market_orders", "no_items", unmatched(orders, items, "order_id"), by_order),
        ("market_orders", "no_customer", unmatched(orders, customers, "customer_id"), by_customer),
        ("order_items", "null_key", items.where("order_id IS NULL"), rows),
        ("order_items", "duplicate_rows", duplicate_rows(items), surplus),
        ("order_items", "orphan_order", unmatched(items, orders, "order_id"), rows),
        ("order_items", "unknown_product", unmatched(items, products, "product_id"), rows),
        ("customers", "duplicate_rows", duplicate_rows(customers), surplus),
        ("customers", "conflicting_key", conflicting_rows(customers, "customer_id"), by_customer),
        ("products", "duplicate_rows", duplicate_rows(products), surplus),
        ("products", "conflicting_key", conflicting_rows(products, "product_id"), by_product),
        ("products", "null_category", products.where("product_category_name IS NULL"), rows),
    ]


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (order id, customer id) pairs whose customer id is null or has no customer row."""
    return (
        orders.join(_keys(customers, "customer_id"), "customer_id", "left_anti")
        .select("order_id", "customer_id")
        .distinct()
    )
