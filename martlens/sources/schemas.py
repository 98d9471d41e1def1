"""Declared schemas of the raw marketplace tables and of the star schema.

Every field is nullable and no key is enforced: the raw layer keeps repeated
rows, null keys and orphans exactly as they land.  Text columns carry their
declared maximum length in field metadata (``max_length``); Spark's readers do
not enforce it, so it documents the source contract.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _text(name: str, max_length: int) -> StructField:
    return StructField(name, StringType(), True, {"max_length": max_length})


def _field(name: str, data_type) -> StructField:
    return StructField(name, data_type, True)


MARKET_ORDERS = StructType(
    [
        _text("order_id", 50),
        _text("customer_id", 50),
        _text("order_status", 30),
        _field("order_purchase_timestamp", TimestampNTZType()),
        _field("order_approved_at", TimestampNTZType()),
        _field("order_delivered_carrier_date", TimestampNTZType()),
        _field("order_delivered_customer_date", TimestampNTZType()),
        _field("order_estimated_delivery_date", TimestampNTZType()),
    ]
)

ORDER_ITEMS = StructType(
    [
        _text("order_id", 50),
        _field("order_item_id", IntegerType()),
        _text("product_id", 50),
        _text("seller_id", 50),
        _field("shipping_limit_date", TimestampNTZType()),
        _field("price", MONEY),
        _field("freight_value", MONEY),
    ]
)

CUSTOMERS = StructType(
    [
        _text("customer_id", 50),
        _text("customer_unique_id", 50),
        _field("customer_zip_code_prefix", IntegerType()),
        _text("customer_city", 100),
        _text("customer_state", 10),
    ]
)

PRODUCTS = StructType(
    [
        _text("product_id", 50),
        _text("product_category_name", 100),
        _field("product_name_length", IntegerType()),
        _field("product_description_length", IntegerType()),
        _field("product_photos_qty", IntegerType()),
        _field("product_weight_g", IntegerType()),
        _field("product_length_cm", IntegerType()),
        _field("product_height_cm", IntegerType()),
        _field("product_width_cm", IntegerType()),
    ]
)

SELLERS = StructType(
    [
        _text("seller_id", 50),
        _field("seller_zip_code_prefix", IntegerType()),
        _text("seller_city", 100),
        _text("seller_state", 10),
    ]
)

# Raw input name -> declared schema, in load order.
RAW_SCHEMAS: dict[str, StructType] = {
    "market_orders": MARKET_ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
}

# Rows that land after the first load, with the time of their delivery.
_LANDED_AT = _field("landed_at", TimestampNTZType())
ARRIVAL_SCHEMAS: dict[str, StructType] = {
    "order_arrivals": StructType([_LANDED_AT, *MARKET_ORDERS.fields]),
    "item_arrivals": StructType([_LANDED_AT, *ORDER_ITEMS.fields]),
}

# What visitors do, as it is logged.
EVENTS = StructType(
    [
        _field("event_id", LongType()),
        _field("ts", TimestampNTZType()),
        _field("user_id", LongType()),
        _text("event_type", 50),
    ]
)

TABLE_SCHEMAS: dict[str, StructType] = {**RAW_SCHEMAS, **ARRIVAL_SCHEMAS, "events": EVENTS}

FACT_ORDER_ITEMS = StructType(
    [
        _text("order_id", 50),
        _text("product_id", 50),
        _text("seller_id", 50),
        _text("customer_id", 50),
        _field("order_date", DateType()),
        _field("item_revenue", MONEY),
        _field("freight_value", MONEY),
    ]
)

DIM_CUSTOMERS_COLUMNS = ("customer_id", "customer_unique_id", "customer_city", "customer_state")
DIM_PRODUCTS_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
DIM_SELLERS_COLUMNS = ("seller_id", "seller_city", "seller_state")
