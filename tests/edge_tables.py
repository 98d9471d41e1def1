"""A small hand-made marketplace whose results are worked out by hand.

All ids, persons and prices are made up for the tests.  Each order exercises
one rule: identical item lines, gap edges of the timing buckets, same-day
repeats, month boundaries, a cancelled order, an order without items, an
order without a customer row and an item without an order.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from martlens.sources.readers import RawTables
from martlens.sources.schemas import CUSTOMERS, MARKET_ORDERS, ORDER_ITEMS, PRODUCTS, SELLERS

# (order, person or None for no customer row, purchase time, status, [(product, price)])
ORDERS = [
    ("o01", "A", datetime(2021, 1, 1, 10), "delivered", [("p1", "10.00"), ("p1", "10.00")]),
    ("o02", "A", datetime(2021, 1, 8, 9), "delivered", [("p1", "10.00")]),
    ("o03", "A", datetime(2021, 1, 9, 9), "delivered", [("p2", "20.00")]),
    ("o04", "A", datetime(2021, 1, 31, 9), "delivered", [("p2", "20.00")]),
    ("o05", "A", datetime(2021, 2, 1, 9), "delivered", [("p3", "15.00")]),
    ("o06", "A", datetime(2021, 3, 2, 9), "delivered", [("p3", "15.00")]),
    ("o07", "A", datetime(2021, 3, 3, 9), "delivered", [("p4", "5.00")]),
    ("o08", "B", datetime(2021, 1, 15, 9), "delivered", [("p1", "30.00")]),
    ("o09", "B", datetime(2021, 1, 15, 18), "delivered", [("p2", "10.00")]),
    ("o10", "C", datetime(2021, 1, 31, 23, 59, 59), "delivered", [("p3", "20.00")]),
    ("o11", "C", datetime(2021, 2, 1, 0, 0, 1), "delivered", [("p9", "7.00")]),
    ("o12", "D", datetime(2021, 2, 10, 12), "canceled", [("p1", "100.00")]),
    ("o13", "E", datetime(2021, 4, 5, 12), "delivered", []),
    ("o14", None, datetime(2021, 3, 20, 12), "delivered", [("p4", "8.01")]),
]
ORPHAN_ITEM = ("o99", "p1", "999.00")
CATEGORIES = {"p1": "alpha", "p2": "beta", "p3": "gamma", "p4": None}


def order_rows(orders=ORDERS):
    return [(o, "c" + o[1:], status, ts, None, None, None, None) for o, _, ts, status, _ in orders]


def item_rows(orders=ORDERS, orphan=ORPHAN_ITEM):
    rows = []
    for o, _, _, _, items in orders:
        for n, (product, price) in enumerate(items, start=1):
            rows.append((o, n, product, "s1", None, Decimal(price), Decimal("1.00")))
    if orphan:
        rows.append((orphan[0], 1, orphan[1], "s1", None, Decimal(orphan[2]), Decimal("1.00")))
    return rows


def customer_rows(orders=ORDERS):
    return [("c" + o[1:], person, None, None, None) for o, person, _, _, _ in orders if person is not None]


def product_rows(categories=CATEGORIES):
    return [(p, c, None, None, None, None, None, None, None) for p, c in categories.items()]


def edge_tables(spark: SparkSession, orders=None, items=None, customers=None, products=None) -> RawTables:
    """The edge marketplace as raw tables; any table may be replaced by other rows."""
    return RawTables(
        orders=spark.createDataFrame(orders if orders is not None else order_rows(), MARKET_ORDERS),
        items=spark.createDataFrame(items if items is not None else item_rows(), ORDER_ITEMS),
        customers=spark.createDataFrame(customers if customers is not None else customer_rows(), CUSTOMERS),
        products=spark.createDataFrame(products if products is not None else product_rows(), PRODUCTS),
        sellers=spark.createDataFrame([("s1", None, None, None)], SELLERS),
    )
