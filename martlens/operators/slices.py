"""Distinct buyers in any slice of month, state and category, from stored sketches.

Distinct counts don't add up: a person who buys in two months is still one person.  Sketches
do: those of two slices merge into the sketch of both.  So one small sketch per month, state
and category is all that a dashboard needs to answer any subtotal, without the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import month_start
from martlens.operators.persons import PERSON

SLICES = ("month", "customer_state", "category")
# A sketch has 2**12 registers of a byte at most; the standard error of its count is 1.6 %.
SKETCH_BITS = 12


def sliced_buyers(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``month, customer_state, category`` and the person of every sale that has a known person and product.

    Rows may repeat; each version of a product or customer record counts.
    """
    sales = items.select("order_id", "product_id").join(
        orders.select("order_id", "customer_id", month_start(F.col("order_purchase_timestamp")).alias("month")), "order_id"
    )
    buyers = customers.where(F.col(PERSON).isNotNull()).select("customer_id", "customer_state", PERSON)
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    return sales.join(buyers, "customer_id").join(categories, "product_id").select(*SLICES, PERSON)


def person_sketches(buyers: DataFrame) -> DataFrame:
    """One mergeable ``sketch`` of the distinct persons for each month, state and category."""
    return buyers.groupBy(*SLICES).agg(F.hll_sketch_agg(PERSON, F.lit(SKETCH_BITS)).alias("sketch"))


def persons_in_slices(sketches: DataFrame) -> DataFrame:
    """Estimated distinct ``persons`` for every combination of slicing columns and their values.

    ``by_month``, ``by_state`` and ``by_category`` say which columns a row is sliced by; the others are null.
    """
    chosen = [(F.grouping(column) == 0).alias(name) for column, name in zip(SLICES, ("by_month", "by_state", "by_category"))]
    merged = sketches.cube(*SLICES).agg(*chosen, F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("persons"))
    # Without any sales there is no slice either, not even the one of everything.
    return merged.where("persons > 0").select("by_month", "by_state", "by_category", *SLICES, "persons")
