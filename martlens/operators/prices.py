"""Price changes of products as their sales show them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_CHANGE_EFFECT_SQL = """
WITH s AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, o.order_purchase_timestamp AS sold_at
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
), d AS (
  SELECT DISTINCT product_id, price, sold_at FROM s WHERE product_id IS NOT NULL AND price IS NOT NULL AND sold_at IS NOT NULL
), p AS (
  SELECT a.product_id, a.price, a.sold_at, MAX((b.sold_at, b.price)) AS earlier
  FROM d a JOIN d b ON a.product_id = b.product_id AND b.sold_at < a.sold_at AND b.price <> a.price GROUP BY ALL
)
SELECT s.*, p.earlier[2] AS previous_price, p.earlier[1] AS previous_sold_at
FROM s LEFT JOIN p ON s.product_id = p.product_id AND s.price = p.price AND s.sold_at = p.sold_at
"""


def _other(last: str, price: Column) -> Column:
    """The latest sale at another price than ``price``, from what is known of the sales so far.

    A column such as ``last`` holds the latest sale (the highest price, if there were several)
    and ``other``, the latest one whose price differs from that.  Any price differs from one of them.
    """
    at_last = F.struct(F.col(f"{last}.at").alias("at"), F.col(f"{last}.price").alias("price"))
    return F.when(F.col(last).isNull(), None).when(F.col(f"{last}.price") != price, at_last).otherwise(F.col(f"{last}.other"))


def _with_last(steps: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``steps`` (``at``, ``price``, ``other``) with ``last``, what is known after each of them, within ``keys``.

    A step at another price than the step before makes that one the latest other sale; until
    the next such step it stays so.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    before = F.lag(F.struct("at", "price")).over(window)
    changed = steps.withColumn("_other", F.coalesce("other", F.when(before["price"] != F.col("price"), before)))
    other = F.last("_other", ignorenulls=True).over(window)
    return changed.withColumn("last", F.struct("at", "price", other.alias("other"))).drop("_other")


def price_change_effect(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every sale with the last different price that its product sold at before, and when.

    Sales at an unchanged price in between are passed over, and so are other sales of the same
    moment.  Products are looked at month by month, and each month then learns what was known at
    the end of the months before, so a popular product is shared out among tasks.
    """
    sales = items.join(orders.select("order_id", F.col("order_purchase_timestamp").alias("sold_at")), "order_id").select(
        "order_id", "order_item_id", "product_id", "price", "sold_at"
    )
    known = sales.where("product_id IS NOT NULL AND price IS NOT NULL AND sold_at IS NOT NULL")
    # The two highest prices of each moment are all that later sales can need of it.
    moments = known.groupBy("product_id", F.trunc("sold_at", "month").alias("month"), F.col("sold_at").alias("at")).agg(
        F.max("price").alias("price"), F.min("price").alias("lowest"), F.collect_set("price").alias("prices")
    )
    second = F.array_max(F.array_remove("prices", F.col("price")))
    moments = moments.select(
        "product_id", "month", "at", "price",
        F.when(F.col("lowest") < F.col("price"), F.struct("at", second.alias("price"))).alias("other"),
    )
    inside = _with_last(moments, ["product_id", "month"], "at")
    months = inside.groupBy("product_id", "month").agg(F.max_by("last", "at").alias("end")).select("product_id", "month", "end.*")
    in_order = Window.partitionBy("product_id").orderBy("month")
    carried = _with_last(months, ["product_id"], "month").select("product_id", "month", F.lag("last").over(in_order).alias("carried"))
    earlier = F.lag("last").over(Window.partitionBy("product_id", "month").orderBy("at"))
    states = inside.select("product_id", "month", F.col("at").alias("sold_at"), earlier.alias("earlier")).join(carried, ["product_id", "month"])
    found = sales.join(states.drop("month"), ["product_id", "sold_at"], "left")
    previous = F.coalesce(_other("earlier", F.col("price")), _other("carried", F.col("price")))
    previous = F.when(F.col("price").isNotNull(), previous)
    return found.withColumn("_previous", previous).select(
        "order_id", "order_item_id", "product_id", "price", "sold_at",
        F.col("_previous.price").alias("previous_price"), F.col("_previous.at").alias("previous_sold_at"),
    )
