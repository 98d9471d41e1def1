"""Lifecycle of orders: how long steps take, and how many orders are under way at once.

An order is a non-null ``order_id``.  Its rows may repeat or differ, so each of its times is
the earliest one that is not null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.expressions import micros_between, month_start
from martlens.functions.selection import exact_percentiles

PURCHASED, APPROVED = "order_purchase_timestamp", "order_approved_at"
SHIPPED, DELIVERED = "order_delivered_carrier_date", "order_delivered_customer_date"
# Steps of an order and the time that each is known by.
STEPS = {"created": PURCHASED, "approved": APPROVED, "shipped": SHIPPED, "delivered": DELIVERED}

DAY_MICROS = 86_400_000_000

ORDER_TIMES_SQL = f"""
SELECT order_id, {", ".join(f"MIN({time}) AS {step}" for step, time in STEPS.items())}
FROM market_orders WHERE order_id IS NOT NULL GROUP BY order_id
"""

DELIVERY_TIME_PERCENTILES_SQL = f"""
WITH t AS ({ORDER_TIMES_SQL}),
s AS (
  SELECT DISTINCT i.order_id, s.seller_state FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
), d AS (
  SELECT s.seller_state, date_diff('microsecond', t.created, t.delivered) / {DAY_MICROS}.0 AS days
  FROM s JOIN t ON s.order_id = t.order_id WHERE t.created IS NOT NULL AND t.delivered IS NOT NULL
)
SELECT seller_state, COUNT(*) AS orders, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM d GROUP BY seller_state
"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH t AS (SELECT *, CAST(date_trunc('month', created) AS DATE) AS month FROM ({ORDER_TIMES_SQL})),
steps AS (
  SELECT month, 'created' AS step, TRUE AS reached, NULL::BIGINT AS micros FROM t
  UNION ALL SELECT month, 'approved', COALESCE(approved, shipped, delivered) IS NOT NULL, date_diff('microsecond', created, approved) FROM t
  UNION ALL SELECT month, 'shipped', COALESCE(shipped, delivered) IS NOT NULL, date_diff('microsecond', approved, shipped) FROM t
  UNION ALL SELECT month, 'delivered', delivered IS NOT NULL, date_diff('microsecond', shipped, delivered) FROM t
)
SELECT month, step, COUNT(*) FILTER (reached) AS orders, quantile_cont(micros / {DAY_MICROS}.0, 0.5) AS median_days
FROM steps GROUP BY month, step
"""

SELLER_OPEN_ORDERS_SQL = f"""
WITH t AS (SELECT order_id, shipped, delivered FROM ({ORDER_TIMES_SQL}) WHERE shipped < delivered),
o AS (SELECT DISTINCT i.seller_id, t.* FROM order_items i JOIN t ON i.order_id = t.order_id WHERE i.seller_id IS NOT NULL),
e AS (
  SELECT seller_id, moment, SUM(change) AS change
  FROM (SELECT seller_id, shipped AS moment, 1 AS change FROM o UNION ALL SELECT seller_id, delivered, -1 FROM o) GROUP BY ALL
), n AS (SELECT seller_id, moment, SUM(change) OVER (PARTITION BY seller_id ORDER BY moment) AS in_transit FROM e),
m AS (SELECT seller_id, MAX(in_transit) AS most FROM n GROUP BY seller_id)
SELECT n.seller_id, CAST(most AS BIGINT) AS most_open_orders, MIN(moment) AS reached_at
FROM n JOIN m ON n.seller_id = m.seller_id AND in_transit = most GROUP BY ALL
"""


def order_times(orders: DataFrame) -> DataFrame:
    """``order_id`` and the time of each step, one row per order."""
    earliest = [F.min(time).alias(step) for step, time in STEPS.items()]
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*earliest)


def delivery_time_percentiles(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Median and 90th percentile of days from purchase to delivery, by the state orders are sent from.

    An order counts once in each state that one of its sellers is known in; orders that lack
    either time are left out.
    """
    # Raw tables meet first and are deduplicated after, so adaptive execution can split a large seller.
    states = items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id")
    states = states.select("order_id", "seller_state").distinct()
    days = order_times(orders).join(states, "order_id").select(
        "seller_state", micros_between(F.col("created"), F.col("delivered")).alias("micros")
    )
    found = exact_percentiles(days, ["seller_state"], "micros", {"median": 0.5, "p90": 0.9})
    return found.select(
        "seller_state",
        F.col("n").alias("orders"),
        (F.col("median") / DAY_MICROS).alias("median_days"),
        (F.col("p90") / DAY_MICROS).alias("p90_days"),
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders of each purchase month that reached each step, and the median days since the step before.

    An order has reached a step if the time of that step or of a later one is known.
    """
    names = list(STEPS)
    steps = []
    for i, step in enumerate(names):
        reached = F.lit(True) if i == 0 else F.coalesce(*names[i:]).isNotNull()
        micros = F.lit(None).cast("bigint") if i == 0 else micros_between(F.col(names[i - 1]), F.col(step))
        steps.append(F.struct(F.lit(step).alias("step"), reached.alias("reached"), micros.alias("micros")))
    times = order_times(orders).select(month_start(F.col("created")).alias("month"), F.explode(F.array(*steps)).alias("s"))
    rows = times.select("month", "s.*")
    counts = rows.groupBy("month", "step").agg(F.count_if("reached").alias("orders"))
    medians = exact_percentiles(rows, ["month", "step"], "micros", {"median": 0.5}).select(
        F.col("month").alias("_month"), F.col("step").alias("_step"), (F.col("median") / DAY_MICROS).alias("median_days")
    )
    same = F.col("month").eqNullSafe(F.col("_month")) & (F.col("step") == F.col("_step"))
    return counts.join(medians, same, "left").select("month", "step", "orders", "median_days")


def seller_open_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The most orders that each seller had in transit at one moment, and the first such moment.

    Handing over opens an order and delivery closes it, so the number open is a running sum of
    changes in time order.  Sums are taken within days; what was open at a day's start is carried
    over from a small table of daily sums.  So a large seller spreads over as many tasks as days.
    """
    times = order_times(orders).where(F.col("shipped") < F.col("delivered")).select("order_id", "shipped", "delivered")
    of_seller = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    change = F.explode(
        F.array(
            F.struct(F.col("shipped").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("delivered").alias("at"), F.lit(-1).alias("change")),
        )
    )
    changes = (
        of_seller.join(times, "order_id")
        .select("seller_id", change.alias("c"))
        .groupBy("seller_id", F.to_date("c.at").alias("day"), F.col("c.at").alias("at"))
        .agg(F.sum("c.change").alias("change"))
    )
    in_order = Window.partitionBy("seller_id").orderBy("day")
    days = changes.groupBy("seller_id", "day").agg(F.sum("change").alias("total"))
    days = days.select("seller_id", "day", (F.sum("total").over(in_order) - F.col("total")).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("seller_id", "day").orderBy("at"))
    running = changes.withColumn("within", within).join(days, ["seller_id", "day"])
    running = running.select("seller_id", "at", (F.col("carried") + F.col("within")).alias("open"))
    return running.groupBy("seller_id").agg(
        F.max("open").alias("most_open_orders"), F.min_by("at", F.struct(-F.col("open"), F.col("at"))).alias("reached_at")
    )
