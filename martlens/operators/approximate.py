"""Approximate metrics for very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and order-value
percentiles use Spark's mergeable quantile sketch (``percentile_approx``); both
aggregate partially on every executor and merge small sketches, so their cost
does not depend on how skewed the keys are.  Repeat-gap quantiles are read off
the gap histogram, whose size is bounded by the calendar, which makes them
exact at no extra cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.expressions import month_start
from martlens.operators.growth import REVENUE, order_totals
from martlens.operators.persons import PERSON, dated_person_orders, days_to_repeat

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# estimate within 5% with overwhelming probability.
DISTINCT_RSD = 0.01
# Accuracy of percentile sketches: rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
GAP_PROBABILITIES = (0.25, 0.5, 0.75, 0.9)
ORDER_VALUE_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_total_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct customer ids (orders) and distinct persons (customer rows), one pass."""
    ids = orders.select(F.col("customer_id").alias("cid"), F.lit(None).cast("string").alias("person"))
    persons = customers.select(F.lit(None).cast("string").alias("cid"), F.col(PERSON).alias("person"))
    return ids.unionByName(persons).agg(
        F.approx_count_distinct("cid", DISTINCT_RSD).alias("customer_ids"),
        F.approx_count_distinct("person", DISTINCT_RSD).alias("persons"),
    )


def approx_monthly_active_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct persons with a purchase per calendar month (first day)."""
    return (
        dated_person_orders(orders, customers)
        .groupBy(month_start(F.col("purchase_date")).alias("month"))
        .agg(F.approx_count_distinct(PERSON, DISTINCT_RSD).alias("active_persons"))
        .orderBy("month")
    )


def _rows_per_probability(values: F.Column, probabilities, value_name: str) -> list[F.Column]:
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probabilities]).alias("p"), values.alias("v"))
    return [F.inline(pairs).alias("p", value_name)]


def approx_repeat_gap_quantiles(
    orders: DataFrame, customers: DataFrame, probabilities=GAP_PROBABILITIES
) -> DataFrame:
    """Quantiles of days from first purchase to later-day purchases, one row per probability.

    The value for ``p`` is the smallest gap whose cumulative count reaches
    ``p`` times the number of repeats (rank ``ceil(p * n)``).
    """
    hist = days_to_repeat(orders, customers)
    ordered = Window.orderBy("days_to_repeat").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = hist.select(
        "days_to_repeat",
        F.sum("repeat_order_count").over(ordered).alias("running"),
        F.sum("repeat_order_count").over(Window.partitionBy()).alias("population"),
    )
    picks = [
        F.min(F.when(F.col("running") >= F.lit(p) * F.col("population"), F.col("days_to_repeat"))) for p in probabilities
    ]
    stacked = cumulative.agg(F.array(*picks).alias("values")).where(F.size("values") > 0)
    return (
        stacked.select(*_rows_per_probability(F.col("values"), probabilities, "gap_days"))
        .where(F.col("gap_days").isNotNull())
        .select(F.col("p").cast("double"), F.col("gap_days").cast("int"))
        .orderBy("p")
    )


def approx_order_value_quantiles(fact: DataFrame, probabilities=ORDER_VALUE_PROBABILITIES) -> DataFrame:
    """Approximate percentiles of order value over orders in the fact, taken from the population."""
    values = order_totals(fact).where(F.col("order_value").isNotNull())
    sketch = values.agg(
        F.percentile_approx("order_value", list(probabilities), PERCENTILE_ACCURACY).alias("values")
    ).where(F.col("values").isNotNull())
    return (
        sketch.select(*_rows_per_probability(F.col("values"), probabilities, "order_value"))
        .select(F.col("p").cast("double"), F.col("order_value").cast(REVENUE))
        .orderBy("p")
    )
