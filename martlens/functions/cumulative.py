"""Distributed descending running totals with ``RANGE`` tie semantics.

A Pareto curve needs, for every row, the sum of the values of all rows whose
value is at least its own.  A plain ``sum().over(Window.orderBy(...))`` moves
every row into one task.  Here the work is spread out instead:

1. rows with equal values collapse to one row per distinct value, so ties
   share one cumulative value and a hot value cannot skew a task;
2. each distinct value gets a magnitude bucket, a key that never increases as
   the value grows; the number of buckets is bounded by the numeric range of
   the column, not by the data (a few thousand at most);
3. per-bucket totals are prefix-summed over that bounded table and broadcast
   back; within a bucket a windowed running sum finishes the job.

Only the bucket table is broadcast, and its size bound follows from the type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the value.  Larger values give smaller buckets.
BUCKETS_PER_OCTAVE = 16
_ZERO_KEY = 10_000_000
_NEGATIVE_BASE = 20_000_000


def _bucket_key(value):
    """Sort key that never increases as ``value`` grows (descending order of values).

    Decimal-to-double conversion is monotone and Java's logarithm is
    semi-monotonic by specification, so ``floor(log2(v) * 16)`` never
    decreases as ``v`` grows: equal values share a bucket and a larger value
    never lands in a later bucket than a smaller one.
    """
    magnitude = F.floor(F.log2(F.abs(value.cast("double"))) * BUCKETS_PER_OCTAVE)
    return (
        F.when(value > 0, -magnitude)
        .when(value == 0, F.lit(_ZERO_KEY))
        .otherwise(F.lit(_NEGATIVE_BASE) + magnitude)
        .cast("long")
    )


def descending_cumulative(df: DataFrame, value: str, cumulative: str, total: str) -> DataFrame:
    """Add ``cumulative`` (sum of ``value`` over rows with a value at least this row's)
    and ``total`` (sum of all non-null values) to every row of ``df``.

    Rows with a null value get null in both columns and add nothing to others.
    """
    ties = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.sum(value).alias("_tie_sum"))
        .withColumn("_bucket", _bucket_key(F.col(value)))
    )
    bucket_totals = ties.groupBy("_bucket").agg(F.sum("_tie_sum").alias("_bucket_sum"))
    ordered = Window.orderBy("_bucket")
    offsets = bucket_totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_sum").over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_bucket_sum").over(Window.partitionBy()).alias("_grand_total"),
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(value).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = (
        ties.join(F.broadcast(offsets), "_bucket")
        .select(
            F.col(value).alias("_value"),
            (F.col("_offset") + F.sum("_tie_sum").over(within)).alias(cumulative),
            F.col("_grand_total").alias(total),
        )
    )
    return df.join(running, on=F.col(value) == F.col("_value"), how="left").drop("_value")
