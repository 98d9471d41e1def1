"""One row per key: repeats dropped, conflicting rows decided, and what was set aside."""

from __future__ import annotations

from functools import reduce
from operator import add, and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.sources.lake import stored

# Tables with a key that no two rows should share.
KEYS = {
    "market_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
}


def one_row_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the fewest nulls for each key without nulls; among equals, the one that sorts last.

    Rows sort by their columns in order, nulls first.  The choice is a maximum, so rows of a key
    that repeats very often are reduced before they are shuffled.
    """
    nulls = reduce(add, [F.col(c).isNull().cast("int") for c in rows.columns])
    keyed = rows.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    best = F.max(F.struct((-nulls).alias("_filled"), *[c for c in rows.columns if c not in keys])).alias("_best")
    return keyed.groupBy(*keys).agg(best).select(*[c if c in keys else f"_best.{c}" for c in rows.columns])


def conflicting_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys without nulls that have different rows, told apart by a 64-bit hash of all columns."""
    version = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])  # the hash itself skips nulls
    versions = rows.where(reduce(and_, [F.col(k).isNotNull() for k in keys])).groupBy(*keys)
    return versions.agg(F.min(version).alias("_least"), F.max(version).alias("_most")).where("_least < _most").select(*keys)


def set_aside(rows: DataFrame, cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """The different rows of a table that ``one_row_per_key`` left out, with ``reason``.

    The conflicting keys are stored first: where they are few, Spark broadcasts them, and only
    their rows are compared.
    """
    conflicts = stored(conflicting_keys(rows, keys), "conflicting-keys")
    versions, kept = (t.join(conflicts, keys, "left_semi").select(*rows.columns) for t in (rows, cleaned))
    without_key = rows.where(reduce(or_, [F.col(k).isNull() for k in keys])).distinct()
    return without_key.withColumn("reason", F.lit("null_key")).unionByName(
        versions.subtract(kept).withColumn("reason", F.lit("conflicting_key"))
    )
