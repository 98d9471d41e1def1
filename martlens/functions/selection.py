"""Exact percentiles of large groups, without sorting or gathering a group.

A percentile is a value at a known rank.  Values are whole numbers, so each is a path of
digits.  A first histogram counts, per group, the values by their leading digit and shows
which one holds the rank; the next histogram counts only values with that digit by the one
after it, and so on.  Each pass is an ordinary aggregation that combines on the map side, and
no task sees more than ``2**DIGIT_BITS`` counts of a group, however many values it has.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.sources.lake import stored

DIGIT_BITS = 16


def exact_percentiles(
    rows: DataFrame, groups: list[str], value: str, percentiles: dict[str, float], digit_bits: int = DIGIT_BITS
) -> DataFrame:
    """``groups``, ``n`` and one double per entry of ``percentiles``, for the ``bigint`` column ``value``.

    With n values in ascending order, percentile p is the value at position 1 + p * (n - 1),
    interpolated between its neighbours.  Null values play no part; null is a group of its own.
    """
    ranks = []
    for name, p in percentiles.items():
        position = F.lit(float(p)) * (F.col("n") - 1)
        ranks += [(name, F.floor(position), 1 - position % 1), (name, F.ceil(position), position % 1)]
    return _weighted_values(rows, groups, value, ranks, digit_bits)


def exact_quantile_starts(rows: DataFrame, groups: list[str], value: str, parts: int) -> DataFrame:
    """``groups``, ``n`` and ``q1`` to ``q<parts - 1>``: with n values in ascending order, ``qK`` is number ceil(n * K / parts).

    These are values that occur, never means of two; as doubles they are exact up to 2**53.
    """
    ranks = [(f"q{k}", F.expr(f"(n * {k} + {parts - 1}) div {parts} - 1"), F.lit(1.0)) for k in range(1, parts)]
    return _weighted_values(rows, groups, value, ranks, DIGIT_BITS)


def _weighted_values(
    rows: DataFrame, groups: list[str], value: str, ranks: list[tuple[str, Column, Column]], digit_bits: int
) -> DataFrame:
    """For each name in ``ranks``, the sum of the values at its ranks (from 0), each times its share."""
    values = stored(rows.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_value")), "percentile-values")
    span = values.agg(F.min("_value").alias("low"), F.max("_value").alias("high")).first()
    low, high = (0, 0) if span["low"] is None else (span["low"], span["high"])
    digits = max(1, -(-(high - low).bit_length() // digit_bits))
    values = values.withColumn("_value", F.col("_value") - F.lit(low))

    # One target per group and rank: the digits known so far, and the rank among values that share them.
    sizes = values.groupBy(*groups).agg(F.count("*").alias("n"))
    wanted = [F.struct(F.lit(name).alias("name"), rank.alias("rank"), share.alias("share")) for name, rank, share in ranks]
    targets = sizes.select(*groups, "n", F.explode(F.array(*wanted)).alias("_t")).select(
        *groups, "n", "_t.*", F.lit(0).cast("bigint").alias("_path")
    )
    for digit in reversed(range(digits)):
        shift = digit * digit_bits
        paths = targets.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_path").alias("_wanted")).distinct()
        same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
        on_path = reduce(and_, same, F.shiftright("_value", shift + digit_bits) == F.col("_wanted"))
        held = values if digit == digits - 1 else values.join(paths, on_path, "left_semi")
        cells = held.groupBy(*groups, F.shiftright("_value", shift).alias("_cell")).agg(F.count("*").alias("_count"))
        parent = F.shiftright("_cell", digit_bits)
        before = F.sum("_count").over(Window.partitionBy(*groups, parent).orderBy("_cell")) - F.col("_count")
        cells = cells.select(*[F.col(g).alias(f"_{g}") for g in groups], "_cell", parent.alias("_parent"), "_count", before.alias("_before"))
        inside = (F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_count"))
        found = targets.join(cells, reduce(and_, same, F.col("_path") == F.col("_parent")) & inside)
        targets = stored(
            found.select(*groups, "n", "name", "share", (F.col("rank") - F.col("_before")).alias("rank"), F.col("_cell").alias("_path")),
            "percentile-targets",
        )
    names = dict.fromkeys(name for name, _, _ in ranks)
    columns = [F.sum(F.when(F.col("name") == name, F.col("share") * (F.col("_path") + F.lit(low)))).alias(name) for name in names]
    return targets.groupBy(*groups).agg(F.first("n").alias("n"), *columns)
