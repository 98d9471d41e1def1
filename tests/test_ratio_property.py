"""Property test: ``ratio`` equals exact decimal arithmetic rounded half away from zero."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlens.functions.expressions import ratio

CENTS = st.integers(min_value=0, max_value=10**12)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(CENTS, st.integers(min_value=1, max_value=10**12)), min_size=50, max_size=200))
def test_ratio_matches_exact_decimal(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(28,2), b decimal(28,2)")
    got = df.select(
        ratio(F.col("a"), F.col("b"), 2, scale=100).alias("pct"), ratio(F.col("a"), F.col("b"), 4).alias("frac")
    ).collect()
    for (a, b), row in zip(rows, got):
        assert row.pct == (100 * a / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.frac == (a / b).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
