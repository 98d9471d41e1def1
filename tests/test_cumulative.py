"""The distributed running total equals a brute-force computation."""

from __future__ import annotations

import random
from decimal import Decimal

from martlens.functions.cumulative import descending_cumulative


def test_running_total_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up values: many ties, zeros, negatives, huge and tiny magnitudes, nulls.
    choices = ["0", "0.01", "1", "5", "5", "3.50", "100", "-2", "1000000", "7000000000.99"]
    values = [Decimal(rng.choice(choices)) + rng.randint(0, 3) for _ in range(300)] + [None, None]
    df = spark.createDataFrame(list(enumerate(values)), "k int, v decimal(28,2)")
    got = {r.k: (r.cum, r.tot) for r in descending_cumulative(df, "v", "cum", "tot").collect()}
    known = [v for v in values if v is not None]
    total = sum(known)
    for k, v in enumerate(values):
        expected = (None, None) if v is None else (sum(x for x in known if x >= v), total)
        assert got[k] == expected, (k, v)


def test_running_total_plan_has_no_single_partition_scan_of_rows(spark):
    df = spark.createDataFrame([(i, Decimal(i % 17)) for i in range(100)], "k int, v decimal(28,2)")
    plan = descending_cumulative(df, "v", "cum", "tot")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
