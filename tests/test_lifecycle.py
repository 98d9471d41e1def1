"""Percentiles, open orders and price changes on small made-up tables worked out by hand."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from martlens.functions.selection import exact_percentiles
from martlens.operators.lifecycle import order_status_funnel, seller_open_orders
from martlens.operators.prices import price_change_effect
from martlens.operators.profiling import preview_fact
from martlens.sources.schemas import MARKET_ORDERS, ORDER_ITEMS

START = datetime(2022, 1, 31, 12)


def hour(n):
    return None if n is None else START + timedelta(hours=n)


def orders(spark, rows):
    """Orders from (id, purchased, approved, shipped, delivered) in hours."""
    return spark.createDataFrame([(i, "c", "delivered", *map(hour, times), None) for i, *times in rows], MARKET_ORDERS)


def items(spark, rows):
    """Item lines from (order, product, seller, price)."""
    lines = [(o, 1, p, s, None, None if price is None else Decimal(price), None) for o, p, s, price in rows]
    return spark.createDataFrame(lines, ORDER_ITEMS)


@pytest.mark.parametrize("digit_bits", [1, 5, 16])
def test_percentiles_of_skewed_groups_are_exact(spark, digit_bits):
    rng = random.Random(digit_bits)
    rows = [("hot", rng.choice([rng.randrange(-300, 300), 7])) for _ in range(2000)] + [("one", -5), (None, 2**40), (None, 1), ("none", None)]
    groups = {}
    for group, value in rows:
        groups.setdefault(group, []).append(value)
    found = exact_percentiles(spark.createDataFrame(rows, "g string, v bigint"), ["g"], "v", {"low": 0.0, "mid": 0.5, "p90": 0.9, "top": 1.0}, digit_bits)
    assert {r.g: (r.n, r.low, r.mid, r.p90, r.top) for r in found.collect()} == {
        g: (len(v), *(pytest.approx(np.percentile(v, p)) for p in (0, 50, 90, 100))) for g, v in groups.items() if g != "none"
    }
    assert exact_percentiles(spark.createDataFrame([], "g string, v bigint"), ["g"], "v", {"mid": 0.5}).count() == 0


def test_funnel_fills_steps_that_were_skipped(spark):
    rows = [("a", 0, 24, 72, None), ("a", 5, None, None, 96), ("b", 0, None, None, 48), ("c", 24, 12, None, None), (None, 0, 1, 2, 3)]
    found = {(str(r.month), r.step): (r.orders, r.median_days) for r in order_status_funnel(orders(spark, rows)).collect()}
    assert found == {
        ("2022-01-01", "created"): (2, None), ("2022-01-01", "approved"): (2, 1.0), ("2022-01-01", "shipped"): (2, 2.0),
        ("2022-01-01", "delivered"): (2, 1.0), ("2022-02-01", "created"): (1, None), ("2022-02-01", "approved"): (1, -0.5),
        ("2022-02-01", "shipped"): (0, None), ("2022-02-01", "delivered"): (0, None),
    }


def test_open_orders_carry_over_days(spark):
    times = [("a", 0, 0, 0, 100), ("b", 0, 0, 30, 60), ("c", 0, 0, 60, 90), ("d", 0, 0, 61, 62), ("e", 0, 0, 9, 9), ("f", 0, 0, 9, None)]
    lines = [(o, "p", "s", "1.00") for o in "aabbcdefx"] + [("a", "p", "t", "1.00"), ("e", "p", "u", "1.00"), ("a", "p", None, "1.00")]
    found = seller_open_orders(orders(spark, times), items(spark, lines)).collect()
    # c is handed over as b is delivered, so three are open only once d joins a and c.
    assert sorted(map(tuple, found)) == [("s", 3, hour(61)), ("t", 1, hour(0))]


def test_previous_price_skips_unchanged_sales(spark):
    month = 24 * 31
    times = {"a": 0, "b": 1, "c": 2, "d": month, "e": 2 * month, "f": 2 * month + 1, "g": None}
    sold = [("a", "5"), ("b", "7"), ("b", "6"), ("b", "7"), ("c", "7"), ("d", "7"), ("e", "7"), ("f", "8"), ("f", None), ("g", "9")]
    lines = [(o, "p", "s", price) for o, price in sold] + [("f", None, "s", "1"), ("f", "q", "s", "1"), ("x", "p", "s", "3")]
    found = price_change_effect(orders(spark, [(o, t, None, None, None) for o, t in times.items()]), items(spark, lines)).collect()
    previous = sorted(((r.order_id, r.product_id, r.price, r.previous_price, r.previous_sold_at) for r in found), key=str)
    wanted = {"a": None, "b": ("5", 0), "c": ("6", 1), "d": ("6", 1), "e": ("6", 1), "f": ("7", 2 * month), "g": None}
    assert previous == sorted(
        (
            (o, p, None if price is None else Decimal(price), *((Decimal(wanted[o][0]), hour(wanted[o][1])) if wanted[o] and price and p == "p" else (None, None)))
            for o, p, _, price in lines if o != "x"
        ),
        key=str,
    )


@pytest.mark.parametrize("lines", [1, 4, 1000])
def test_fact_preview_looks_on_until_lines_match(spark, lines):
    sold = [(f"x{i}", "p", "s", "1") for i in range(30)] + [("a", "p", "s", "2")] * 3
    known = orders(spark, [("a", 0, None, None, None), ("a", 1, None, None, None)])
    assert {tuple(r)[0] for r in preview_fact(known, items(spark, sold), 5, lines).collect()} == {"a"}
    assert preview_fact(known, items(spark, sold), 5, lines).count() == 5
    assert preview_fact(known, items(spark, sold[:30]), 5, lines).count() == 0
