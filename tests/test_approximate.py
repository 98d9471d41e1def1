"""Approximate metrics stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from martlens.operators import approximate, growth, model, persons
from martlens.sources.readers import load_raw_tables
from tests.conftest import table_dir


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def raw(spark, request):
    return load_raw_tables(spark, table_dir(request.param))


def test_distinct_estimates_within_five_percent(raw):
    est = approximate.approx_total_customers(raw.orders, raw.customers).first()
    exact_ids = growth.total_customers(raw.orders).first()[0]
    exact_persons = raw.customers.select("customer_unique_id").where("customer_unique_id IS NOT NULL").distinct().count()
    assert abs(est.customer_ids - exact_ids) <= 0.05 * exact_ids
    assert abs(est.persons - exact_persons) <= 0.05 * exact_persons


def test_monthly_active_estimates(raw):
    exact = dict(persons.monthly_active_persons(raw.orders, raw.customers).collect())
    est = dict(approximate.approx_monthly_active_persons(raw.orders, raw.customers).collect())
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def _rank_ok(population, value, p):
    n = len(population)
    target = p * n
    lo = sum(1 for v in population if v < value) + 1
    hi = sum(1 for v in population if v <= value)
    return value in population and (lo - 0.01 * n <= target <= hi + 0.01 * n or lo <= math.ceil(target) <= hi)


def test_gap_quantiles_rank_error(raw):
    gaps = []
    for gap, count in persons.days_to_repeat(raw.orders, raw.customers).collect():
        gaps.extend([gap] * count)
    rows = approximate.approx_repeat_gap_quantiles(raw.orders, raw.customers).collect()
    assert [r.p for r in rows] == [0.25, 0.5, 0.75, 0.9]
    for r in rows:
        assert _rank_ok(gaps, r.gap_days, r.p)


def test_order_value_quantiles_rank_error(raw):
    fact = model.fact_order_items(raw.items, raw.orders)
    values = [r[0] for r in growth.order_totals(fact).where("order_value IS NOT NULL").select("order_value").collect()]
    rows = approximate.approx_order_value_quantiles(fact).collect()
    assert [r.p for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(values, r.order_value, r.p)
