"""Paths of categories and influence of sellers against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from martlens.plans import jobs
from tests.compare import duckdb_over
from tests.conftest import table_dir

PURCHASES = """
SELECT DISTINCT c.customer_unique_id, CAST(o.order_purchase_timestamp AS DATE), {what}
FROM order_items i JOIN market_orders o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON i.product_id = p.product_id
WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL AND {what} IS NOT NULL
"""
TABLES = pytest.mark.parametrize("tables", ["sf0.001", "odd"])


def dates_of_persons(source, what):
    """For every person, what they bought on each date, in date order."""
    persons = defaultdict(lambda: defaultdict(set))
    for person, date, value in duckdb_over(source).sql(PURCHASES.format(what=what)).fetchall():
        persons[person][date].add(value)
    return {person: [dates[d] for d in sorted(dates)] for person, dates in persons.items()}


def follows(dates, path):
    at = 0
    for day in dates:
        at += at < len(path) and path[at] in day
    return at == len(path)


@TABLES
def test_common_paths_are_complete(spark, tables):
    source = table_dir(tables)
    regulars = [dates for dates in dates_of_persons(source, "p.product_category_name").values() if len(dates) > 1]
    least = max(2, -(-len(regulars) // 100))
    categories = sorted({c for dates in regulars for day in dates for c in day})
    wanted, longest = {}, [()]
    while longest:
        counts = {(*path, c): sum(follows(dates, (*path, c)) for dates in regulars) for path in longest for c in categories}
        longest = [path for path, n in counts.items() if n >= least]
        wanted.update({path: counts[path] for path in longest if len(path) > 1})
    found = jobs.category_sequences(spark, source).collect()
    assert wanted and {tuple(r.path): r.persons for r in found} == wanted
    share = lambda n: (Decimal(100 * n) / len(regulars)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert all(r.share_perc == share(r.persons) for r in found)


@TABLES
def test_influence_solves_its_equations(spark, tables):
    source = table_dir(tables)
    weights = Counter()
    for dates in dates_of_persons(source, "i.seller_id").values():
        weights.update({(a, b) for day, after in zip(dates, dates[1:]) for a in day for b in after if a != b})
    sellers = sorted({s for pair in weights for s in pair})
    place, size = {s: i for i, s in enumerate(sellers)}, len(sellers)
    w = np.zeros((size, size))
    for (a, b), n in weights.items():
        w[place[a], place[b]] = n
    received = w.sum(axis=0)
    spread = np.where(received > 0, w / np.maximum(received, 1), 1 / size)
    wanted = np.linalg.solve(np.eye(size) - 0.85 * spread, np.full(size, 0.15 / size))
    found = jobs.seller_influence(spark, source).collect()
    assert [r.influence for r in found] == sorted((r.influence for r in found), reverse=True)
    assert {r.seller_id: r.passed_on for r in found} == dict(zip(sellers, w.sum(axis=1)))
    assert all(r.influence == pytest.approx(wanted[place[r.seller_id]], rel=1e-3) for r in found)
    assert sum(r.influence for r in found) == pytest.approx(1)
