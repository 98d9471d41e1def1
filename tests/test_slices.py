"""Distinct buyers by slice against exact counts."""

from __future__ import annotations

import pytest

from martlens.operators.slices import person_sketches, persons_in_slices
from martlens.plans.slices import persons_by_any_slice, stored_persons_by_slice
from tests.compare import duckdb_over
from tests.conftest import table_dir

EXACT_SQL = """
SELECT GROUPING(month) = 0, GROUPING(customer_state) = 0, GROUPING(category) = 0, month, customer_state, category,
       COUNT(DISTINCT person)
FROM (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, c.customer_state,
         p.product_category_name AS category, c.customer_unique_id AS person
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
  JOIN products p ON i.product_id = p.product_id WHERE c.customer_unique_id IS NOT NULL
) GROUP BY CUBE (month, customer_state, category)
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_estimates_are_near_exact_counts(spark, tables, scratch_dir):
    source = table_dir(tables)
    exact = {row[:6]: row[6] for row in duckdb_over(source).sql(EXACT_SQL).fetchall()}
    found = {tuple(row)[:6]: row.persons for row in persons_by_any_slice(spark, source, scratch_dir).collect()}
    assert found.keys() == exact.keys()
    off = [abs(found[key] - n) / max(1, 0.05 * n) for key, n in exact.items()]
    assert max(off) <= 2 and sum(o <= 1 for o in off) >= 0.95 * len(off)
    assert {tuple(r)[:6]: r.persons for r in stored_persons_by_slice(spark, source, scratch_dir).collect()} == found


def test_a_table_without_sales_has_no_slices(spark):
    buyers = spark.createDataFrame([], "month date, customer_state string, category string, customer_unique_id string")
    assert persons_in_slices(person_sketches(buyers)).count() == 0
