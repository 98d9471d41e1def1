"""Relations that must hold between metrics on any input."""

from __future__ import annotations

from collections import defaultdict

import pytest

from martlens.operators import categories, growth, model, persons, profiling
from martlens.plans import extracts
from martlens.sources.readers import load_raw_tables
from tests.conftest import table_dir


@pytest.fixture(scope="module", params=("sf0.001", "odd"))
def raw(spark, request):
    return load_raw_tables(spark, table_dir(request.param))


@pytest.fixture(scope="module")
def fact(raw):
    return model.fact_order_items(raw.items, raw.orders)


def test_monthly_revenue_sums_to_total(fact):
    total = growth.total_revenue(fact).first()[0]
    assert sum(r.monthly_revenue for r in growth.monthly_revenue(fact).collect() if r.monthly_revenue) == total


def test_gap_histogram_and_buckets_agree(raw):
    gaps = sum(r.repeat_order_count for r in persons.days_to_repeat(raw.orders, raw.customers).collect())
    buckets = persons.repeat_buckets(raw.orders, raw.customers).collect()
    assert sum(r.repeat_orders for r in buckets) == gaps
    assert sorted(buckets) == sorted(extracts.repeat_timing(raw.orders, raw.customers).collect())


def test_labels_cover_every_person(raw):
    counts = sum(r.customer_count for r in persons.customer_type_counts(raw.orders, raw.customers).collect())
    assert counts == persons.first_order_date(raw.orders, raw.customers).count()


def test_second_order_timing_counts_each_person_once(raw):
    timing = persons.second_order_timing(raw.orders, raw.customers).collect()
    assert sum(r.persons for r in timing) == persons.days_to_second_order(raw.orders, raw.customers).count()


def test_pareto_never_falls_and_ends_at_one(fact, raw):
    shares = [r.cumulative_revenue_share for r in categories.category_cumulative_share(fact, raw.products).collect()
              if r.cumulative_revenue_share is not None]
    assert shares == sorted(shares)
    assert shares[-1] == 1


def test_monthly_splits_sum_to_their_totals(fact, raw):
    by_category = defaultdict(int)
    for r in categories.monthly_category_revenue(fact, raw.products).collect():
        by_category[r.category] += r.revenue or 0
    undated = fact.where("order_date IS NULL").count()
    if undated == 0:
        expected = {r.category: r.revenue or 0 for r in categories.category_revenue_share(fact, raw.products).collect()}
        assert dict(by_category) == expected
    by_label = defaultdict(int)
    for r in persons.monthly_revenue_by_customer_type(fact, raw.orders, raw.customers).collect():
        by_label[r.customer_type] += r.revenue or 0
    if undated == 0:
        totals = dict(persons.revenue_by_customer_type(fact, raw.orders, raw.customers).collect())
        assert dict(by_label) == totals


@pytest.mark.parametrize("rows", (0, 1, 5, 10_000_000))
def test_preview_rows_are_rows_of_their_table(raw, fact, rows):
    for table in (raw.orders, fact):
        shown = profiling.preview(table, rows)
        assert shown.columns == table.columns
        assert shown.count() == min(rows, table.count())
        # Multiset containment: every shown row, with its multiplicity, is a row of the table.
        assert shown.exceptAll(table).count() == 0


def test_salting_every_person_changes_no_result(raw, fact):
    # hot_rows=1 salts every person with more than one row, so each salted join runs its hot path.
    for salted, plain in (
        (persons.labelled_customer_rows(raw.orders, raw.customers, hot_rows=1),
         persons.labelled_customer_rows(raw.orders, raw.customers)),
        (persons.repeat_customer_rows(raw.orders, raw.customers, hot_rows=1),
         persons.repeat_customer_rows(raw.orders, raw.customers)),
        (persons.monthly_new_vs_returning_orders(raw.orders, raw.customers, hot_rows=1),
         persons.monthly_new_vs_returning_orders(raw.orders, raw.customers)),
        (categories.category_repeat_timing(fact, raw.orders, raw.customers, raw.products, hot_rows=1),
         categories.category_repeat_timing(fact, raw.orders, raw.customers, raw.products)),
        (categories.repeat_rate_by_first_category(fact, raw.orders, raw.customers, raw.products, hot_rows=1),
         categories.repeat_rate_by_first_category(fact, raw.orders, raw.customers, raw.products)),
    ):
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
        assert salted.count() == plain.count()
