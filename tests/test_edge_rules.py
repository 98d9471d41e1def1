"""Hand-worked results on the edge marketplace, one rule per assertion group."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.errors import ArithmeticException

from martlens.operators import categories, growth, model, persons, profiling
from martlens.plans import extracts
from tests.edge_tables import ORDERS, customer_rows, edge_tables, item_rows, order_rows, product_rows


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def ordered(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def raw(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def fact(raw):
    return model.fact_order_items(raw.items, raw.orders)


def test_fact_keeps_identical_lines_and_drops_orphans(fact, raw):
    assert fact.count() == 14
    assert profiling.orders_with_items(raw.items).first()[0] == 14
    assert tuple(profiling.order_grain_check(raw.orders, raw.items).first()) == (14, 15)
    assert ordered(profiling.multi_item_orders(raw.items)) == [("o01", 2)]


def test_growth_totals(fact, raw):
    assert growth.total_revenue(fact).first()[0] == D("280.01")
    assert growth.total_orders(raw.orders).first()[0] == 14
    assert growth.total_customers(raw.orders).first()[0] == 14
    assert growth.average_order_value(fact, raw.orders).first()[0] == D("20.00")


def test_monthly_series(fact, raw):
    assert ordered(growth.monthly_revenue(fact)) == [
        (datetime(2021, 1, 1), D("130.00")),
        (datetime(2021, 2, 1), D("122.00")),
        (datetime(2021, 3, 1), D("28.01")),
    ]
    assert ordered(growth.monthly_orders(raw.orders)) == [
        (datetime(2021, 1, 1), 7), (datetime(2021, 2, 1), 3), (datetime(2021, 3, 1), 3), (datetime(2021, 4, 1), 1),
    ]
    got = [(m, r, n, round(a, 6)) for m, r, n, a in ordered(growth.monthly_revenue_orders(fact, raw.orders))]
    assert got == [
        (datetime(2021, 1, 1), D("130.00"), 7, 18.571429),
        (datetime(2021, 2, 1), D("122.00"), 3, 40.666667),
        (datetime(2021, 3, 1), D("28.01"), 3, 9.336667),
    ]
    assert ordered(extracts.monthly_growth(fact, raw.orders)) == [
        (date(2021, 1, 1), D("130.00"), 7, D("18.57")),
        (date(2021, 2, 1), D("122.00"), 3, D("40.67")),
        (date(2021, 3, 1), D("28.01"), 3, D("9.34")),
    ]


def test_person_labels_and_revenue(fact, raw):
    assert bag(persons.customer_type_counts(raw.orders, raw.customers)) == [("One-time", 2), ("Repeat", 3)]
    assert bag(persons.revenue_by_customer_type(fact, raw.orders, raw.customers)) == [
        ("One-time", D("100.00")), ("Repeat", D("172.00")),
    ]
    assert bag(persons.customer_type(raw.orders, raw.customers)) == [
        ("A", "Repeat"), ("B", "Repeat"), ("C", "Repeat"), ("D", "One-time"), ("E", "One-time"),
    ]
    assert bag(persons.first_order_date(raw.orders, raw.customers)) == [
        ("A", date(2021, 1, 1)), ("B", date(2021, 1, 15)), ("C", date(2021, 1, 31)),
        ("D", date(2021, 2, 10)), ("E", date(2021, 4, 5)),
    ]


def test_repeat_gaps_and_buckets(raw):
    assert ordered(persons.days_to_repeat(raw.orders, raw.customers)) == [
        (1, 1), (7, 1), (8, 1), (30, 1), (31, 1), (60, 1), (61, 1),
    ]
    buckets = ordered(persons.repeat_buckets(raw.orders, raw.customers))
    assert sorted(buckets) == sorted([("0–7 days", 2), ("31–60 days", 2), ("8–30 days", 2), ("60+ days", 1)])
    assert [n for _, n in buckets] == sorted((n for _, n in buckets), reverse=True)
    assert bag(extracts.repeat_timing(raw.orders, raw.customers)) == sorted(buckets)


def test_category_loyalty(fact, raw):
    items = ordered(categories.category_items_by_customer_type(fact, raw.orders, raw.customers, raw.products))
    assert sorted(items, key=str) == sorted(
        [("alpha", "Repeat", 4), ("beta", "Repeat", 3), ("gamma", "Repeat", 3), ("alpha", "One-time", 1),
         (None, "Repeat", 1)], key=str,
    )
    assert [n for *_, n in items] == sorted((n for *_, n in items), reverse=True)
    share = bag(categories.category_repeat_share(fact, raw.orders, raw.customers, raw.products))
    assert share == sorted(
        [("beta", 3, 3, D("100.000")), ("gamma", 3, 3, D("100.000")), (None, 1, 1, D("100.000")),
         ("alpha", 5, 4, D("80.000"))], key=str,
    )
    extract = ordered(extracts.category_repeat_extract(fact, raw.orders, raw.customers, raw.products))
    assert extract[-1] == ("alpha", 5, 4, D("80.00"))


def test_revenue_concentration(fact, raw):
    assert ordered(categories.category_revenue_share(fact, raw.products)) == [
        ("alpha", D("160.00"), D("0.5861")), ("beta", D("50.00"), D("0.1831")),
        ("gamma", D("50.00"), D("0.1831")), (None, D("13.01"), D("0.0477")),
    ]
    assert ordered(categories.category_cumulative_share(fact, raw.products)) == [
        ("alpha", D("160.00"), D("0.5861")), ("beta", D("50.00"), D("0.9523")),
        ("gamma", D("50.00"), D("0.9523")), (None, D("13.01"), D("1.0000")),
    ]
    assert ordered(extracts.category_pareto(fact, raw.products)) == [
        ("alpha", D("160.00"), D("58.61")), ("beta", D("50.00"), D("95.23")),
        ("gamma", D("50.00"), D("95.23")), (None, D("13.01"), D("100.00")),
    ]


def test_executive_kpis(fact, raw):
    assert tuple(extracts.executive_kpis(fact, raw.orders, raw.customers).first()) == (
        D("280.01"), 14, D("20.00"), D("61.43"),
    )


def test_exact_repeat_of_a_product_row_changes_nothing(spark):
    raw = edge_tables(spark, products=product_rows() + [product_rows()[0]])
    fact = model.fact_order_items(raw.items, raw.orders)
    assert ordered(categories.category_revenue_share(fact, raw.products))[0][1] == D("160.00")


def test_conflicting_product_version_doubles_its_revenue(spark):
    conflicting = ("p1", "alpha", None, None, None, 999, None, None, None)
    raw = edge_tables(spark, products=product_rows() + [conflicting])
    fact = model.fact_order_items(raw.items, raw.orders)
    assert ordered(categories.category_revenue_share(fact, raw.products))[0][:2] == ("alpha", D("320.00"))
    assert growth.total_revenue(fact).first()[0] == D("280.01")


def test_repeated_customer_row_doubles_its_revenue(spark):
    raw = edge_tables(spark, customers=customer_rows() + [("c12", "D", None, None, None)])
    fact = model.fact_order_items(raw.items, raw.orders)
    assert bag(persons.revenue_by_customer_type(fact, raw.orders, raw.customers))[0] == ("One-time", D("200.00"))
    assert bag(persons.customer_type_counts(raw.orders, raw.customers)) == [("One-time", 2), ("Repeat", 3)]


def test_null_person_groups_but_never_joins(spark):
    rows = [(cid, None if person == "C" else person, *rest) for cid, person, *rest in customer_rows()]
    raw = edge_tables(spark, customers=rows)
    fact = model.fact_order_items(raw.items, raw.orders)
    assert bag(persons.customer_type_counts(raw.orders, raw.customers)) == [("One-time", 2), ("Repeat", 3)]
    assert dict(bag(persons.revenue_by_customer_type(fact, raw.orders, raw.customers)))["Repeat"] == D("145.00")
    assert 1 not in dict(ordered(persons.days_to_repeat(raw.orders, raw.customers)))


def test_null_order_id_makes_a_person_repeat(spark):
    rows = [(None if r[0] == "o13" else r[0], *r[1:]) for r in order_rows()]
    raw = edge_tables(spark, orders=rows)
    assert dict(bag(persons.customer_type(raw.orders, raw.customers)))["E"] == "Repeat"
    assert growth.total_orders(raw.orders).first()[0] == 13


def test_null_revenue_sorts_first_with_null_share(spark):
    items = [r if r[2] != "p4" else (*r[:5], None, r[6]) for r in item_rows()]
    raw = edge_tables(spark, items=items)
    fact = model.fact_order_items(raw.items, raw.orders)
    assert ordered(categories.category_cumulative_share(fact, raw.products))[0] == (None, None, None)


def test_single_one_time_order(spark):
    kept = [o for o in ORDERS if o[0] == "o12"]
    raw = edge_tables(spark, orders=order_rows(kept), items=item_rows(kept, None), customers=customer_rows(kept))
    fact = model.fact_order_items(raw.items, raw.orders)
    assert tuple(extracts.executive_kpis(fact, raw.orders, raw.customers).first()) == (D("100.00"), 1, D("100.00"), None)
    share = bag(categories.category_repeat_share(fact, raw.orders, raw.customers, raw.products))
    assert share == [("alpha", 1, 0, D("0.000"))]
    assert persons.repeat_buckets(raw.orders, raw.customers).count() == 0


def test_empty_tables(spark):
    raw = edge_tables(spark, orders=[], items=[], customers=[], products=[])
    fact = model.fact_order_items(raw.items, raw.orders)
    assert tuple(extracts.executive_kpis(fact, raw.orders, raw.customers).first()) == (None, 0, None, None)
    assert persons.customer_type_counts(raw.orders, raw.customers).count() == 0
    assert categories.category_revenue_share(fact, raw.products).count() == 0


def test_zero_revenue_fails_the_share(spark):
    items = [(*r[:5], D("0.00"), r[6]) for r in item_rows()]
    raw = edge_tables(spark, items=items)
    fact = model.fact_order_items(raw.items, raw.orders)
    with pytest.raises(ArithmeticException):
        categories.category_revenue_share(fact, raw.products).collect()


def test_category_repeat_timing(fact, raw):
    rows = ordered(categories.category_repeat_timing(fact, raw.orders, raw.customers, raw.products))
    # Later-day lines: A's o02 (p1, 7 days), o03 (p2, 8), o04 (p2, 30), o05 (p3, 31), o06 (p3, 60), o07 (p4, 61);
    # C's o11 has an unknown product and vanishes; B's second order is on the first day.
    assert rows == [
        (None, "60+ days", 1),
        ("alpha", "0–7 days", 1),
        ("beta", "8–30 days", 2),
        ("gamma", "31–60 days", 2),
    ]


def test_repeat_rate_by_first_category(fact, raw):
    rows = ordered(categories.repeat_rate_by_first_category(fact, raw.orders, raw.customers, raw.products))
    # First-day categories: A alpha (two lines, counted once; later days follow), B alpha and beta in two
    # same-day orders (no later day), C gamma (back next day with an unknown product), D alpha (one day).
    # E's order has no items and o14 has no customer row, so neither adds a first-day category.
    assert rows == [
        ("gamma", 1, 1, D("100.000")),
        ("alpha", 3, 1, D("33.333")),
        ("beta", 1, 0, D("0.000")),
    ]


def test_repeat_rate_by_first_state(spark):
    # Made-up states: A starts in SP and comes back from RJ; B's two first-day orders are in SP and MG;
    # C starts with a null state and comes back next day; D (one cancelled order, its customer row
    # repeated) and E (an order without items) buy on one day only.  o14 has no customer row.
    states = {"c01": "SP", "c08": "SP", "c09": "MG", "c10": None, "c12": "RJ", "c13": "MG"}
    customers = [(c, p, None, None, states.get(c, "RJ")) for c, p, _, _, _ in customer_rows()]
    customers.append(("c12", "D", None, None, "RJ"))
    raw = edge_tables(spark, customers=customers)
    rows = ordered(persons.repeat_rate_by_first_state(raw.orders, raw.customers))
    assert rows == [
        (None, 1, 1, D("100.000")),
        ("SP", 2, 1, D("50.000")),
        ("MG", 2, 0, D("0.000")),
        ("RJ", 1, 0, D("0.000")),
    ]
