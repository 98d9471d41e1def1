"""More results worked out by hand on the edge marketplace, in the order that each metric promises."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from martlens.operators import categories, concentration, growth, model, persons, quality
from tests.edge_tables import customer_rows, edge_tables, item_rows, order_rows, product_rows

JAN, FEB, MAR, APR = (date(2021, month, 1) for month in range(1, 5))


def rows(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up sellers and states: each product has its own seller, and each person one state.
    states = {"A": "SP", "B": "SP", "C": "RJ", "D": "RJ", "E": None}
    return edge_tables(
        spark,
        items=[(*row[:3], row[2].replace("p", "s"), *row[4:]) for row in item_rows()],
        customers=[(*row[:4], states[row[1]]) for row in customer_rows()],
    )


@pytest.fixture(scope="module")
def fact(raw):
    return model.fact_order_items(raw.items, raw.orders)


def test_dimensions_drop_repeated_rows_only(spark):
    repeated = edge_tables(spark, customers=customer_rows() * 2 + [("c01", "A", None, "Santos", None)])
    found = rows(model.dim_customers(repeated.customers))
    assert len(found) == 14 and ("c01", "A", None, None) in found and ("c01", "A", "Santos", None) in found
    assert rows(model.dim_sellers(repeated.sellers.union(repeated.sellers))) == [("s1", None, None)]


def test_rows_without_partner(raw):
    assert [row[:3] for row in rows(quality.orphan_items(raw.items, raw.orders))] == [("o99", 1, "p1")]
    assert rows(quality.orders_without_items(raw.orders, raw.items)) == [("o13", "delivered", datetime(2021, 4, 5, 12))]
    assert rows(quality.orders_without_customer(raw.orders, raw.customers)) == [("o14", "c14")]


def test_repeated_lines_and_conflicting_products(spark):
    raw = edge_tables(spark, items=item_rows() + item_rows()[:1], products=product_rows() + [("p1", "delta", *[None] * 7)])
    assert [(row[0], row[1], row[-1]) for row in rows(quality.duplicate_item_lines(raw.items))] == [("o01", 1, 2)]
    assert rows(quality.conflicting_product_rows(raw.products)) == [("p1", 2)]


def test_failing_rows_come_whole(spark):
    raw = edge_tables(
        spark,
        orders=order_rows() + order_rows()[-2:-1],
        customers=customer_rows() + [("c01", "A", None, "Santos", None)],
    )
    found = {(table, check): (frame, count) for table, check, frame, count in quality.failing_rows(raw)}
    assert len(found) == 13
    no_items, count = found["market_orders", "no_items"]
    assert no_items.columns == raw.orders.columns
    assert no_items.count() == 2 and no_items.agg(count).first()[0] == 1
    conflicts, count = found["customers", "conflicting_key"]
    assert sorted(rows(conflicts), key=str) == [("c01", "A", None, "Santos", None, 1), ("c01", "A", None, None, None, 1)]
    assert conflicts.agg(count).first()[0] == 1
    unknown, count = found["order_items", "unknown_product"]
    assert [row[:3] for row in rows(unknown)] == [("o11", 1, "p9")]


def test_order_totals(fact):
    totals = {row[0]: row[1:] for row in rows(growth.order_totals(fact))}
    assert len(totals) == 13
    assert totals["o01"] == (JAN, 2, D("20.00"), D("2.00"))
    assert totals["o14"] == (date(2021, 3, 20), 1, D("8.01"), D("1.00"))


def test_new_and_returning_orders_by_month(raw):
    assert rows(persons.monthly_new_vs_returning_orders(raw.orders, raw.customers)) == [
        (JAN, "new", 4), (JAN, "returning", 3), (FEB, "new", 1), (FEB, "returning", 2), (MAR, "returning", 2), (APR, "new", 1),
    ]
    assert rows(persons.monthly_active_persons(raw.orders, raw.customers)) == [(JAN, 3), (FEB, 3), (MAR, 1), (APR, 1)]


def test_cohorts(fact, raw):
    assert rows(persons.cohort_retention(raw.orders, raw.customers)) == [
        (JAN, 0, 3, 3), (JAN, 1, 2, 3), (JAN, 2, 1, 3), (FEB, 0, 1, 1), (APR, 0, 1, 1),
    ]
    assert rows(persons.cohort_revenue_retention(fact, raw.orders, raw.customers)) == [
        (JAN, 0, D("130.00")), (JAN, 1, D("22.00")), (JAN, 2, D("20.00")), (FEB, 0, D("100.00")),
    ]


def test_person_summary_and_repeat_revenue(fact, raw):
    assert sorted(rows(persons.person_order_summary(fact, raw.orders, raw.customers))) == [
        ("A", 7, JAN, date(2021, 3, 3), D("105.00"), "Repeat"),
        ("B", 2, date(2021, 1, 15), date(2021, 1, 15), D("40.00"), "Repeat"),
        ("C", 2, date(2021, 1, 31), FEB, D("27.00"), "Repeat"),
        ("D", 1, date(2021, 2, 10), date(2021, 2, 10), D("100.00"), "One-time"),
        ("E", 1, date(2021, 4, 5), date(2021, 4, 5), None, "One-time"),
    ]
    assert rows(persons.monthly_repeat_revenue_share(fact, raw.orders, raw.customers)) == [
        (JAN, D("130.00"), D("130.00"), D("100.00")),
        (FEB, D("122.00"), D("22.00"), D("18.03")),
        (MAR, D("28.01"), D("20.00"), D("71.40")),
    ]


def test_category_revenue_beside_repeat_share(fact, raw):
    assert rows(categories.category_revenue_vs_repeat(fact, raw.orders, raw.customers, raw.products)) == [
        ("alpha", D("160.00"), D("0.5861"), D("80.000")),
        ("beta", D("50.00"), D("0.1831"), D("100.000")),
        ("gamma", D("50.00"), D("0.1831"), D("100.000")),
        (None, D("13.01"), D("0.0477"), D("100.000")),
    ]


def test_sellers_and_states(fact, raw):
    pareto = concentration.seller_revenue_pareto(fact)
    assert [row[:2] for row in rows(pareto)] == [
        ("s1", D("160.00")), ("s2", D("50.00")), ("s3", D("50.00")), ("s4", D("13.01")), ("s9", D("7.00")),
    ]
    assert [row[-1] for row in rows(pareto)] == [D("0.5714"), D("0.9285"), D("0.9285"), D("0.9750"), D("1.0000")]
    shares = rows(concentration.seller_repeat_share(fact, raw.orders, raw.customers))
    assert [(row[0], row[-1]) for row in shares] == [
        ("s2", D("100.000")), ("s3", D("100.000")), ("s4", D("100.000")), ("s9", D("100.000")), ("s1", D("80.000")),
    ]
    by_state = concentration.revenue_by_customer_state(fact, raw.customers).select("customer_state", "revenue", "orders")
    assert rows(by_state) == [("SP", D("145.00"), 9), ("RJ", D("127.00"), 3)]


def test_growth_drivers_add_up(fact, raw):
    assert rows(growth.revenue_growth_drivers(fact, raw.orders)) == [
        (JAN, D("130.00"), None, None, None),
        (FEB, D("122.00"), D("-8.00"), D("-74.29"), D("66.29")),
        (MAR, D("28.01"), D("-93.99"), D("0.00"), D("-93.99")),
    ]


def test_return_curve_counts_recent_persons_only_while_watched(raw):
    # B, D and E never return; they are watched for 80, 54 and 0 days.
    found = [(*row[:3], round(row[3], 9)) for row in rows(persons.return_curve(raw.orders, raw.customers))]
    assert found == [(1, 4, 1, 0.25), (7, 3, 1, 0.5)]


def test_categories_bought_together(spark):
    baskets = {"o01": ["p1", "p1", "p2"], "o02": ["p1"], "o03": ["p2", "p3"], "o08": ["p4", "p1"]}
    items = [(o, n, p, "s1", None, D(1), D(1)) for o, products in baskets.items() for n, p in enumerate(products)]
    raw = edge_tables(spark, items=items)
    assert rows(categories.category_cross_sell(model.fact_order_items(raw.items, raw.orders), raw.products)) == [
        ("alpha", "beta", 3, 1, D("33.33"), D("0.6667")),
        ("beta", "alpha", 2, 1, D("50.00"), D("0.6667")),
        ("beta", "gamma", 2, 1, D("50.00"), D("2.0000")),
        ("gamma", "beta", 1, 1, D("100.00"), D("2.0000")),
    ]
