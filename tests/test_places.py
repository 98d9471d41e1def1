"""Stays, scores, deadlines and freight on small made-up tables worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlens.operators.places import person_place_history, plain_text
from martlens.operators.shipping import freight_by_route, seller_scorecard
from martlens.operators.worth import customer_rfm_scores
from martlens.sources.schemas import CUSTOMERS, MARKET_ORDERS, ORDER_ITEMS, PRODUCTS, SELLERS


def day(month, n=1, hour=0):
    return datetime(2022, month, n, hour)


def test_plain_text_drops_accents_case_and_outer_space(spark):
    texts = {" SÃO Çuba": "sao cuba", "İzmir\t": "izmir", "évora ": "evora", "Łódź Ø": "łodz ø", "서울": "서울", "": "", None: None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", plain_text(F.col("t"))).collect()
    assert dict(map(tuple, found)) == texts


def test_stays_go_on_over_months_and_restart_on_return(spark):
    places = {"h1": ("p", "Évora", "A"), "h2": ("p", " evora", "A"), "w": ("p", "Work", "A"), "x": ("p", "Évora", "B"), "n": ("p", None, "A"), "q": ("q", "Q", "Q")}
    visits = [("h1", day(1)), ("h2", day(1, 9)), ("h1", day(2)), ("w", day(2, 5)), ("w", day(4)), ("h2", day(4, 2)), ("h1", day(4, 2)), ("n", day(4, 3)),
              ("h1", day(6)), ("x", day(7)), ("h1", day(7)), ("q", day(3)), ("q", None), ("h1", day(1))]
    orders = spark.createDataFrame([("o", c, "delivered", at, None, None, None, None) for c, at in visits], MARKET_ORDERS)
    customers = spark.createDataFrame([(c, person, 1, city, state) for c, (person, city, state) in places.items()], CUSTOMERS)
    assert sorted(map(tuple, person_place_history(orders, customers).collect())) == [
        ("p", 1, "evora", "A", day(1), day(2, 5)),
        ("p", 2, "work", "A", day(2, 5), day(4, 2)),
        ("p", 3, "evora", "A", day(4, 2), day(7)),
        ("p", 4, "evora", "B", day(7), None),
        ("q", 1, "q", "Q", day(3), None),
    ]


@pytest.mark.parametrize("count", [0, 1, 3, 5, 13])
def test_scores_count_those_who_do_worse(spark, count):
    rows = [(f"p{i}", date(2022, 1, 1 + i // 2), 1 + i % 2, Decimal(i * i % 7)) for i in range(count)]
    summary = spark.createDataFrame([*rows, ("none", None, 1, Decimal(1))], "customer_unique_id string, last_order_date date, order_count bigint, revenue decimal(28,2)")
    found = {r[0]: tuple(r)[4:] for r in customer_rfm_scores(summary).collect()}
    assert found == {row[0]: tuple(1 + 5 * sum(other[m] < row[m] for other in rows) // count for m in (1, 2, 3)) for row in rows}


def test_scorecard_compares_dispatch_by_time_and_delivery_by_day(spark):
    orders = [("a", "c", None, day(1), None, day(1, 3, 5), day(1, 9, 23), day(1, 9)), ("b", "c", None, day(1, 2), None, None, day(1, 10), day(1, 9)), ("n", "c", None, None, None, None, None, None)]
    items = [("a", 1, "p", "s", day(1, 3, 4), Decimal(2), None), ("a", 2, "p", "s", day(1, 3, 5), None, None), ("a", 3, "p", "s", None, Decimal(1), None),
             ("b", 1, "p", "s", day(1), Decimal(1), None), ("b", 1, "p", "t", day(1), None, None), ("b", 1, "p", None, None, None, None), ("n", 1, "p", "s", None, None, None)]
    found = seller_scorecard(spark.createDataFrame(orders, MARKET_ORDERS), spark.createDataFrame(items, ORDER_ITEMS)).collect()
    month = date(2022, 1, 1)
    assert sorted(map(tuple, found)) == [("s", month, 4, Decimal(4), Decimal(50), Decimal(25)), ("t", month, 1, None, None, Decimal(100))]


def test_freight_counts_every_record_of_an_id(spark):
    fact = spark.createDataFrame(
        [("c", "s", "p", Decimal(10), Decimal(1)), ("c", "s", "p", None, Decimal(2)), ("c", "t", "q", Decimal(0), None), ("c", "none", "p", Decimal(5), Decimal(5))],
        "customer_id string, seller_id string, product_id string, item_revenue decimal(18,2), freight_value decimal(18,2)",
    )
    customers = spark.createDataFrame([("c", "x", 1, "k", "A"), ("c", "x", 2, "k", "A")], CUSTOMERS)
    products = spark.createDataFrame([("p", "k", 1, 1, 1, 500, 1, 1, 1), ("p", "k", 1, 1, 1, None, 1, 1, 1), ("q", None, 1, 1, 1, 0, 1, 1, 1)], PRODUCTS)
    sellers = spark.createDataFrame([("s", 1, "k", "S"), ("s", 1, "l", None), ("t", 1, "k", "T")], SELLERS)
    found = freight_by_route(fact, customers, products, sellers).collect()
    # Two versions of p double lines and amounts; only one of them has a weight.
    wanted = (4, Decimal(20), Decimal(6), Decimal(30), Decimal(6))
    assert sorted(map(tuple, found), key=str) == sorted([("S", "A", *wanted), (None, "A", *wanted), ("T", "A", 1, Decimal(0), None, None, None)], key=str)
    assert found[-1].seller_state == "T"
