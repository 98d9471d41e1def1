"""Exact ratios, month starts and bucket labels."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from martlens.functions.expressions import month_start, month_start_midnight, ratio, repeat_bucket_label
from martlens.functions.sql_text import exact_ratio_sql

RATIO_CASES = [
    (1, 8, 2, 1, Decimal("0.13")),
    (1234496, 10000000, 4, 1, Decimal("0.1234")),
    (4500, 101, 3, 1, Decimal("44.554")),
    (5000, 101, 3, 1, Decimal("49.505")),
    (5000, 101, 2, 1, Decimal("49.50")),
    (50, 101, 2, 100, Decimal("49.50")),
    (2, 3, 4, 1, Decimal("0.6667")),
]


def test_ratio_rounds_half_away_from_zero_once(spark):
    rows = [(a, b, n, s) for a, b, n, s, _ in RATIO_CASES]
    df = spark.createDataFrame(rows, "a long, b long, n int, s int")
    for (a, b, n, s, expected) in RATIO_CASES:
        got = df.where((F.col("a") == a) & (F.col("b") == b)).select(ratio(F.col("a"), F.col("b"), n, s)).first()[0]
        assert got == expected, (a, b, n, s, got)


def test_ratio_of_null_is_null(spark):
    df = spark.createDataFrame([(None, 3)], "a decimal(28,2), b long")
    assert df.select(ratio(F.col("a"), F.col("b"), 2)).first()[0] is None


def test_sql_ratio_agrees_with_spark_ratio():
    con = duckdb.connect()
    for a, b, n, s, expected in RATIO_CASES:
        got = con.sql(f"SELECT {exact_ratio_sql(str(a), str(b), n, s)}").fetchall()[0][0]
        assert got == expected, (a, b, n, s, got)


def test_month_start_and_midnight(spark):
    df = spark.createDataFrame([(datetime(2021, 1, 31, 23, 59, 59),)], "t timestamp_ntz")
    row = df.select(month_start(F.col("t")), month_start_midnight(F.col("t"))).first()
    assert row[0] == date(2021, 1, 1)
    assert row[1] == datetime(2021, 1, 1)
    assert df.select(month_start_midnight(F.col("t"))).schema.fields[0].dataType.typeName() == "timestamp_ntz"


def test_bucket_edges(spark):
    gaps = [1, 7, 8, 30, 31, 60, 61, 400]
    df = spark.createDataFrame([(g,) for g in gaps], "g int")
    labels = [r[0] for r in df.orderBy("g").select(repeat_bucket_label(F.col("g"))).collect()]
    assert labels == [
        "0–7 days", "0–7 days", "8–30 days", "8–30 days",
        "31–60 days", "31–60 days", "60+ days", "60+ days",
    ]
