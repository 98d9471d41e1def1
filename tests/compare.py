"""Helpers that compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLE_NAMES = ("market_orders", "order_items", "customers", "products", "sellers", "order_arrivals", "item_arrivals", "events")


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``source_dir``."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """Comparable form of one cell: floats rounded, decimals exact, dates and times as is."""
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6) if math.isfinite(value) else value
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, (datetime, date, str, int, bool)):
        return value
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in records]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def assert_same_bag(spark_df, con, sql: str, ordered: bool = False):
    """The Spark result equals the SQL result as a bag of rows (and in order if ``ordered``)."""
    names, expected = sql_rows(con, sql)
    actual = rows_of(spark_df.collect())
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if ordered:
        assert actual == expected
    else:
        diff_missing = Counter(expected) - Counter(actual)
        diff_extra = Counter(actual) - Counter(expected)
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
        )
