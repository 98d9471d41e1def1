"""Cleaning keeps one row per key, sets the others aside and leaves nothing for a second run to mend."""

from __future__ import annotations

import pytest

from martlens.operators.cleaning import KEYS, one_row_per_key, set_aside
from martlens.plans.cleaning import CLEAN_MODEL_KPIS_SQL, clean_model_kpis
from martlens.sources.lake import join, read_latest, source_key
from tests.compare import assert_same_bag, duckdb_over
from tests.conftest import table_dir


def test_fullest_then_last_row_stays(spark):
    rows = [("a", 1, None), ("a", 1, "x"), ("a", 1, "x"), ("a", 0, "z"), ("b", None, None), (None, 5, "x"), (None, 5, "x"), ("c", None, "é"), ("c", None, "z")]
    table = spark.createDataFrame(rows, "id string, n int, t string")
    cleaned = one_row_per_key(table, ["id"])
    assert cleaned.columns == table.columns
    assert set(map(tuple, cleaned.collect())) == {("a", 1, "x"), ("b", None, None), ("c", None, "é")}
    assert sorted(map(tuple, set_aside(table, cleaned, ["id"]).collect()), key=str) == sorted(
        [("a", 1, None, "conflicting_key"), ("a", 0, "z", "conflicting_key"), ("c", None, "z", "conflicting_key"), (None, 5, "x", "null_key")], key=str
    )


def test_only_rows_of_conflicting_keys_are_compared(spark):
    table = spark.createDataFrame([("a", None, "x"), ("a", "x", None), ("b", "x", "y"), ("b", "x", "y")], "id string, s string, t string")
    left = set_aside(table, one_row_per_key(table, ["id"]), ["id"])
    assert list(map(tuple, left.collect())) == [("a", None, "x", "conflicting_key")]
    assert left._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") == 2


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_kpis_match_sql_and_cleaned_tables_need_no_cleaning(spark, scratch_dir, tables):
    path = table_dir(tables)
    con = duckdb_over(path)
    for _ in range(2):
        assert_same_bag(clean_model_kpis(spark, path, scratch_dir), con, CLEAN_MODEL_KPIS_SQL)
    root = join(scratch_dir, "cleaned", source_key(path))
    for name, keys in KEYS.items():
        cleaned, left = read_latest(spark, join(root, name)), read_latest(spark, join(root, "set_aside", name))
        assert one_row_per_key(cleaned, keys).exceptAll(cleaned).isEmpty()
        distinct = con.sql(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
        assert cleaned.count() + left.count() == distinct
