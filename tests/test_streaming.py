"""Streaming jobs end with their batch results and survive reruns on the same checkpoints."""

from __future__ import annotations

import pytest

from martlens.sources.lake import join, list_markers
from martlens.streaming import jobs as streams
from martlens.streaming import sources
from tests.compare import assert_same_bag, duckdb_over
from tests.conftest import table_dir

CASES = {
    "stream_fact_order_items": streams.STREAM_FACT_ORDER_ITEMS_SQL,
    "stream_monthly_revenue": streams.STREAM_MONTHLY_REVENUE_SQL,
    "stream_monthly_orders": streams.STREAM_MONTHLY_ORDERS_SQL,
    "stream_daily_revenue": streams.STREAM_DAILY_REVENUE_SQL,
    "stream_customer_type_counts": streams.STREAM_CUSTOMER_TYPE_COUNTS_SQL,
    "stream_executive_kpis": streams.STREAM_EXECUTIVE_KPIS_SQL,
    "stream_repeat_timing": streams.STREAM_REPEAT_TIMING_SQL,
}


@pytest.fixture(scope="module")
def odd():
    path = table_dir("odd")
    return path, duckdb_over(path)


@pytest.fixture(scope="module")
def state(tmp_path_factory):
    return str(tmp_path_factory.mktemp("streams"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_result(spark, odd, state, name):
    path, con = odd
    assert_same_bag(getattr(streams, name)(spark, path, state_dir=state), con, CASES[name])


def test_restart_on_same_checkpoint_repeats_nothing(spark, odd, state):
    path, con = odd
    for _ in range(2):
        assert_same_bag(streams.stream_fact_order_items(spark, path, state_dir=state), con, CASES["stream_fact_order_items"])
        assert_same_bag(
            streams.stream_customer_type_counts(spark, path, state_dir=state), con, CASES["stream_customer_type_counts"]
        )


def test_update_batches_are_merged_into_a_snapshot(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sources, "BATCHES_PER_SNAPSHOT", 3)
    table = sources.BatchTable(spark, scratch_dir)
    schema = spark.createDataFrame([], "person string, orders long").schema
    for batch in range(5):
        table.write(spark.createDataFrame([("A", batch), (f"B{batch}", 1)], schema), batch)
        found = {tuple(row) for row in table.newest(schema, ["person"]).collect()}
        assert found == {("A", batch), *((f"B{n}", 1) for n in range(batch + 1))}
    assert list_markers(spark, join(scratch_dir, "_snapshots")) == [f"{2:020d}"]
