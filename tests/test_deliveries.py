"""Streams over deliveries and events end with the result of their SQL, also after restarts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.streaming import DataStreamWriter

from martlens.sources.schemas import TABLE_SCHEMAS
from martlens.streaming import deliveries
from tests.compare import assert_same_bag, duckdb_over
from tests.conftest import table_dir

CASES = {
    "stream_orders_with_watermark": deliveries.STREAM_ORDERS_WITH_WATERMARK_SQL,
    "stream_late_deliveries": deliveries.STREAM_LATE_DELIVERIES_SQL,
    "stream_visits": deliveries.STREAM_VISITS_SQL,
}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_ends_with_its_result(spark, scratch_dir, name, tables):
    source = table_dir(tables)
    for _ in range(2):  # the second run finds nothing new
        assert_same_bag(getattr(deliveries, name)(spark, source, state_dir=scratch_dir), duckdb_over(source), CASES[name])


def order(landed, order_id, bought, promised=None, delivered=None):
    return (landed, order_id, "c", "shipped", bought, None, None, delivered, promised)


@pytest.fixture
def small_source(spark, scratch_dir):
    """A first load and one delivery; the latest purchase of the first load is noon of 10 March."""
    first = [
        order(None, "a", datetime(2022, 1, 5), datetime(2022, 3, 1), datetime(2022, 3, 1, 23)),
        order(None, "b", datetime(2022, 3, 10, 12), datetime(2022, 3, 12)),
        order(None, "c", datetime(2022, 3, 9), datetime(2022, 3, 9)),
        order(None, None, datetime(2022, 2, 1), datetime(2022, 2, 2)),
        order(None, "d", None, datetime(2022, 3, 20)),
    ]
    schema = TABLE_SCHEMAS["order_arrivals"]
    spark.createDataFrame(first, schema).drop("landed_at").write.parquet(f"{scratch_dir}/market_orders.parquet")
    night = datetime(2022, 3, 12, 2)
    second = [
        order(night, "late", datetime(2022, 3, 3, 12)),  # exactly seven days behind
        order(night, "in time", datetime(2022, 3, 3, 12, 0, 1)),
        order(night, "b", datetime(2022, 3, 11)),
        order(night, None, datetime(2022, 3, 11)),
    ]
    spark.createDataFrame(second, schema).write.parquet(f"{scratch_dir}/order_arrivals.parquet")
    return scratch_dir


def land_third_night(spark, source):
    night = datetime(2022, 4, 2, 2)
    third = [
        order(night, "b", datetime(2022, 4, 1), None, datetime(2022, 3, 11)),
        order(night, "c", datetime(2022, 3, 9), None, datetime(2022, 3, 15, 8)),
        order(night, "old", datetime(2022, 3, 4)),
    ]
    spark.createDataFrame(third, TABLE_SCHEMAS["order_arrivals"]).write.mode("append").parquet(f"{source}/order_arrivals.parquet")


def test_late_orders_are_dropped_by_delivery(spark, small_source):
    def counts():
        found = deliveries.stream_orders_with_watermark(spark, small_source, state_dir=f"{small_source}/state").collect()
        return {row.month.month: row.monthly_orders for row in found}

    assert counts() == counts() == {1: 1, 2: 0, 3: 3}  # b, c and "in time"; February has no known id
    land_third_night(spark, small_source)
    assert counts() == {1: 1, 2: 0, 3: 3, 4: 1}  # b counts in two months; March 4 is a week behind March 11


def test_counted_orders_are_the_only_state(spark, small_source, monkeypatch):
    streams, start = [], DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda *args, **options: streams.append(start(*args, **options)) or streams[-1])
    counts = deliveries.stream_orders_with_watermark(spark, small_source, state_dir=f"{small_source}/state")
    assert len(counts.inputFiles()) == 1
    assert {len(progress["stateOperators"]) for progress in streams[0].recentProgress} == {1}


@pytest.mark.parametrize("written", [True, False])
def test_a_stop_neither_recounts_nor_loses_orders(spark, small_source, monkeypatch, written):
    write = deliveries.BatchTable.write

    def stop_in_delivery(table, batch, batch_id):
        if written or batch_id < 2:  # the first load, and the batch that moves the watermark on
            write(table, batch, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(deliveries.BatchTable, "write", stop_in_delivery)
        deliveries.stream_orders_with_watermark(spark, small_source, state_dir=f"{small_source}/state")
    found = deliveries.stream_orders_with_watermark(spark, small_source, state_dir=f"{small_source}/state").collect()
    assert {row.month.month: row.monthly_orders for row in found} == {1: 1, 2: 0, 3: 3}


def test_late_deliveries_are_reported_and_withdrawn(spark, small_source):
    def reports():
        found = deliveries.stream_late_deliveries(spark, small_source, state_dir=f"{small_source}/state").collect()
        return {row.order_id: (row.promised_date.day, row.delivered_at) for row in found}

    assert reports() == reports() == {"c": (9, None)}
    land_third_night(spark, small_source)
    # None of d's rows arrives when its date passes; b turns out to have been delivered in time.
    assert reports() == {"c": (9, datetime(2022, 3, 15, 8)), "d": (20, None)}


@pytest.mark.parametrize("name", ["stream_orders_with_watermark", "stream_late_deliveries"])
def test_one_run_of_the_stream_takes_all_deliveries(spark, small_source, name, monkeypatch):
    started = []
    start = DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda *args, **options: started.append(name) or start(*args, **options))
    land_third_night(spark, small_source)
    getattr(deliveries, name)(spark, small_source, state_dir=f"{small_source}/state").collect()
    assert started == [name]


def test_a_late_event_joins_two_visits(spark, scratch_dir):
    def visits():
        found = deliveries.stream_visits(spark, scratch_dir, state_dir=f"{scratch_dir}/state").collect()
        return sorted((r.user_id, r.visit_start.minute, r.visit_end.minute, r.events, r.purchases) for r in found)

    def land(rows):
        events = [(i, datetime(2022, 1, 1, 0, minute), user, kind) for i, minute, user, kind in rows]
        spark.createDataFrame(events, TABLE_SCHEMAS["events"]).write.mode("append").parquet(f"{scratch_dir}/events.parquet")

    land([(1, 0, 7, "view"), (2, 50, 7, "purchase"), (2, 50, 7, "purchase"), (3, 0, 8, "view"), (4, 30, 8, "view"), (4, 59, 8, "purchase")])
    assert visits() == [(7, 0, 0, 1, 0), (7, 50, 50, 1, 1), (8, 0, 0, 1, 0), (8, 30, 59, 1, 1)]
    land([(5, 25, 7, "Purchase")])
    assert visits() == [(7, 0, 50, 3, 1), (8, 0, 0, 1, 0), (8, 30, 59, 1, 1)]
