"""Rows arriving over several files and restarts: every streaming result tracks the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from martlens.plans import jobs
from martlens.streaming import jobs as streams
from tests.compare import rows_of
from tests.conftest import RAW_TABLE_NAMES, table_dir

PARTS = 3
STREAMS_AND_BATCHES = [
    (streams.stream_fact_order_items, jobs.fact_order_items),
    (streams.stream_monthly_revenue, jobs.monthly_revenue),
    (streams.stream_monthly_orders, jobs.monthly_orders),
    (streams.stream_daily_revenue, None),
    (streams.stream_customer_type_counts, jobs.customer_type_counts),
    (streams.stream_repeat_timing, jobs.repeat_timing),
    (streams.stream_executive_kpis, jobs.executive_kpis),
]


def _slices(table, parts):
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _arrive(source: str, chunks: dict, upto: int) -> None:
    """Write the first ``upto`` chunks of every table as files of table folders, in row order."""
    for name, pieces in chunks.items():
        folder = os.path.join(source, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        for i in range(upto):
            path = os.path.join(folder, f"part-{i:05d}.parquet")
            if not os.path.exists(path):
                pq.write_table(pieces[i], path)


def _bag(df):
    return sorted(rows_of(df.collect()), key=str)


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    origin = table_dir("odd")
    chunks = {name: _slices(pq.read_table(os.path.join(origin, f"{name}.parquet")), PARTS) for name in RAW_TABLE_NAMES}
    return str(tmp_path_factory.mktemp("arriving")), str(tmp_path_factory.mktemp("state")), chunks


def test_results_track_arrivals_across_restarts(spark, arrivals):
    source, state, chunks = arrivals
    daily_totals = []
    for upto in range(1, PARTS + 1):
        _arrive(source, chunks, upto)
        for stream_job, batch_job in STREAMS_AND_BATCHES:
            streamed = stream_job(spark, source, state_dir=state)
            if batch_job is None:
                daily_totals.append(sum(r.item_lines for r in streamed.collect()))
                continue
            assert _bag(streamed) == _bag(batch_job(spark, source)), (stream_job.__name__, upto)
    assert daily_totals == sorted(daily_totals)
    assert daily_totals[-1] == jobs.fact_order_items(spark, source).where("order_date IS NOT NULL").count()
