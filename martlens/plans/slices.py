"""Stored sketches of buyers and the dashboard figures that come from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.operators.slices import person_sketches, persons_in_slices, sliced_buyers
from martlens.sources.lake import commit_run, default_lake, join, new_run_id, read_latest, source_key, write_run
from martlens.sources.readers import read_parquet_table


def _sketches_root(spark: SparkSession, source_dir: str, lake_dir: str | None) -> str:
    return join(lake_dir or default_lake(spark), "summaries", source_key(source_dir), "person_sketches")


def store_person_sketches(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> None:
    """Summarise the buyers of a source folder; a rerun replaces the summary by a newer one."""
    tables = [read_parquet_table(spark, source_dir, name) for name in ("market_orders", "order_items", "customers", "products")]
    root, run = _sketches_root(spark, source_dir, lake_dir), new_run_id()
    write_run(person_sketches(sliced_buyers(*tables)), root, run)
    commit_run(spark, root, run)


def stored_persons_by_slice(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Distinct persons by month, state and category with all subtotals, read from the newest summary alone."""
    return persons_in_slices(read_latest(spark, _sketches_root(spark, source_dir, lake_dir)))


def persons_by_any_slice(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Summarise the buyers anew, then report every slice from the summary."""
    store_person_sketches(spark, source_dir, lake_dir)
    return stored_persons_by_slice(spark, source_dir, lake_dir)
