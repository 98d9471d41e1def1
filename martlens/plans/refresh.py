"""Keeps the stored monthly fact up to date as new and late rows land each night.

The fact lies in folders by purchase month.  A manifest, a small file written after all of its
folders are complete, names the folders of every month.  There is one for the first load and one
for each delivery applied since, so a delivery takes effect as a whole or not at all, and a job
that was stopped goes on from the newest manifest.  A delivery adds a folder to each month that
it changes; after the last one, these months are rewritten as one folder each.
"""

from __future__ import annotations

import json
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.expressions import month_start
from martlens.operators.growth import REVENUE
from martlens.operators.model import fact_order_items
from martlens.sources.lake import (
    create_marker,
    default_lake,
    file_version,
    join,
    list_markers,
    new_run_id,
    read_marker,
    source_key,
)
from martlens.sources.readers import read_parquet_table, table_path
from martlens.sources.schemas import FACT_ORDER_ITEMS

FIRST_LOAD = "0-first-load"

REFRESH_FACT_WITH_ARRIVALS_SQL = """
WITH o AS (
  SELECT order_id, order_purchase_timestamp AS t, FALSE AS late FROM market_orders
  UNION ALL SELECT order_id, order_purchase_timestamp, TRUE FROM order_arrivals
), i AS (
  SELECT order_id, price, FALSE AS late FROM order_items
  UNION ALL SELECT order_id, price, TRUE FROM item_arrivals
), f AS (
  SELECT CAST(date_trunc('month', o.t) AS DATE) AS month, i.price, NOT (o.late OR i.late) AS before
  FROM i JOIN o ON i.order_id = o.order_id
)
SELECT month, COUNT(*) FILTER (WHERE before) AS lines_before, COUNT(*) AS lines_after,
       CAST(SUM(price) FILTER (WHERE before) AS DECIMAL(28,2)) AS revenue_before,
       CAST(SUM(price) AS DECIMAL(28,2)) AS revenue_after,
       COUNT(*) > COUNT(*) FILTER (WHERE before) AS restated
FROM f GROUP BY month ORDER BY month NULLS LAST
"""


def _read_months(spark: SparkSession, root: str, folders) -> DataFrame:
    paths = [join(root, folder) for folder in folders]
    return spark.read.schema(FACT_ORDER_ITEMS).parquet(*paths) if paths else spark.createDataFrame([], FACT_ORDER_ITEMS)


def _write_months(fact: DataFrame, root: str) -> dict[str, dict[str, str]]:
    """Write fact rows by ``landing`` and purchase month and return, for each landing, its months' folders below ``root``."""
    run, keys = new_run_id(), ["landing", "month_key"]
    keyed = fact.withColumn("month_key", F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none")))
    keyed.hint("rebalance", *keys).write.partitionBy(*keys).parquet(join(root, run))
    written: dict[str, dict[str, str]] = {}
    for landing, month in fact.sparkSession.read.schema("landing string, month_key string").parquet(join(root, run)).distinct().collect():
        written.setdefault(landing, {})[month] = f"{run}/landing={landing}/month_key={month}"
    return written


def _landed(spark: SparkSession, source_dir: str, first_load: str, arrivals: str) -> DataFrame:
    """Rows of the first load, without a ``landed_at``, and all that arrived since."""
    rows = read_parquet_table(spark, source_dir, first_load).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    return rows.unionByName(read_parquet_table(spark, source_dir, arrivals))


def _landing() -> Column:
    """Name of the manifest that a row comes with; names sort by time."""
    return F.coalesce(F.date_format("landed_at", "yyyyMMdd'T'HHmmssSSSSSS"), F.lit(FIRST_LOAD))


def _rows_since(orders: DataFrame, items: DataFrame, applied: str | None) -> DataFrame:
    """Fact rows that came after the manifest ``applied``, each with its ``landing``.

    A new fact row pairs a new order with any line, or a new line with an earlier order.  It comes
    with the later one of the two, so one join serves any number of deliveries.
    """
    if applied is None:
        fact = fact_order_items(items, orders, landed=True)
    else:
        new = _landing() > applied
        fact = fact_order_items(items, orders.where(new), landed=True).unionByName(
            fact_order_items(items.where(new), orders.where(~new), landed=True)
        )
    return fact.withColumn("landing", _landing()).drop("landed_at")


def refresh_fact_with_arrivals(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Apply the nightly deliveries to the stored fact and report how each month's revenue was restated.

    The first call stores the fact of the first load.  Deliveries not yet applied follow in
    the order of ``landed_at``; only the months that they add rows to are rewritten.  A
    delivery must be complete when it is applied.  A replaced first load starts afresh.
    Returns one row per purchase month: lines and revenue of the first load and now.
    """
    version = file_version(spark, *(table_path(source_dir, name) for name in ("market_orders", "order_items")))
    root = join(lake_dir or default_lake(spark), "analytics", "fact_with_arrivals", f"{source_key(source_dir)}-{version}")
    manifests = join(root, "_manifests")
    orders = _landed(spark, source_dir, "market_orders", "order_arrivals")
    items = _landed(spark, source_dir, "order_items", "item_arrivals")

    applied = list_markers(spark, manifests)
    last = applied[-1] if applied else None
    months: dict[str, list[str]] = json.loads(read_marker(spark, join(manifests, last))) if applied else {}
    landings = orders.select(_landing()).union(items.select(_landing())).distinct().collect()
    pending = sorted(name for name in {FIRST_LOAD, *(row[0] for row in landings)} if last is None or name > last)
    if pending:
        added = _write_months(_rows_since(orders, items, last), root)
        for last in pending:
            for month, folder in added.get(last, {}).items():
                months[month] = [*months.get(month, []), folder]
            create_marker(spark, join(manifests, last), json.dumps(months))
    reopened = [folder for folders in months.values() if len(folders) > 1 for folder in folders]
    if reopened:
        merged = _write_months(_read_months(spark, root, reopened).withColumn("landing", F.lit("merged")), root)["merged"]
        months |= {month: [folder] for month, folder in merged.items()}
        create_marker(spark, join(manifests, f"{last}-merged"), json.dumps(months))

    first_months = json.loads(read_marker(spark, join(manifests, FIRST_LOAD)))
    before = _read_months(spark, root, chain(*first_months.values())).withColumn("before", F.lit(True))
    after = _read_months(spark, root, chain(*months.values())).withColumn("before", F.lit(False))
    revenue_before = F.sum(F.when(F.col("before"), F.col("item_revenue"))).cast(REVENUE)
    revenue_after = F.sum(F.when(~F.col("before"), F.col("item_revenue"))).cast(REVENUE)
    return (
        before.unionByName(after)
        .groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(
            F.count_if("before").alias("lines_before"),
            F.count_if(~F.col("before")).alias("lines_after"),
            revenue_before.alias("revenue_before"),
            revenue_after.alias("revenue_after"),
        )
        .withColumn("restated", F.col("lines_after") > F.col("lines_before"))
        .orderBy(F.col("month").asc_nulls_last())
    )
