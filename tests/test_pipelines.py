"""Writing pipelines: reruns replace, restarts resume, files round-trip."""

from __future__ import annotations

import csv
import glob
import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martlens.plans import pipeline, refresh, scoring
from martlens.sources.lake import exists, join, latest_run, list_markers, source_key
from martlens.sources.readers import read_csv_table, read_parquet_table
from tests.compare import assert_same_bag, duckdb_over
from tests.conftest import table_dir
from tests.edge_tables import edge_tables


@pytest.fixture(scope="module")
def odd():
    path = table_dir("odd")
    return path, duckdb_over(path)


def test_load_raw_layer_twice_gives_same_tables(spark, odd, scratch_dir):
    path, con = odd
    for _ in range(2):
        assert_same_bag(pipeline.load_raw_layer(spark, path, lake_dir=scratch_dir), con, pipeline.LOAD_RAW_LAYER_SQL)
    assert spark.table("raw.order_items").count() == con.sql("SELECT COUNT(*) FROM order_items").fetchall()[0][0]
    assert spark.table("raw.market_orders").schema["order_purchase_timestamp"].dataType.typeName() == "timestamp_ntz"


def test_build_star_schema_never_doubles_the_fact(spark, odd, scratch_dir):
    path, con = odd
    for _ in range(2):
        assert_same_bag(pipeline.build_star_schema(spark, path, lake_dir=scratch_dir), con, pipeline.BUILD_STAR_SCHEMA_SQL)
    fact_rows = con.sql(f"SELECT COUNT(*) FROM ({pipeline.INCREMENTAL_FACT_BY_MONTH_SQL})").fetchall()[0][0]
    assert spark.table("analytics.fact_order_items").count() == fact_rows


def test_export_keeps_order_labels_and_nulls(spark, odd, scratch_dir):
    path, con = odd
    out = join(scratch_dir, "exports")
    counts = pipeline.export_dashboard_extracts(spark, path, export_dir=out, lake_dir=scratch_dir)
    assert_same_bag(counts, con, pipeline.EXPORT_DASHBOARD_EXTRACTS_SQL)
    run = latest_run(spark, join(out, "repeat_timing"))
    (part,) = glob.glob(os.path.join(out, "repeat_timing", run, "part-*.csv"))
    with open(part, encoding="utf-8") as handle:
        rows = list(csv.reader(handle))
    assert rows[0] == ["repeat_bucket", "repeat_orders"]
    expected = con.sql(pipeline.extracts.REPEAT_TIMING_SQL).fetchall()
    assert sorted((r[0], int(r[1])) for r in rows[1:]) == sorted(expected)
    assert [int(r[1]) for r in rows[1:]] == sorted((int(r[1]) for r in rows[1:]), reverse=True)
    assert any("–" in r[0] for r in rows[1:])
    run = latest_run(spark, join(out, "category_pareto"))
    (part,) = glob.glob(os.path.join(out, "category_pareto", run, "part-*.csv"))
    with open(part, encoding="utf-8") as handle:
        pareto = list(csv.reader(handle))[1:]
    assert any(r[0] == "" for r in pareto), "the null category is written as an empty value"
    shares = [float(r[2]) for r in pareto if r[2]]
    assert shares == sorted(shares)


def test_extracts_are_computed_together_and_keep_their_order(spark, odd, scratch_dir, monkeypatch):
    write, read = pipeline.write_run, []

    def watched(df, *args, fmt="parquet", **options):
        read.extend(df.inputFiles() if fmt == "csv" else [])
        return write(df, *args, fmt=fmt, **options)

    monkeypatch.setattr(pipeline, "write_run", watched)
    pipeline.export_dashboard_extracts(spark, odd[0], export_dir=join(scratch_dir, "exports"), lake_dir=scratch_dir)
    assert read and all("/extracts/" in file for file in read), "no file scans the tables again"
    raw = pipeline.load_raw_tables(spark, odd[0])
    star = pipeline.star_schema(raw)
    ordered = pipeline.extracts.category_repeat_extract(star["fact_order_items"], raw.orders, raw.customers, star["dim_products"])
    (part,) = glob.glob(os.path.join(scratch_dir, "exports", "category_repeat_extract", "*", "part-*.csv"))
    with open(part, encoding="utf-8", newline="") as handle:
        written = [row[0] for row in csv.reader(handle)][1:]
    assert written == [row[0] or "" for row in ordered.collect()]


def test_incremental_fact_resumes_without_loss_or_doubling(spark, odd, scratch_dir, monkeypatch):
    path, con = odd
    committed, commit = [], pipeline.create_marker

    def stop_after_eight(session, marker, text=""):
        if len(committed) == 8:
            raise OSError("the write was stopped")
        committed.append(marker)
        commit(session, marker, text)

    with monkeypatch.context() as broken:
        broken.setattr(pipeline, "create_marker", stop_after_eight)
        with pytest.raises(OSError):
            pipeline.incremental_fact_by_month(spark, path, lake_dir=scratch_dir)
    assert all(exists(spark, marker) for marker in committed)
    final = pipeline.incremental_fact_by_month(spark, path, lake_dir=scratch_dir)
    assert_same_bag(final, con, pipeline.INCREMENTAL_FACT_BY_MONTH_SQL)
    monkeypatch.setattr(pipeline.model, "fact_order_items", None)  # a rerun over the same files joins nothing
    rerun = pipeline.incremental_fact_by_month(spark, path, lake_dir=scratch_dir)
    assert rerun.count() == final.count()


def test_late_row_reopens_its_month_only(spark, scratch_dir):
    source, lake = join(scratch_dir, "source"), join(scratch_dir, "lake")
    raw = edge_tables(spark)
    for name, table in raw.by_name().items():
        table.write.parquet(join(source, f"{name}.parquet"))
    first = pipeline.incremental_fact_by_month(spark, source, lake_dir=lake)
    assert first.count() == 14
    # A made-up line for an order of April, which had none.
    late = spark.createDataFrame([("o13", 1, "p1", "s1", None, Decimal(5), Decimal(1))], raw.items.schema)
    late.write.mode("append").parquet(join(source, "order_items.parquet"))
    markers = join(lake, "analytics", "fact_order_items_by_month", source_key(source), "_months")
    before = set(list_markers(spark, markers))
    fact = pipeline.incremental_fact_by_month(spark, source, lake_dir=lake)
    assert fact.count() == 15 and fact.where("order_id = 'o13'").count() == 1
    assert [name.split("@")[0] for name in set(list_markers(spark, markers)) - before] == ["2021-04"]


def test_stored_model_gives_the_same_indicators_twice(spark, odd, scratch_dir):
    path, con = odd
    for _ in range(2):
        report = pipeline.kpis_from_stored_model(spark, path, lake_dir=scratch_dir)
    assert_same_bag(report, con, pipeline.KPIS_FROM_STORED_MODEL_SQL)


def test_deliveries_resume_after_a_stop(spark, odd, scratch_dir, monkeypatch):
    path, con = odd
    done, commit = [], refresh.create_marker

    def stop_after_three(session, marker, text=""):
        if len(done) == 3:
            raise OSError("the write was stopped")
        done.append(marker)
        commit(session, marker, text)

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "create_marker", stop_after_three)
        with pytest.raises(OSError):
            refresh.refresh_fact_with_arrivals(spark, path, lake_dir=scratch_dir)
    for _ in range(2):
        report = refresh.refresh_fact_with_arrivals(spark, path, lake_dir=scratch_dir)
        assert_same_bag(report, con, refresh.REFRESH_FACT_WITH_ARRIVALS_SQL)


def test_deliveries_rewrite_a_month_once(spark, odd, scratch_dir, monkeypatch):
    path, _ = odd
    writes, write = [], refresh._write_months
    monkeypatch.setattr(refresh, "_write_months", lambda fact, root: writes.append(fact) or write(fact, root))
    refresh.refresh_fact_with_arrivals(spark, path, lake_dir=scratch_dir)
    assert len(writes) == 2  # all new rows, then the months that they changed
    refresh.refresh_fact_with_arrivals(spark, path, lake_dir=scratch_dir)
    assert len(writes) == 2


def test_scores_beat_the_plain_share(spark, scratch_dir):
    # Made-up buyers: those who begin with "alpha" return after ten days, the others never.
    orders, items, customers = [], [], []
    for n in range(600):
        product = ("p1", "p2")[n % 2]
        for visit in range(2 if product == "p1" and n < 500 else 1):
            order = f"o{n}-{visit}"
            day = datetime(2021, 1 if n < 500 else 12, 1) + timedelta(days=n % 20 + 10 * visit)
            orders.append((order, order, "delivered", day, None, None, None, None))
            customers.append((order, f"P{n}", None, None, "SP"))
            items.append((order, 1, product, "s1", None, Decimal(10), Decimal(1)))
    for name, table in edge_tables(spark, orders, items, customers).by_name().items():
        table.write.parquet(join(scratch_dir, f"{name}.parquet"))
    found = scoring.repeat_purchase_scores(spark, scratch_dir, lake_dir=scratch_dir).collect()
    assert len(found) == 100
    chances = {row["customer_unique_id"]: row["repeat_probability"] for row in found}
    assert min(chances[f"P{n}"] for n in range(500, 600, 2)) > 0.8
    assert max(chances[f"P{n}"] for n in range(501, 600, 2)) < 0.2
    error = scoring.evaluation(spark, scratch_dir)
    assert error["held_out"] > 50 and error["log_loss"] < error["log_loss_of_share"] / 2


def test_quality_checks_count_and_quarantine(spark, odd, scratch_dir):
    path, con = odd
    counts = pipeline.raw_quality_checks(spark, path, lake_dir=scratch_dir)
    assert_same_bag(counts, con, pipeline.RAW_QUALITY_CHECKS_SQL)
    run = latest_run(spark, join(scratch_dir, "quarantine", "order_items", "orphan_order"))
    orphans = spark.read.parquet(join(scratch_dir, "quarantine", "order_items", "orphan_order", run))
    assert orphans.where(F.col("check_name") != "orphan_order").count() == 0
    assert counts.count() == 13


def test_csv_load_round_trip_and_malformed_input(spark, scratch_dir):
    made_up = [
        ("o1", "c1", "delivered", "2021-01-01 10:00:00", "", "", "", ""),
        ("o2", "c2", "Delivered ", "2021-02-01 00:00:01", "", "", "", ""),
    ]
    folder = os.path.join(scratch_dir, "market_orders.csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8", newline="") as handle:
        writer = csv.writer(handle)
        writer.writerow(["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                         "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
                         "order_estimated_delivery_date"])
        writer.writerows(made_up)
    rows = read_csv_table(spark, folder, "market_orders").orderBy("order_id").collect()
    assert [r.order_status for r in rows] == ["delivered", "Delivered "]
    assert rows[0].order_approved_at is None
    bad = os.path.join(scratch_dir, "order_items.csv")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.csv"), "w", encoding="utf-8") as handle:
        # Made-up malformed line: the item number is not an integer.
        handle.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n")
        handle.write("o1,first,p1,s1,2021-01-02 00:00:00,10.00,1.00\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv_table(spark, bad, "order_items").collect()


def test_source_key_keeps_uri_schemes_and_trailing_slashes_apart():
    assert source_key("s3a://bucket/market/") == source_key("s3a://bucket/market")
    assert source_key("s3a://bucket/market") != source_key("hdfs://bucket/market")
    assert source_key("relative/market") == source_key(os.path.abspath("relative/market") + "/")


def test_missing_column_stops_the_load(spark, odd, scratch_dir):
    path, _ = odd
    items = spark.read.parquet(join(path, "order_items.parquet")).withColumnRenamed("price", "cost")
    items.write.parquet(join(scratch_dir, "order_items.parquet"))
    with pytest.raises(ValueError, match="price"):
        read_parquet_table(spark, scratch_dir, "order_items")


def _write_csv(folder: str, name: str, header: list[str], rows: list[tuple]) -> None:
    with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as handle:
        csv.writer(handle).writerows([header, *rows])


ITEM_HEADER = ["price", "freight_value", "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date"]


def test_csv_columns_are_matched_by_name(spark, scratch_dir):
    made_up = [("10.5", "1", "o1", "1", "p1", "s1", "2021-01-02 00:00:00"), ("", "2.25", "o2", "1", ' "a",\nb ', "", "")]
    _write_csv(scratch_dir, "order_items", ITEM_HEADER, made_up)
    found = read_csv_table(spark, join(scratch_dir, "order_items.csv"), "order_items").orderBy("order_id").collect()
    assert tuple(found[0]) == ("o1", 1, "p1", "s1", datetime(2021, 1, 2), Decimal("10.50"), Decimal("1.00"))
    assert tuple(found[1]) == ("o2", 1, ' "a",\nb ', None, None, None, Decimal("2.25"))


@pytest.mark.parametrize("price", ["12.345", "cheap"])
def test_csv_price_that_does_not_fit_stops_the_load(spark, scratch_dir, price):
    _write_csv(scratch_dir, "order_items", ITEM_HEADER, [(price, "1", "o1", "1", "p1", "s1", "")])
    with pytest.raises((PySparkException, Py4JJavaError), match="price"):
        read_csv_table(spark, join(scratch_dir, "order_items.csv"), "order_items").collect()


def test_csv_without_a_column_stops_the_load(spark, scratch_dir):
    _write_csv(scratch_dir, "order_items", ITEM_HEADER[1:], [])
    with pytest.raises(ValueError, match="price"):
        read_csv_table(spark, join(scratch_dir, "order_items.csv"), "order_items")
