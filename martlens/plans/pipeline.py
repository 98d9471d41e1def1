"""Batch pipelines that write: raw layer, star schema, dashboard files, monthly fact, quality checks.

Each pipeline writes every table of a run into folders of its own and marks
the run committed only after all of its data is written (see
``martlens.sources.lake``), so a rerun replaces the tables, a restart after a
stop never reads a half-written run, and nothing is appended twice.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from martlens.functions.sql_text import FACT_SQL
from martlens.operators import categories, growth, model, persons, profiling, quality
from martlens.plans import extracts
from martlens.sources.lake import (
    commit_run,
    create_marker,
    default_lake,
    exists,
    file_version,
    join,
    list_markers,
    new_run_id,
    read_latest,
    read_marker,
    source_key,
    write_run,
)
from martlens.sources.readers import CSV_TEXT, RawTables, load_raw_tables, raw_tables, read_csv_table, table_path
from martlens.sources.schemas import FACT_ORDER_ITEMS, RAW_SCHEMAS

RAW = "raw"
ANALYTICS = "analytics"
QUARANTINE = "quarantine"
EXPORTS = "exports"

LOAD_RAW_LAYER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in RAW_SCHEMAS
)

BUILD_STAR_SCHEMA_SQL = profiling.MODEL_ROW_COUNTS_SQL

EXPORT_DASHBOARD_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS extract_name, COUNT(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("executive_kpis", extracts.EXECUTIVE_KPIS_SQL),
        ("monthly_growth", extracts.MONTHLY_GROWTH_SQL),
        ("repeat_timing", extracts.REPEAT_TIMING_SQL),
        ("category_repeat_extract", extracts.CATEGORY_REPEAT_EXTRACT_SQL),
        ("category_pareto", extracts.CATEGORY_PARETO_SQL),
    )
)

INCREMENTAL_FACT_BY_MONTH_SQL = FACT_SQL

KPIS_FROM_STORED_MODEL_SQL = " UNION ALL ".join(
    f"SELECT '{kpi}' AS kpi, CAST({label} AS VARCHAR) AS label, '{measure}' AS measure, "
    f"CAST({measure} AS DECIMAL(38,6)) AS value FROM ({sql})"
    for kpi, label, measures, sql in (
        ("total_revenue", "NULL", ["total_revenue"], growth.TOTAL_REVENUE_SQL),
        ("total_orders", "NULL", ["total_orders"], growth.TOTAL_ORDERS_SQL),
        ("total_customers", "NULL", ["total_customers"], growth.TOTAL_CUSTOMERS_SQL),
        ("average_order_value", "NULL", ["average_order_value"], growth.AVERAGE_ORDER_VALUE_SQL),
        ("monthly_revenue", "CAST(month AS DATE)", ["monthly_revenue"], growth.MONTHLY_REVENUE_SQL),
        ("monthly_orders", "CAST(month AS DATE)", ["monthly_orders"], growth.MONTHLY_ORDERS_SQL),
        ("customer_type_counts", "customer_type", ["customer_count"], persons.CUSTOMER_TYPE_COUNTS_SQL),
        ("revenue_by_customer_type", "customer_type", ["total_revenue"], persons.REVENUE_BY_CUSTOMER_TYPE_SQL),
        ("days_to_repeat", "days_to_repeat", ["repeat_order_count"], persons.DAYS_TO_REPEAT_SQL),
        ("repeat_buckets", "repeat_bucket", ["repeat_orders"], persons.REPEAT_BUCKETS_SQL),
        (
            "category_repeat_share",
            "category",
            ["total_order_items", "repeat_items", "repeat_share_perc"],
            categories.CATEGORY_REPEAT_SHARE_SQL,
        ),
        ("category_revenue_share", "category", ["revenue", "revenue_share"], categories.CATEGORY_REVENUE_SHARE_SQL),
        (
            "category_cumulative_share",
            "category",
            ["revenue", "cumulative_revenue_share"],
            categories.CATEGORY_CUMULATIVE_SHARE_SQL,
        ),
    )
    for measure in measures
)

RAW_QUALITY_CHECKS_SQL = """
SELECT 'market_orders' AS table_name, 'null_key' AS check_name,
       (SELECT COUNT(*) FROM market_orders WHERE order_id IS NULL) AS failing_rows
UNION ALL SELECT 'market_orders', 'duplicate_rows',
       (SELECT COUNT(*) FROM market_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM market_orders))
UNION ALL SELECT 'market_orders', 'no_items',
       (SELECT COUNT(DISTINCT order_id) FROM market_orders o WHERE order_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id))
UNION ALL SELECT 'market_orders', 'no_customer',
       (SELECT COUNT(DISTINCT customer_id) FROM market_orders o WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 'order_items', 'null_key', (SELECT COUNT(*) FROM order_items WHERE order_id IS NULL)
UNION ALL SELECT 'order_items', 'duplicate_rows',
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_items', 'orphan_order',
       (SELECT COUNT(*) FROM order_items i WHERE order_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'order_items', 'unknown_product',
       (SELECT COUNT(*) FROM order_items i WHERE product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'customers', 'duplicate_rows',
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))
UNION ALL SELECT 'customers', 'conflicting_key',
       (SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers)
          WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'products', 'duplicate_rows',
       (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'products', 'conflicting_key',
       (SELECT COUNT(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products)
          WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'products', 'null_category', (SELECT COUNT(*) FROM products WHERE product_category_name IS NULL)
"""


# Catalog -----------------------------------------------------------------------------


def create_namespaces(spark: SparkSession, lake_dir: str) -> None:
    """Create the ``raw`` and ``analytics`` catalog databases if absent, located in the lake."""
    for namespace in (RAW, ANALYTICS):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{join(lake_dir, namespace)}'")


def register_table(spark: SparkSession, namespace: str, table: str, path: str) -> None:
    """Point catalog table ``namespace.table`` at a committed run folder.

    Only external tables are re-pointed; dropping one removes its catalog entry,
    never its files.
    """
    name = f"{namespace}.{table}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise RuntimeError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def _write_layer(spark: SparkSession, lake_dir: str, namespace: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write one run of several tables, commit them together, register them and return their folders."""
    run = new_run_id()
    paths = {name: write_run(df, join(lake_dir, namespace, name), run) for name, df in tables.items()}
    for name in tables:
        commit_run(spark, join(lake_dir, namespace, name), run)
    for name, path in paths.items():
        register_table(spark, namespace, name, path)
    return paths


def _written_counts(spark: SparkSession, paths: dict[str, str], key: str = "table_name") -> DataFrame:
    counts = profiling.row_counts({name: spark.read.parquet(path) for name, path in paths.items()})
    return counts.withColumnRenamed("table_name", key)


# Raw layer ---------------------------------------------------------------------------


def read_raw_inputs(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> RawTables:
    """The five raw inputs with their declared schemas, from Parquet or headed CSV files."""
    if source_format == "parquet":
        return load_raw_tables(spark, source_dir)
    if source_format == "csv":
        return raw_tables({name: read_csv_table(spark, join(source_dir, f"{name}.csv"), name) for name in RAW_SCHEMAS})
    raise ValueError(f"unknown source format {source_format!r}")


def load_raw_layer(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Write the five inputs unchanged as ``raw`` tables and report the rows written per table."""
    lake = lake_dir or default_lake(spark)
    create_namespaces(spark, lake)
    paths = _write_layer(spark, lake, RAW, read_raw_inputs(spark, source_dir, source_format).by_name())
    return _written_counts(spark, paths)


def raw_layer(spark: SparkSession, lake_dir: str | None = None) -> RawTables:
    """The newest committed raw layer."""
    lake = lake_dir or default_lake(spark)
    return raw_tables({name: read_latest(spark, join(lake, RAW, name)) for name in RAW_SCHEMAS})


# Star schema -------------------------------------------------------------------------


def star_schema(raw: RawTables) -> dict[str, DataFrame]:
    """The fact and the three dimensions as lazy DataFrames."""
    return {
        "fact_order_items": model.fact_order_items(raw.items, raw.orders),
        "dim_customers": model.dim_customers(raw.customers),
        "dim_products": model.dim_products(raw.products),
        "dim_sellers": model.dim_sellers(raw.sellers),
    }


def build_star_schema(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the fact and dimensions as ``analytics`` tables and report their row counts."""
    lake = lake_dir or default_lake(spark)
    create_namespaces(spark, lake)
    paths = _write_layer(spark, lake, ANALYTICS, star_schema(load_raw_tables(spark, source_dir)))
    return _written_counts(spark, paths)


# Indicators from the stored model -----------------------------------------------------


def _labelled_values(kpi: str, key: str | None, result: DataFrame) -> DataFrame:
    """A result as ``kpi, label, measure, value`` rows; ``key`` names the column that labels its rows."""
    label = F.lit(None) if key is None else F.col(key)
    if key is not None and result.schema[key].dataType == TimestampNTZType():
        label = F.to_date(label)
    values = [
        F.struct(F.lit(name).alias("measure"), F.col(name).cast("decimal(38,6)").alias("value"))
        for name in result.columns
        if name != key
    ]
    return result.select(F.lit(kpi).alias("kpi"), label.cast("string").alias("label"), F.inline(F.array(*values)))


def kpis_from_stored_model(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Store the star schema, then report growth, retention and category indicators from the stored tables.

    The join of item lines and orders runs once, for the stored fact, instead of once for
    each indicator.  One row per indicator, result row and value column.
    """
    lake, raw = lake_dir or default_lake(spark), load_raw_tables(spark, source_dir)
    create_namespaces(spark, lake)
    stored = {name: spark.read.parquet(path) for name, path in _write_layer(spark, lake, ANALYTICS, star_schema(raw)).items()}
    fact, products = stored["fact_order_items"], stored["dim_products"]
    orders, customers = raw.orders, raw.customers
    reports = [
        ("total_revenue", None, growth.total_revenue(fact)),
        ("total_orders", None, growth.total_orders(orders)),
        ("total_customers", None, growth.total_customers(orders)),
        ("average_order_value", None, growth.average_order_value(fact, orders)),
        ("monthly_revenue", "month", growth.monthly_revenue(fact)),
        ("monthly_orders", "month", growth.monthly_orders(orders)),
        ("customer_type_counts", "customer_type", persons.customer_type_counts(orders, customers)),
        ("revenue_by_customer_type", "customer_type", persons.revenue_by_customer_type(fact, orders, customers)),
        ("days_to_repeat", "days_to_repeat", persons.days_to_repeat(orders, customers)),
        ("repeat_buckets", "repeat_bucket", persons.repeat_buckets(orders, customers)),
        ("category_repeat_share", "category", categories.category_repeat_share(fact, orders, customers, products)),
        ("category_revenue_share", "category", categories.category_revenue_share(fact, products)),
        ("category_cumulative_share", "category", categories.category_cumulative_share(fact, products)),
    ]
    return reduce(DataFrame.unionByName, [_labelled_values(*report) for report in reports])


# Dashboard files ---------------------------------------------------------------------


def _write_extracts(
    spark: SparkSession, raw: RawTables, fact: DataFrame, products: DataFrame, stage: str, out: str
) -> dict[str, DataFrame]:
    """Write the five extracts as headed CSV files and return the text that the files hold.

    Each extract is small (one row per month, bucket or category) and is written
    as a single ordered file in its own folder ``<extract>/<run id>/``.  One query
    computes them all into the staging folder, so that they share scans and shuffles.
    """
    run = new_run_id()
    frames = {
        "executive_kpis": extracts.executive_kpis(fact, raw.orders, raw.customers),
        "monthly_growth": extracts.monthly_growth(fact, raw.orders),
        "repeat_timing": extracts.repeat_timing(raw.orders, raw.customers),
        "category_repeat_extract": extracts.category_repeat_extract(fact, raw.orders, raw.customers, products),
        "category_pareto": extracts.category_pareto(fact, products),
    }
    ordered = [
        df.select(F.lit(name).alias("extract_name"), F.monotonically_increasing_id().alias("position"), "*")
        for name, df in frames.items()
    ]
    together = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ordered)
    computed = spark.read.schema(together.schema).parquet(write_run(together, stage, "extracts"))
    paths = {}
    for name, df in frames.items():
        rows = computed.where(F.col("extract_name") == name).coalesce(1).sortWithinPartitions("position").select(*df.columns)
        paths[name] = write_run(rows, join(out, name), run, fmt="csv", header=True, **CSV_TEXT)
    for name in frames:
        commit_run(spark, join(out, name), run)
    reader = spark.read.options(header=True, multiLine=True, **CSV_TEXT)
    return {
        name: reader.schema(StructType([StructField(c, StringType()) for c in frames[name].columns])).csv(path)
        for name, path in paths.items()
    }


def export_dashboard_extracts(
    spark: SparkSession, source_dir: str, export_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Write the five dashboard extracts as headed CSV files and report the data rows written.

    The fact and the product dimension are materialised first, so the five
    extracts read the written tables instead of repeating the joins.
    """
    lake = lake_dir or default_lake(spark)
    raw = load_raw_tables(spark, source_dir)
    star = star_schema(raw)
    stage = join(lake, "staging", new_run_id())
    fact = spark.read.parquet(write_run(star["fact_order_items"], stage, "fact_order_items"))
    products = spark.read.parquet(write_run(star["dim_products"], stage, "dim_products"))
    written = _write_extracts(spark, raw, fact, products, stage, export_dir or join(lake, EXPORTS))
    counts = [
        frame.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("extract_name"), "row_count")
        for name, frame in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def extracts_from_csv(spark: SparkSession, csv_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Load the five headed CSV tables, build the star schema from them and write the dashboard extracts.

    Returns what the written files hold: ``extract_name, row_label, column_name, value`` for
    each value.  ``row_label`` is a row's first column; the one-row summary has none.
    """
    lake = lake_dir or default_lake(spark)
    create_namespaces(spark, lake)
    loaded = _write_layer(spark, lake, RAW, read_raw_inputs(spark, csv_dir, "csv").by_name())
    raw = raw_tables({name: spark.read.parquet(path) for name, path in loaded.items()})
    stored = _write_layer(spark, lake, ANALYTICS, star_schema(raw))
    fact, products = (spark.read.parquet(stored[name]) for name in ("fact_order_items", "dim_products"))
    stage, values = join(lake, "staging", new_run_id()), []
    for name, frame in _write_extracts(spark, raw, fact, products, stage, join(lake, EXPORTS)).items():
        labels = 0 if name == "executive_kpis" else 1
        label = F.col(frame.columns[0]) if labels else F.lit(None).cast("string")
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in frame.columns[labels:]]
        values.append(frame.select(F.lit(name).alias("extract_name"), label.alias("row_label"), F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, values)


# Monthly fact ------------------------------------------------------------------------


NULL_MONTH = "no-purchase-time"
MONTHS_PER_WRITE = 6


def _month_key(column: str) -> Column:
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit(NULL_MONTH))


def _month_digests(fact: DataFrame) -> set[tuple]:
    """Month, rows and a sum of row hashes for each month of a fact: equal for equal bags of rows."""
    row_hash = F.xxhash64(*fact.columns).cast("decimal(38,0)")
    digests = fact.groupBy(_month_key("order_date").alias("month")).agg(F.count("*"), F.sum(row_hash))
    return {tuple(row) for row in digests.collect()}


def incremental_fact_by_month(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append the fact one purchase month per commit and return the committed fact.

    The months not yet committed are built ``MONTHS_PER_WRITE`` at a time: one
    join of their orders with the item lines, written as a staging run
    partitioned by month (a rebalance lets adaptive execution split a busy
    month over several files).  Each month is then committed on its own by a
    marker naming its partition folder, before the next months are built.
    Staged but uncommitted months are never read, so a stop loses at most one
    write and leaves no partial or doubled month.  A later call builds only
    uncommitted months and those whose source rows have changed since, found by
    comparing digests; their newest marker counts.  If the source files are those of the
    last finished call, it reads the committed months and nothing else.  The month list
    comes from the orders and is bounded by the calendar.
    """
    lake = lake_dir or default_lake(spark)
    root = join(lake, ANALYTICS, "fact_order_items_by_month", source_key(source_dir))
    markers, finished = join(root, "_months"), join(root, "_finished")
    version = file_version(spark, *(table_path(source_dir, name) for name in ("market_orders", "order_items")))
    raw = load_raw_tables(spark, source_dir)

    def built(months: list[str]) -> DataFrame:
        return model.fact_order_items(raw.items, raw.orders.where(_month_key("order_purchase_timestamp").isin(months)))

    def stored() -> tuple[list[str], DataFrame]:
        # Marker names are "<month>@<run>"; in their order the newest of a month comes last.
        newest = dict(name.split("@") for name in list_markers(spark, markers))
        folders = [read_marker(spark, join(markers, f"{month}@{run}")) for month, run in newest.items()]
        rows = spark.read.schema(FACT_ORDER_ITEMS)
        filled = [folder for folder in folders if folder]
        return list(newest), rows.parquet(*filled) if filled else spark.createDataFrame([], FACT_ORDER_ITEMS)

    if [name.split("@")[1] for name in list_markers(spark, finished)][-1:] == [version]:
        return stored()[1]
    months = {r["month"] for r in raw.orders.select(_month_key("order_purchase_timestamp").alias("month")).distinct().collect()}
    committed, fact = stored()
    changed = {digest[0] for digest in _month_digests(built(committed)) ^ _month_digests(fact)} if committed else set()
    pending = sorted(months - set(committed) | changed)
    for first in range(0, len(pending), MONTHS_PER_WRITE):
        to_commit, run = pending[first : first + MONTHS_PER_WRITE], new_run_id()
        batch = built(to_commit).withColumn("month_key", _month_key("order_date"))
        staged = join(root, "staging", run)
        batch.hint("rebalance", "month_key").write.mode("errorifexists").partitionBy("month_key").parquet(staged)
        for month in to_commit:
            folder = join(staged, f"month_key={month}")
            create_marker(spark, join(markers, f"{month}@{run}"), folder if exists(spark, folder) else "")
    create_marker(spark, join(finished, f"{new_run_id()}@{version}"))
    return stored()[1]


# Quality checks ----------------------------------------------------------------------


def raw_quality_checks(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Count rows failing each key and reference check and write them to quarantine tables.

    The whole failing rows of each check go to ``quarantine/<table>/<check>/<run id>/``
    with the check's name.  Raw inputs are only read.  The counts are taken from the
    written quarantine rows.
    """
    lake = lake_dir or default_lake(spark)
    run = new_run_id()
    checks = [
        (table, check, count, write_run(rows.withColumn("check_name", F.lit(check)), join(lake, QUARANTINE, table, check), run))
        for table, check, rows, count in quality.failing_rows(load_raw_tables(spark, source_dir))
    ]
    for table, check, _, _ in checks:
        commit_run(spark, join(lake, QUARANTINE, table, check), run)
    counts = [
        spark.read.parquet(path)
        .agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("failing_rows"))
        .select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failing_rows")
        for table, check, count, path in checks
    ]
    return reduce(DataFrame.unionByName, counts)
