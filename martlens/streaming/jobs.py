"""Streaming jobs over the order, item and customer streams.

Stages are chained through exactly-once sinks, because Spark allows a
stream-stream join to be followed by further stateful steps only in append
mode:

* ``fact``: items joined with orders on ``order_id`` (inner stream-stream join,
  both sides kept in state so a line may arrive long before or after its
  order) and appended to a Parquet file sink;
* ``person_orders``: orders joined with customer rows on ``customer_id``,
  appended the same way;
* aggregates read those sinks as streams.  Aggregates with a bounded key
  (months, days, buckets) run in complete mode; per-person counts run in
  update mode and are appended per micro-batch to a log whose newest row per
  key is current.

Every stage keeps its checkpoint next to its output under
``<state root>/<source key>/``, so a restart resumes without losing or
repeating rows.  ``availableNow`` triggers process what has arrived and stop;
the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, DateType

from martlens.functions.expressions import customer_type_label, month_start_midnight, purchase_date
from martlens.functions.sql_text import FACT_SQL
from martlens.operators.growth import MONTHLY_ORDERS_SQL, MONTHLY_REVENUE_SQL, REVENUE
from martlens.operators.persons import CUSTOMER_TYPE_COUNTS_SQL, PERSON, REPEAT_BUCKETS_SQL, buckets_from_gaps, gaps_from_days
from martlens.plans import extracts
from martlens.sources.lake import default_lake, join, source_key
from martlens.sources.schemas import CUSTOMERS, FACT_ORDER_ITEMS, MARKET_ORDERS
from martlens.streaming.sources import BatchTable, append_to_file_sink, run_until_caught_up, stream_table

# Once every row has arrived, each stream's result equals its batch counterpart.
STREAM_FACT_ORDER_ITEMS_SQL = FACT_SQL
STREAM_MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL
STREAM_MONTHLY_ORDERS_SQL = MONTHLY_ORDERS_SQL
STREAM_CUSTOMER_TYPE_COUNTS_SQL = CUSTOMER_TYPE_COUNTS_SQL
STREAM_REPEAT_TIMING_SQL = REPEAT_BUCKETS_SQL
STREAM_EXECUTIVE_KPIS_SQL = extracts.EXECUTIVE_KPIS_SQL
STREAM_DAILY_REVENUE_SQL = f"""
SELECT CAST(order_date AS TIMESTAMP) AS window_start, CAST(SUM(item_revenue) AS DECIMAL(28,2)) AS revenue,
       COUNT(*) AS item_lines
FROM ({FACT_SQL}) WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PERSON_ORDERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField(PERSON, StringType()),
        StructField("order_id", StringType()),
        StructField("purchase_date", DateType()),
    ]
)


# Version of the stream definitions; a changed definition gets fresh checkpoints.
STATE_VERSION = "v1"


def state_root(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> str:
    """Folder of the sinks and checkpoints fed by one source folder."""
    return join(state_dir or join(default_lake(spark), "streams"), STATE_VERSION, source_key(source_dir))


# Stage 1: joined sinks ---------------------------------------------------------------


def run_fact_stream(spark: SparkSession, source_dir: str, root: str) -> str:
    """Keep the fact sink current: every item line joined with every order row of its id."""
    orders = (
        stream_table(spark, source_dir, "market_orders")
        .where(F.col("order_id").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp")
    )
    items = stream_table(spark, source_dir, "order_items").where(F.col("order_id").isNotNull())
    fact = items.join(orders, "order_id", "inner").select(
        "order_id",
        "product_id",
        "seller_id",
        "customer_id",
        purchase_date(F.col("order_purchase_timestamp")).alias("order_date"),
        F.col("price").alias("item_revenue"),
        "freight_value",
    )
    return append_to_file_sink(fact, join(root, "fact", "data"), join(root, "fact", "checkpoint"))


def run_person_orders_stream(spark: SparkSession, source_dir: str, root: str) -> str:
    """Keep the person-order sink current: every order row joined with every customer row of its id."""
    orders = (
        stream_table(spark, source_dir, "market_orders")
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id", "order_purchase_timestamp")
    )
    customers = (
        stream_table(spark, source_dir, "customers")
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", PERSON)
    )
    pairs = orders.join(customers, "customer_id", "inner").select(
        "customer_id", PERSON, "order_id", purchase_date(F.col("order_purchase_timestamp")).alias("purchase_date")
    )
    return append_to_file_sink(pairs, join(root, "person_orders", "data"), join(root, "person_orders", "checkpoint"))


def run_copy_stream(spark: SparkSession, source_dir: str, root: str, name: str) -> str:
    """Keep an exactly-once copy of one raw stream."""
    return append_to_file_sink(
        stream_table(spark, source_dir, name), join(root, name, "data"), join(root, name, "checkpoint")
    )


# Stage 2 helpers ---------------------------------------------------------------------


def complete_result(spark: SparkSession, aggregated: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Run a complete-mode aggregate and return its newest full result."""
    table = BatchTable(spark, join(root, "result"))
    run_until_caught_up(
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(table.write)
        .option("checkpointLocation", join(root, "checkpoint"))
    )
    return table.latest(schema)


def _update_log(spark: SparkSession, aggregated: DataFrame, root: str, schema: StructType, keys: list[str]):
    """Run an update-mode aggregate and return the newest row per key from its log."""
    table = BatchTable(spark, join(root, "log"))
    run_until_caught_up(
        aggregated.writeStream.outputMode("update")
        .foreachBatch(table.write)
        .option("checkpointLocation", join(root, "checkpoint"))
    )
    return table.newest(schema, keys)


# Jobs --------------------------------------------------------------------------------


def stream_fact_order_items(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """The fact as maintained by the streaming join, read from its sink."""
    root = state_root(spark, source_dir, state_dir)
    return spark.read.schema(FACT_ORDER_ITEMS).parquet(run_fact_stream(spark, source_dir, root))


def stream_monthly_revenue(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running revenue per purchase month over the streamed fact."""
    root = state_root(spark, source_dir, state_dir)
    fact = spark.readStream.schema(FACT_ORDER_ITEMS).parquet(run_fact_stream(spark, source_dir, root))
    monthly = fact.groupBy(month_start_midnight(F.col("order_date")).alias("month")).agg(
        F.sum("item_revenue").cast(REVENUE).alias("monthly_revenue")
    )
    schema = StructType([StructField("month", TimestampNTZType()), StructField("monthly_revenue", REVENUE)])
    result = complete_result(spark, monthly, join(root, "monthly_revenue"), schema)
    return result.orderBy(F.col("month").asc_nulls_last())


def stream_monthly_orders(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running distinct orders per purchase month; an order arriving again is not recounted."""
    root = state_root(spark, source_dir, state_dir)
    orders = stream_table(spark, source_dir, "market_orders").select(
        month_start_midnight(F.col("order_purchase_timestamp")).alias("month"), "order_id"
    )
    monthly = (
        orders.dropDuplicates(["month", "order_id"])
        .groupBy("month")
        .agg(F.count("order_id").alias("monthly_orders"))
    )
    schema = StructType([StructField("month", TimestampNTZType()), StructField("monthly_orders", LongType())])
    return complete_result(spark, monthly, join(root, "monthly_orders"), schema).orderBy(F.col("month").asc_nulls_last())


def stream_daily_revenue(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Revenue and item lines in one-day event-time windows of the purchase time."""
    root = state_root(spark, source_dir, state_dir)
    fact = spark.readStream.schema(FACT_ORDER_ITEMS).parquet(run_fact_stream(spark, source_dir, root))
    daily = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.window(F.col("order_date").cast("timestamp_ntz"), "1 day").alias("day"))
        .agg(F.sum("item_revenue").cast(REVENUE).alias("revenue"), F.count("*").alias("item_lines"))
        .select(F.col("day.start").alias("window_start"), "revenue", "item_lines")
    )
    schema = StructType(
        [
            StructField("window_start", TimestampNTZType()),
            StructField("revenue", REVENUE),
            StructField("item_lines", LongType()),
        ]
    )
    return complete_result(spark, daily, join(root, "daily_revenue"), schema).orderBy("window_start")


def _person_order_counts(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Current distinct order count per person, maintained in streaming state."""
    pairs = spark.readStream.schema(PERSON_ORDERS).parquet(run_person_orders_stream(spark, source_dir, root))
    counts = (
        pairs.select(PERSON, "order_id")
        .dropDuplicates([PERSON, "order_id"])
        .groupBy(PERSON)
        .agg(F.count("order_id").alias("order_count"))
    )
    schema = StructType([StructField(PERSON, StringType()), StructField("order_count", LongType())])
    return _update_log(spark, counts, join(root, "person_order_counts"), schema, [PERSON])


def stream_customer_type_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running numbers of one-time and repeat persons; labels move as orders arrive."""
    root = state_root(spark, source_dir, state_dir)
    counts = _person_order_counts(spark, source_dir, root)
    return (
        counts.select(customer_type_label(F.col("order_count")).alias("customer_type"))
        .groupBy("customer_type")
        .agg(F.count("*").alias("customer_count"))
    )


def stream_repeat_timing(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running repeat-timing buckets; a late purchase can lower a first date and move repeats."""
    root = state_root(spark, source_dir, state_dir)
    pairs = spark.readStream.schema(PERSON_ORDERS).parquet(run_person_orders_stream(spark, source_dir, root))
    daily = (
        pairs.where(F.col(PERSON).isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy(PERSON, "purchase_date")
        .agg(F.count("*").alias("purchases"))
    )
    schema = StructType(
        [StructField(PERSON, StringType()), StructField("purchase_date", DateType()), StructField("purchases", LongType())]
    )
    days = _update_log(spark, daily, join(root, "person_days"), schema, [PERSON, "purchase_date"])
    return buckets_from_gaps(gaps_from_days(days))


def stream_executive_kpis(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """The executive summary over the streamed fact and exactly-once copies of orders and customers.

    Repeat revenue follows the persons' current order counts, so a person who
    becomes a repeat buyer has all earlier revenue counted too.
    """
    root = state_root(spark, source_dir, state_dir)
    fact = spark.read.schema(FACT_ORDER_ITEMS).parquet(run_fact_stream(spark, source_dir, root))
    orders = spark.read.schema(MARKET_ORDERS).parquet(run_copy_stream(spark, source_dir, root, "market_orders"))
    customers = spark.read.schema(CUSTOMERS).parquet(run_copy_stream(spark, source_dir, root, "customers"))
    return extracts.executive_kpis(fact, orders, customers)

