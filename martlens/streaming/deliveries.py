"""Streams that follow deliveries one after the other, and visits of users.

The order table is the first delivery; the rows of ``order_arrivals`` follow, one delivery per
landing time.  Each delivery is one micro-batch: it is moved into the folder that the stream
watches only when the one before has been processed.  So the watermark, the stream's clock,
moves on between deliveries and never within one.  Checkpoints remember what was read, and a
restart goes on with the next delivery.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from martlens.functions.expressions import month_start_midnight, utc_instant
from martlens.sources.lake import join, list_markers, make_folder, move_into_place, new_run_id
from martlens.sources.readers import read_parquet_table
from martlens.sources.schemas import TABLE_SCHEMAS
from martlens.streaming.jobs import complete_result, state_root
from martlens.streaming.sources import BatchTable, stream_table

# Half an hour of silence ends a visit.  A session window takes in an event at its very end, so it is a microsecond shorter.
VISIT_GAP = "29 minutes 59 seconds 999999 microseconds"

STREAM_ORDERS_WITH_WATERMARK_SQL = """
WITH d AS (
  SELECT TIMESTAMP '1970-01-01' AS landed, order_id, order_purchase_timestamp AS bought FROM market_orders
  UNION ALL SELECT landed_at, order_id, order_purchase_timestamp FROM order_arrivals
), latest AS (SELECT landed, MAX(bought) AS bought FROM d GROUP BY landed),
clock AS (
  SELECT landed, MAX(bought) OVER (ORDER BY landed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM latest
)
SELECT date_trunc('month', d.bought)::TIMESTAMP AS month, COUNT(DISTINCT d.order_id) AS monthly_orders
FROM d JOIN clock USING (landed)
WHERE d.bought IS NOT NULL AND (before IS NULL OR d.bought > before - INTERVAL 7 DAY) GROUP BY 1
"""

STREAM_LATE_DELIVERIES_SQL = """
WITH r AS (
  SELECT NULL::TIMESTAMP AS landed_at, order_id, order_purchase_timestamp AS bought,
         order_estimated_delivery_date AS promised, order_delivered_customer_date AS delivered FROM market_orders
  UNION ALL SELECT landed_at, order_id, order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date
  FROM order_arrivals
), clock AS (SELECT CAST(GREATEST(MAX(landed_at), MAX(bought)) AS DATE) AS today FROM r),
o AS (
  SELECT order_id, CAST(MIN(promised) AS DATE) AS promised_date, MIN(delivered) AS delivered_at
  FROM r WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, promised_date, delivered_at FROM o, clock
WHERE today > promised_date AND (delivered_at IS NULL OR CAST(delivered_at AS DATE) > promised_date)
"""

STREAM_VISITS_SQL = """
WITH e AS (SELECT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, COALESCE(ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, TRUE) AS starts FROM e),
v AS (SELECT *, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(DISTINCT event_id) AS events,
       COUNT(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""


# Deliveries --------------------------------------------------------------------------


def delivered_orders(spark: SparkSession, source_dir: str, landing: str) -> DataFrame:
    """The stream of order rows: the first load, then the deliveries in the landing folder; ``landed_at`` is null for the first."""
    first = stream_table(spark, source_dir, "market_orders", at_once=True)
    schema = TABLE_SCHEMAS["order_arrivals"]
    later = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(make_folder(spark, landing))
    return later.unionByName(first, allowMissingColumns=True)


def follow_deliveries(spark: SparkSession, source_dir: str, root: str, landing: str, writer: DataStreamWriter) -> None:
    """Run the stream over the first load, then over one delivery after the other as each lands in the landing folder.

    The stream runs once for all of them, so its state stays loaded from one delivery to the next.
    """
    night = F.date_format("landed_at", "yyyyMMdd'T'HHmmssSSSSSS")
    arrivals = read_parquet_table(spark, source_dir, "order_arrivals").withColumn("night", night)
    known = set(list_markers(spark, landing))
    pending = [row.night for row in arrivals.select("night").distinct().orderBy("night").collect() if row.night not in known]
    if pending:
        incoming = join(root, "incoming", new_run_id())
        arrivals.where(F.col("night").isin(pending)).hint("rebalance", "night").write.partitionBy("night").parquet(incoming)
    query = writer.option("checkpointLocation", join(root, "checkpoint")).start()
    try:
        query.processAllAvailable()  # the first load, and whatever had landed when an earlier run stopped
        for name in pending:
            move_into_place(spark, join(incoming, f"night={name}"), join(landing, name))
            query.processAllAvailable()
    finally:
        query.stop()


# Monthly orders ----------------------------------------------------------------------


def stream_orders_with_watermark(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, delay: str = "7 days"
) -> DataFrame:
    """Monthly distinct orders, without rows that arrive too late.

    A row is late if it was bought ``delay`` or more before the latest purchase of all earlier
    deliveries.  An order that lands twice counts once per month.  The stream remembers which orders
    were counted; each micro-batch adds its new ones to the stored counts.
    """
    root = join(state_root(spark, source_dir, state_dir), f"orders_counted_within_{delay.replace(' ', '_')}")
    schema = StructType([StructField("month", TimestampNTZType()), StructField("monthly_orders", LongType())])
    landing, result = join(root, "landed"), BatchTable(spark, join(root, "result"))
    bought = F.col("order_purchase_timestamp")
    orders = (
        delivered_orders(spark, source_dir, landing)
        .where(bought.isNotNull())
        .select("order_id", month_start_midnight(bought).alias("month"), utc_instant(bought).alias("event_time"))
        .withWatermark("event_time", delay)
        .dropDuplicates(["month", "order_id"])  # drops late rows too, as long as event_time is kept
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("month", F.col("order_id").isNotNull().cast("bigint").alias("monthly_orders"))
        totals = result.latest(schema).unionByName(new).groupBy("month").agg(F.sum("monthly_orders").alias("monthly_orders"))
        result.write(totals.coalesce(1), batch_id)  # one row per month

    follow_deliveries(spark, source_dir, root, landing, orders.writeStream.outputMode("append").foreachBatch(add))
    return result.latest(schema).orderBy("month")


# Late deliveries ---------------------------------------------------------------------

LATE_REPORT = "order_id string, promised_date date, delivered_at timestamp_ntz, late boolean, waiting boolean"


def judge_orders(changed: DataFrame, waiting: DataFrame, today: date | None) -> DataFrame:
    """Rows of ``LATE_REPORT`` for the orders that changed and for those that were waiting for their promised date.

    An order not delivered in time is late once ``today`` is after its promised date, and waits until then.
    """
    orders = changed.unionByName(waiting.join(changed, "order_id", "left_anti"))
    in_time = F.coalesce(F.to_date("delivered_at") <= F.col("promised_date"), F.col("promised_date").isNull())
    over = F.coalesce(F.col("promised_date") < F.lit(today).cast("date"), F.lit(False))
    return orders.withColumns({"late": ~in_time & over, "waiting": ~in_time & ~over})


def stream_late_deliveries(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Orders whose promised date has passed without delivery, as of the latest purchase or landing time.

    Each is reported once, even if none of its rows arrives when the date passes; a later row that
    shows delivery in time withdraws the report.
    """
    root = join(state_root(spark, source_dir, state_dir), "late_orders")
    landing, reports = join(root, "landed"), BatchTable(spark, join(root, "reports"))
    schema = spark.createDataFrame([], LATE_REPORT).schema
    # The rollup's total row carries the clock.
    orders = (
        delivered_orders(spark, source_dir, landing)
        .rollup("order_id")
        .agg(
            F.to_date(F.min("order_estimated_delivery_date")).alias("promised_date"),
            F.min("order_delivered_customer_date").alias("delivered_at"),
            F.max(F.greatest("order_purchase_timestamp", "landed_at")).alias("clock"),
            F.grouping("order_id").alias("total"),
        )
    )

    def report(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for total in batch.where("total = 1").select(F.to_date("clock").alias("today")).collect():  # none if no row came
            changed = batch.where("total = 0 AND order_id IS NOT NULL").select("order_id", "promised_date", "delivered_at")
            waiting = reports.latest(schema).where("waiting").select(*changed.columns)
            reports.write(judge_orders(changed, waiting, total.today), batch_id)
        batch.unpersist()

    follow_deliveries(spark, source_dir, root, landing, orders.writeStream.outputMode("update").foreachBatch(report))
    return reports.newest(schema, ["order_id"]).where("late").select("order_id", "promised_date", "delivered_at")


# Visits ------------------------------------------------------------------------------


def stream_visits(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Visits of users: events that follow each other by less than half an hour.

    No event is dropped as late: one that falls between two visits joins them.
    """
    root = join(state_root(spark, source_dir, state_dir), "visits")
    events = stream_table(spark, source_dir, "events").where("user_id IS NOT NULL AND ts IS NOT NULL")
    visits = (
        events.groupBy("user_id", F.session_window("ts", VISIT_GAP).alias("visit"))
        .agg(
            F.min("ts").alias("visit_start"),
            F.max("ts").alias("visit_end"),
            F.size(F.collect_set("event_id")).cast("bigint").alias("events"),
            F.size(F.collect_set(F.when(F.col("event_type") == "purchase", F.col("event_id")))).cast("bigint").alias("purchases"),
        )
        .drop("visit")
    )
    schema = StructType(
        [
            StructField("user_id", LongType()),
            StructField("visit_start", TimestampNTZType()),
            StructField("visit_end", TimestampNTZType()),
            StructField("events", LongType()),
            StructField("purchases", LongType()),
        ]
    )
    return complete_result(spark, visits, root, schema)
