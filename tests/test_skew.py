"""A key holding a third of all rows is split across tasks, and results stay exact."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

import pytest

from martlens.functions.skew import join_per_key
from martlens.operators import model, persons
from pyspark.sql import functions as F

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skew_session(spark):
    previous = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _made_up_tables(spark, n_orders=60_000):
    # Made-up data: order "hot" carries a third of all item lines and person "P0" owns a third of
    # all orders; product ids are hashes so the rows do not compress away.
    ids = spark.range(n_orders)
    orders = ids.select(
        F.concat(F.lit("o"), F.col("id")).alias("order_id"),
        F.concat(F.lit("c"), F.col("id")).alias("customer_id"),
        F.lit("delivered").alias("order_status"),
        (F.lit("2022-01-01 08:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id") % 20_000))
        .alias("order_purchase_timestamp"),
    ).unionByName(
        spark.createDataFrame(
            [("hot", "chot", "delivered", datetime(2022, 1, 1, 8))],
            "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
        )
    )
    items = spark.range(n_orders * 3 // 2).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("o"), F.col("id") % n_orders))
        .alias("order_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("product_id"),
        F.lit("s1").alias("seller_id"),
        F.lit(Decimal("1.00")).cast("decimal(18,2)").alias("price"),
        F.lit(Decimal("0.10")).cast("decimal(18,2)").alias("freight_value"),
    )
    customers = ids.select(
        F.concat(F.lit("c"), F.col("id")).alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit("P0")).otherwise(F.concat(F.lit("P"), F.col("id"))).alias(
            "customer_unique_id"
        ),
    ).unionByName(spark.createDataFrame([("chot", "P0")], "customer_id string, customer_unique_id string"))
    return orders, items, customers


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_hot_order_is_split_in_the_fact_join(skew_session):
    orders, items, _ = _made_up_tables(skew_session)
    fact = model.fact_order_items(items, orders)
    plan = _final_plan(fact)
    assert "SortMergeJoin(skew=true)" in plan
    assert fact.count() == items.count()


def test_hot_person_is_spread_over_salts(skew_session):
    orders, _, customers = _made_up_tables(skew_session)
    result = persons.monthly_new_vs_returning_orders(orders, customers, hot_rows=1000)
    plan = _final_plan(result)
    # The person join is one shuffle join on the person and a salt.
    assert re.search(r"SortMergeJoin \[customer_unique_id#\d+, _salt#\d+\]", plan)
    assert sum(r.orders for r in result.collect()) == orders.count()
    plain = persons.monthly_new_vs_returning_orders(orders, customers)
    assert sorted(result.collect()) == sorted(plain.collect())


def test_split_join_equals_plain_join_for_any_weights(spark):
    # Made-up rows: keys k0..k9 with 1..10 rows each, weights unrelated to the real row counts.
    rows = spark.createDataFrame([(f"k{k}", i) for k in range(10) for i in range(k + 1)] + [(None, 0)], "key string, i int")
    per_key = spark.createDataFrame(
        [(f"k{k}", k * 10, (k * 7) % 5) for k in range(8)] + [(None, -1, 9)], "key string, value int, weight int"
    )
    split = join_per_key(rows, per_key, "key", "weight", hot_rows=2)
    plain = rows.join(per_key.drop("weight"), "key", "inner")
    assert sorted(split.collect()) == sorted(plain.collect())


NO_SPLIT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_key_rows_spread_over_tasks(spark):
    # Made-up rows: key "hot" holds 3,000 distinct rows, "cold" one; with hot_rows=500 the hot key
    # gets 6 salts.  Broadcast and adaptive splitting are off, so only the salts can spread it.
    previous = {key: spark.conf.get(key, None) for key in NO_SPLIT_SETTINGS}
    for key, value in NO_SPLIT_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(3000).select(F.lit("hot").alias("key"), F.col("id")).unionByName(
            spark.createDataFrame([("cold", 0)], "key string, id long")
        )
        per_key = spark.createDataFrame([("hot", 1, 3000), ("cold", 2, 1)], "key string, value int, weight int")

        def hot_task_sizes(joined):
            tasks = joined.where(F.col("key") == "hot").groupBy(F.spark_partition_id().alias("task")).count()
            return [r["count"] for r in tasks.collect()]

        plain = rows.join(per_key.drop("weight"), "key", "inner")
        assert hot_task_sizes(plain) == [3000]
        split = join_per_key(rows, per_key, "key", "weight", hot_rows=500)
        assert split.count() == 3001
        sizes = hot_task_sizes(split)
        assert sum(sizes) == 3000 and len(sizes) > 1 and max(sizes) <= 1500
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
