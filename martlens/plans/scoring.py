"""Learns, stores and applies the models of who buys again and how often."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import expected, model, scoring
from martlens.operators.persons import PERSON
from martlens.sources.lake import (
    commit_run,
    default_lake,
    join,
    latest_run,
    new_run_id,
    read_marker,
    source_key,
    stored,
    write_run,
)
from martlens.sources.readers import load_raw_tables

MODELS = "models/repeat_purchase"


def repeat_purchase_scores(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Score recent persons with a single purchase date by their chance of buying again within the horizon.

    Learns from persons whose first date lies at least ``HORIZON_DAYS`` before the last date of
    the data.  A fifth of them, chosen by a hash, is held out to measure the error.  The model
    and ``evaluation`` are stored in the lake.  If all examples ended alike, everyone gets that outcome.
    """
    lake, run, raw = lake_dir or default_lake(spark), new_run_id(), load_raw_tables(spark, source_dir)
    features = scoring.first_day_features(model.fact_order_items(raw.items, raw.orders), raw.orders, raw.customers, raw.products)
    persons = spark.read.parquet(write_run(features, join(lake, MODELS, "persons"), run))

    last_date = persons.agg(F.max("last_order_date")).first()[0]
    watched = F.datediff(F.lit(last_date), "first_order_date")
    returned = F.coalesce(F.datediff("second_order_date", "first_order_date") <= scoring.HORIZON_DAYS, F.lit(False))
    examples = persons.where(watched >= scoring.HORIZON_DAYS).withColumn("returned", returned.cast("int"))
    held_out = F.pmod(F.xxhash64(PERSON), F.lit(5)) == 0
    learned = scoring.fit_repeat_model(examples.where(~held_out))
    share = examples.agg(F.avg("returned")).first()[0] or 0.0

    tested = scoring.with_probability(learned, examples.where(held_out), share)
    losses = [scoring.log_loss(p) for p in (F.col("repeat_probability"), F.lit(share))]
    people, loss, share_loss = tested.agg(F.count("*"), *losses).first()
    if learned is not None:
        learned.write().save(join(lake, MODELS, run))
    result = {"held_out": people, "log_loss": loss, "log_loss_of_share": share_loss, "share_returned": share}
    commit_run(spark, join(lake, MODELS), run, json.dumps(result))

    recent = persons.where(F.col("second_order_date").isNull() & (watched < scoring.HORIZON_DAYS))
    return scoring.with_probability(learned, recent, share).select(PERSON, "first_order_date", "repeat_probability")


def evaluation(spark: SparkSession, lake_dir: str | None = None) -> dict:
    """Error of the newest stored model on held-out persons, beside that of the plain share of returning persons."""
    root = join(lake_dir or default_lake(spark), MODELS)
    return json.loads(read_marker(spark, join(root, "_committed", latest_run(spark, root))))


# Orders expected ---------------------------------------------------------------------

YEAR_DAYS = 365
HELD_OUT_DAYS = 180


def expected_orders(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Purchase dates of each person and how many more are expected in the coming year.

    A first model, learned without the latest ``HELD_OUT_DAYS`` days, is held against them.  The
    model learned from all days is stored with that comparison as ``models/expected_orders``.
    """
    raw = load_raw_tables(spark, source_dir)
    days = stored(expected.purchase_days(raw.orders, raw.customers), "purchase-days")
    last_day = days.agg(F.max("date")).first()[0]
    if last_day is None:
        return spark.createDataFrame([], f"{PERSON} string, purchase_dates bigint, expected_orders double")
    cut = last_day - timedelta(days=HELD_OUT_DAYS)
    earlier = expected.histories(days, cut)
    guessed = expected.with_expected(earlier, expected.learn_purchases(earlier), HELD_OUT_DAYS)
    later = days.where(F.col("date") > F.lit(cut)).groupBy("person").agg(F.count("*").alias("dates"))
    miss = F.col("expected_orders") - F.coalesce("dates", F.lit(0))
    held_out = guessed.join(later, "person", "left").agg(
        F.sum("expected_orders").alias("held_out_expected"), F.sum("dates").alias("held_out_bought"), F.avg(F.abs(miss)).alias("held_out_error")
    )
    persons = expected.histories(days, last_day)
    learned = expected.learn_purchases(persons)
    root, run = join(lake_dir or default_lake(spark), "models", "expected_orders", source_key(source_dir)), new_run_id()
    write_run(held_out.withColumns({name: F.lit(value) for name, value in asdict(learned).items()}), root, run)
    commit_run(spark, root, run)
    return expected.with_expected(persons, learned, YEAR_DAYS).select(
        F.col("person").alias(PERSON), (F.col("repeats") + 1).alias("purchase_dates"), "expected_orders"
    )
