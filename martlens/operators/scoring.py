"""Chance that a first-time buyer buys again soon, learned from earlier buyers.

Persons whose first purchase lies far enough back are examples: they did or did not come back
within the horizon.  A logistic regression learns from what was known at the end of the first
date: orders, item lines, spend, categories and place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import purchase_date
from martlens.operators.persons import PERSON, first_purchase_dates

HORIZON_DAYS = 90

# The prior that keeps weights small counts as much as this many examples.
PRIOR_EXAMPLES = 5
TRAIT_FEATURES = 2**14


def first_day_features(fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per person: purchase dates, and orders, lines, spend and traits of the first date.

    ``traits`` lists the first date's categories and the person's states, unknown ones included.
    """
    persons = customers.select("customer_id", PERSON, "customer_state").where(F.col(PERSON).isNotNull())
    day = purchase_date(F.col("order_purchase_timestamp")).alias("day")
    visits = (
        orders.select("customer_id", "order_id", day)
        .where("day IS NOT NULL")
        .join(persons, "customer_id")
        .groupBy(PERSON, "day")
        .agg(F.count_distinct("order_id").alias("orders"), F.collect_set(_trait("state", "customer_state")).alias("states"))
    )
    categories = products.groupBy("product_id").agg(F.min("product_category_name").alias("category"))
    bought = (
        fact.where("order_date IS NOT NULL")
        .groupBy("customer_id", "product_id", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("lines"), F.sum("item_revenue").alias("spend"))
        .join(categories, "product_id", "left")
        .join(persons.drop("customer_state"), "customer_id")
        .groupBy(PERSON, "day")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("spend").cast("double").alias("spend"),
            F.collect_set(_trait("category", "category")).alias("categories"),
        )
    )
    dates = first_purchase_dates(orders, customers).withColumn("day", F.col("first_order_date"))
    traits = F.concat("states", F.coalesce("categories", F.array().cast("array<string>")))
    return (
        dates.join(visits, [PERSON, "day"])
        .join(bought, [PERSON, "day"], "left")
        .select(
            *[PERSON, "first_order_date", "second_order_date", "last_order_date"],
            F.col("orders").cast("double").alias("orders"),
            F.log1p(F.coalesce("lines", F.lit(0))).alias("lines"),
            F.log1p(F.greatest(F.coalesce("spend", F.lit(0.0)), F.lit(0.0))).alias("spend"),
            traits.alias("traits"),
        )
    )


def _trait(kind: str, column: str) -> Column:
    return F.concat(F.lit(f"{kind}="), F.coalesce(column, F.lit("")))


def fit_repeat_model(examples: DataFrame):
    """Learn ``returned`` (0 or 1) from the features; None without examples of both kinds."""
    kinds = {row["returned"]: row["count"] for row in examples.groupBy("returned").count().collect()}
    if len(kinds) < 2:
        return None
    stages = [
        HashingTF(inputCol="traits", outputCol="hashed", numFeatures=TRAIT_FEATURES, binary=True),
        VectorAssembler(inputCols=["orders", "lines", "spend", "hashed"], outputCol="features"),
        LogisticRegression(labelCol="returned", regParam=PRIOR_EXAMPLES / sum(kinds.values()), standardization=False),
    ]
    return Pipeline(stages=stages).fit(examples)


def with_probability(model, persons: DataFrame, otherwise: float) -> DataFrame:
    """Add ``repeat_probability``; without a model everyone gets ``otherwise``."""
    if model is None:
        return persons.withColumn("repeat_probability", F.lit(otherwise))
    scored = model.transform(persons).withColumn("repeat_probability", vector_to_array("probability")[1])
    return scored.select(*persons.columns, "repeat_probability")


def log_loss(probability: Column) -> Column:
    """Mean log loss of a probability against ``returned``."""
    chance = F.when(F.col("returned") == 1, probability).otherwise(1 - probability)
    return F.avg(-F.log(F.greatest(chance, F.lit(1e-15))))
