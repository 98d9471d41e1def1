"""What buyers do from one purchase date to the next: which sellers and categories follow each other."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.expressions import purchase_date, whole_ratio
from martlens.operators.persons import PERSON
from martlens.sources.lake import stored

# A path counts as common if so many percent of the persons with several purchase dates follow it.
COMMON_PERCENT = 1

# Share of a buyer's credit that goes on to the seller before.
PASSED_ON = 0.85
# Rounds of ranking in one Spark job, and the largest relative change over them at which it stops.
ROUNDS = 5
SMALLEST_CHANGE = 5e-4


def _purchases(orders: DataFrame, items: DataFrame, customers: DataFrame, what: str) -> DataFrame:
    """``person``, ``date`` and a column of ``items`` for every dated sale to a known person; rows may repeat."""
    dated = orders.select("order_id", "customer_id", purchase_date(F.col("order_purchase_timestamp")).alias("date"))
    persons = customers.select("customer_id", F.col(PERSON).alias("person"))
    sales = items.select("order_id", what).join(dated.where("date IS NOT NULL"), "order_id")
    return sales.join(persons.where("person IS NOT NULL"), "customer_id").select("person", "date", what)


def category_sequences(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Paths of categories that at least ``COMMON_PERCENT`` percent of the regular buyers, and two, follow.

    A person follows a path if they bought its categories on ever later dates; others may lie
    between.  Frequent paths are grown by one category at a time, looking only at what persons
    bought after the path so far.
    """
    known = products.where("product_category_name IS NOT NULL").select("product_id", F.col("product_category_name").alias("category"))
    bought = _purchases(orders, items, customers, "product_id").join(known, "product_id").select("person", "date", "category").distinct()
    days = bought.groupBy("person", "date").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    dated = F.sort_array(F.collect_list(F.struct("date", "categories")))
    regulars = stored(
        days.groupBy("person").agg(dated["categories"].alias("sequence")).where(F.size("sequence") > 1).select("sequence"), "sequences"
    )
    count = regulars.count()
    least = max(2, -(-count * COMMON_PERCENT // 100))
    if count < least:
        return regulars.sparkSession.createDataFrame([], "path array<string>, persons bigint, share_perc decimal(38,2)")
    finder = PrefixSpan(minSupport=(least - 0.5) / count, maxPatternLength=2**31 - 1)
    found = finder.findFrequentSequentialPatterns(regulars)
    one_a_date = F.forall("sequence", lambda categories: F.size(categories) == 1)
    return found.where(one_a_date & (F.size("sequence") > 1)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("persons"), whole_ratio(F.col("freq") * 100, F.lit(count), 2).alias("share_perc")
    )


def passed_buyers(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """``giver, taker, persons``: how many bought from one seller and from another on their next purchase date."""
    visits = stored(_purchases(orders, items, customers, "seller_id").where("seller_id IS NOT NULL").distinct(), "seller-visits")
    next_date = F.lead("date").over(Window.partitionBy("person").orderBy("date"))
    nexts = visits.select("person", "date").distinct().withColumn("next", next_date).where("next IS NOT NULL")
    from_giver = visits.withColumnRenamed("seller_id", "giver").join(nexts, ["person", "date"]).select("person", "giver", F.col("next").alias("date"))
    pairs = from_giver.join(visits.withColumnRenamed("seller_id", "taker"), ["person", "date"]).where("giver <> taker")
    return pairs.select("person", "giver", "taker").distinct().groupBy("giver", "taker").agg(F.count("*").alias("persons"))


def seller_influence(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Sellers by the buyers that they pass on, directly and further on.

    A seller's influence is a small equal part, and ``PASSED_ON`` of the influence of each seller
    that its buyers went on to, in proportion to the buyers.  Only ratios matter until the end, so
    every round gives each seller 1 to start with and no round needs a total.
    """
    passed = stored(passed_buyers(orders, items, customers), "passed-buyers")
    received = passed.groupBy("taker").agg(F.sum("persons").alias("all"))
    sellers = passed.select(F.explode(F.array("giver", "taker")).alias("giver")).distinct()
    shares = passed.join(received, "taker").select("giver", "taker", (F.col("persons") / F.col("all")).alias("share"))
    # An empty share of its own keeps a seller that passes nobody on.
    shares = stored(shares.unionByName(sellers.select("giver", F.col("giver").alias("taker"), F.lit(0.0).alias("share"))), "shares")
    ranks = stored(sellers.select("giver", F.lit(1.0).alias("rank")), "ranks")
    change = 1.0
    while change is not None and change > SMALLEST_CHANGE:
        after = ranks
        for _ in range(ROUNDS):
            credit = shares.join(after.select(F.col("giver").alias("taker"), "rank"), "taker")
            after = credit.groupBy("giver").agg((1 + PASSED_ON * F.sum(F.col("share") * F.col("rank"))).alias("rank"))
        after = stored(after, "ranks")
        change = after.join(ranks.withColumnRenamed("rank", "before"), "giver").agg(F.max(1 - F.col("before") / F.col("rank"))).first()[0]
        ranks = after
    total = ranks.agg(F.sum("rank")).first()[0]
    given = passed.groupBy("giver").agg(F.sum("persons").alias("passed_on"))
    return (
        ranks.join(given, "giver", "left")
        .select(F.col("giver").alias("seller_id"), F.coalesce("passed_on", F.lit(0)).alias("passed_on"), (F.col("rank") / F.lit(total)).alias("influence"))
        .orderBy(F.desc("influence"))
    )
