"""Where persons buy from over time."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.operators.persons import PERSON

PERSON_PLACE_HISTORY_SQL = r"""
WITH v AS (
  SELECT c.customer_unique_id, o.order_purchase_timestamp AS bought_at,
         MAX((regexp_replace(strip_accents(lower(c.customer_city)), '^\s+|\s+$', '', 'g'), c.customer_state)) AS place
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
    AND c.customer_city IS NOT NULL AND c.customer_state IS NOT NULL
  GROUP BY 1, 2
), s AS (
  SELECT * FROM v QUALIFY place IS DISTINCT FROM LAG(place) OVER (PARTITION BY customer_unique_id ORDER BY bought_at)
)
SELECT customer_unique_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS stay, place[1] AS plain_city, place[2] AS customer_state,
       bought_at AS valid_from, LEAD(bought_at) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought_at)
"""


@cache
def _accents() -> tuple[str, str]:
    """All letters that Unicode splits into one letter and accents, with that letter; then the accents, which go."""
    accented, plain, marks = [], [], []
    for letter in map(chr, range(128, sys.maxunicode + 1)):
        if unicodedata.category(letter) == "Mn":
            marks.append(letter)
        elif unicodedata.decomposition(letter):
            kept = [c for c in unicodedata.normalize("NFD", letter) if unicodedata.category(c) != "Mn"]
            if len(kept) == 1 and kept[0] != letter:
                accented.append(letter)
                plain.append(kept[0])
    return "".join(accented + marks), "".join(plain)


def plain_text(text: Column) -> Column:
    """Text in lower case, without accents or surrounding white space."""
    return F.regexp_replace(F.translate(F.lower(text), *_accents()), r"(?U)^\s+|\s+$", "")


def person_place_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per stay of a person at a place: successive purchases from one city and state.

    Case, accents and outer spaces of a city don't matter.  Of several places at one moment the
    last by name counts.  Moves are found within months; a small table of months tells each one
    the place before it, the stays so far and the next move.  So a very frequent buyer is spread
    over as many tasks as months.
    """
    places = customers.where(f"{PERSON} IS NOT NULL AND customer_city IS NOT NULL AND customer_state IS NOT NULL").select(
        "customer_id", PERSON, F.struct(plain_text(F.col("customer_city")).alias("plain_city"), "customer_state").alias("place")
    )
    times = orders.select("customer_id", F.col("order_purchase_timestamp").alias("at")).where(F.col("at").isNotNull())
    visits = times.join(places, "customer_id").groupBy(PERSON, F.trunc("at", "month").alias("month"), "at").agg(F.max("place").alias("place"))

    in_month = Window.partitionBy(PERSON, "month").orderBy("at")
    before = F.lag("place").over(in_month)
    # The first visit of a month, which may go on with a stay, and every change of place after it.
    visits = visits.withColumn("changed", before.isNotNull() & (before != F.col("place"))).withColumn("first", before.isNull())
    visits = visits.where(F.col("changed") | F.col("first"))

    by_month = Window.partitionBy(PERSON).orderBy("month")
    months = visits.groupBy(PERSON, "month").agg(
        F.min("at").alias("opened"),
        F.min_by("place", "at").alias("opened_in"),
        F.max_by("place", "at").alias("closed_in"),
        F.min(F.when(F.col("changed"), F.col("at"))).alias("changed_at"),
        F.count_if("changed").alias("changes"),
    )
    months = months.withColumn("moved", ~F.lag("closed_in").over(by_month).eqNullSafe(F.col("opened_in")))
    stays = F.col("changes") + F.col("moved").cast("int")
    next_start = F.when(F.col("moved"), F.col("opened")).otherwise(F.col("changed_at"))
    later = by_month.rowsBetween(1, Window.unboundedFollowing)
    months = months.select(
        PERSON, "month", "moved",
        (F.sum(stays).over(by_month) - stays).alias("stays_before"),
        F.first(next_start, ignorenulls=True).over(later).alias("next_start"),
    )
    starts = visits.join(months, [PERSON, "month"]).where(F.col("changed") | F.col("moved"))
    return starts.select(
        PERSON,
        (F.col("stays_before") + F.row_number().over(in_month)).cast("int").alias("stay"),
        "place.plain_city",
        "place.customer_state",
        F.col("at").alias("valid_from"),
        F.coalesce(F.lead("at").over(in_month), "next_start").alias("valid_to"),
    )
