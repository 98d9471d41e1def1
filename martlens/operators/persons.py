"""Customer behaviour: persons, buyer labels, repeat timing and cohorts.

``customer_id`` is issued per order; the person behind it is
``customer_unique_id``.  Person metrics pair every order row with every
customer row of the same non-null ``customer_id``, so repeated rows multiply.
A person is ``One-time`` with exactly one distinct order id, else ``Repeat``.

Skew: one person may own a large share of all orders.  Distinct counts run as
two-phase aggregations (deduplicate person and order, then count), and
per-person date logic first collapses purchases to one row per person and day,
so a per-person window holds at most one row per calendar day.  Where row-level
data meets a per-person aggregate, very frequent persons are spread over
several tasks by salting (``martlens.functions.skew.join_per_key``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.expressions import (
    customer_type_label,
    month_index,
    month_start,
    purchase_date,
    ratio,
    repeat_bucket_label,
)
from martlens.functions.skew import HOT_KEY_ROWS, join_per_key
from martlens.functions.sql_text import FACT_SQL, PERSON_LABELS_SQL, REPEAT_GAPS_SQL, exact_ratio_sql
from martlens.operators.growth import REVENUE

PERSON = "customer_unique_id"

CUSTOMER_TYPE_SQL = f"SELECT customer_unique_id, customer_type FROM ({PERSON_LABELS_SQL})"

CUSTOMER_TYPE_COUNTS_SQL = f"""
SELECT customer_type, COUNT(*) AS customer_count FROM ({PERSON_LABELS_SQL}) GROUP BY customer_type
"""

REVENUE_BY_CUSTOMER_TYPE_SQL = f"""
SELECT l.customer_type, CAST(SUM(f.item_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM ({FACT_SQL}) f
JOIN customers c ON f.customer_id = c.customer_id
JOIN ({PERSON_LABELS_SQL}) l ON c.customer_unique_id = l.customer_unique_id
GROUP BY l.customer_type
"""

FIRST_ORDER_DATE_SQL = """
SELECT c.customer_unique_id, MIN(CAST(o.order_purchase_timestamp AS DATE)) AS first_order_date
FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id
"""

DAYS_TO_REPEAT_SQL = f"""
SELECT gap AS days_to_repeat, COUNT(*) AS repeat_order_count
FROM ({REPEAT_GAPS_SQL}) GROUP BY gap ORDER BY gap
"""

REPEAT_BUCKETS_SQL = f"""
SELECT CASE WHEN gap <= 7 THEN '0–7 days' WHEN gap <= 30 THEN '8–30 days'
            WHEN gap <= 60 THEN '31–60 days' ELSE '60+ days' END AS repeat_bucket,
       COUNT(*) AS repeat_orders
FROM ({REPEAT_GAPS_SQL}) GROUP BY 1 ORDER BY 2 DESC
"""

DAYS_TO_SECOND_ORDER_SQL = """
WITH p AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS d
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), r AS (SELECT person, d, ROW_NUMBER() OVER (PARTITION BY person ORDER BY d) AS rn FROM p)
SELECT a.person AS customer_unique_id, a.d AS first_order_date, b.d AS second_order_date,
       CAST(date_diff('day', a.d, b.d) AS INTEGER) AS days_to_second_order
FROM r a JOIN r b ON a.person = b.person AND a.rn = 1 AND b.rn = 2
"""

RETURN_CURVE_SQL = """
WITH p AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS d
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), r AS (SELECT person, d, ROW_NUMBER() OVER (PARTITION BY person ORDER BY d) AS rn FROM p),
g AS (
  SELECT date_diff('day', a.d, COALESCE(b.d, (SELECT MAX(d) FROM p))) AS days, b.d IS NOT NULL AS returned
  FROM (SELECT * FROM r WHERE rn = 1) a LEFT JOIN (SELECT * FROM r WHERE rn = 2) b ON a.person = b.person
), k AS (
  SELECT days, COUNT(*) FILTER (WHERE returned) AS persons_returned,
         CAST(SUM(COUNT(*)) OVER (ORDER BY days DESC) AS BIGINT) AS persons_watched
  FROM g GROUP BY days
)
SELECT CAST(days AS INTEGER) AS days, persons_watched, persons_returned,
       1 - product(1 - persons_returned / persons_watched) OVER (ORDER BY days) AS returned_share
FROM k WHERE persons_returned > 0 ORDER BY days
"""

SECOND_ORDER_TIMING_SQL = f"""
SELECT CASE WHEN days_to_second_order <= 7 THEN '0–7 days' WHEN days_to_second_order <= 30 THEN '8–30 days'
            WHEN days_to_second_order <= 60 THEN '31–60 days' ELSE '60+ days' END AS repeat_bucket,
       COUNT(*) AS persons
FROM ({DAYS_TO_SECOND_ORDER_SQL}) GROUP BY 1 ORDER BY 2 DESC
"""

_DATED_PERSON_PAIRS_SQL = """
SELECT c.customer_unique_id AS person, o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS d
FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
"""

MONTHLY_ACTIVE_PERSONS_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, COUNT(DISTINCT person) AS active_persons
FROM ({_DATED_PERSON_PAIRS_SQL}) GROUP BY 1 ORDER BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT person, CAST(date_trunc('month', d) AS DATE) AS m FROM ({_DATED_PERSON_PAIRS_SQL})),
c AS (SELECT person, MIN(m) AS cm FROM p GROUP BY person),
s AS (SELECT cm, COUNT(*) AS cohort_size FROM c GROUP BY cm),
a AS (
  SELECT c.cm AS cohort_month, CAST(date_diff('month', c.cm, p.m) AS INTEGER) AS months_since,
         COUNT(DISTINCT p.person) AS active_persons
  FROM p JOIN c ON p.person = c.person GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, a.active_persons, s.cohort_size
FROM a JOIN s ON a.cohort_month = s.cm ORDER BY 1, 2
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH c AS (
  SELECT person, MIN(CAST(date_trunc('month', d) AS DATE)) AS cm FROM ({_DATED_PERSON_PAIRS_SQL}) GROUP BY person
), f AS (
  SELECT cu.customer_unique_id AS person, CAST(date_trunc('month', f.order_date) AS DATE) AS m, f.item_revenue
  FROM ({FACT_SQL}) f JOIN customers cu ON f.customer_id = cu.customer_id
  WHERE cu.customer_unique_id IS NOT NULL AND f.order_date IS NOT NULL
)
SELECT c.cm AS cohort_month, CAST(date_diff('month', c.cm, f.m) AS INTEGER) AS months_since,
       CAST(SUM(f.item_revenue) AS DECIMAL(28,2)) AS revenue
FROM f JOIN c ON f.person = c.person GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_NEW_VS_RETURNING_ORDERS_SQL = """
WITH p AS (
  SELECT c.customer_unique_id AS person, o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS d
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL
), f AS (SELECT person, MIN(d) AS fd FROM p GROUP BY person)
SELECT CAST(date_trunc('month', p.d) AS DATE) AS month,
       CASE WHEN p.d = f.fd THEN 'new' ELSE 'returning' END AS buyer_kind,
       COUNT(DISTINCT p.order_id) AS orders
FROM p JOIN f ON p.person = f.person
WHERE p.order_id IS NOT NULL AND p.d IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

PERSON_ORDER_SUMMARY_SQL = f"""
WITH s AS (
  SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS order_count,
         MIN(CAST(o.order_purchase_timestamp AS DATE)) AS first_order_date,
         MAX(CAST(o.order_purchase_timestamp AS DATE)) AS last_order_date
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT c.customer_unique_id, SUM(f.item_revenue) AS revenue
  FROM ({FACT_SQL}) f JOIN customers c ON f.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL GROUP BY 1
)
SELECT s.customer_unique_id, s.order_count, s.first_order_date, s.last_order_date,
       CAST(r.revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN s.order_count = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type
FROM s LEFT JOIN r ON s.customer_unique_id = r.customer_unique_id
"""

MONTHLY_REVENUE_BY_CUSTOMER_TYPE_SQL = f"""
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, l.customer_type,
       CAST(SUM(f.item_revenue) AS DECIMAL(28,2)) AS revenue
FROM ({FACT_SQL}) f
JOIN customers c ON f.customer_id = c.customer_id
JOIN ({PERSON_LABELS_SQL}) l ON c.customer_unique_id = l.customer_unique_id
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

_REPEAT_PERSONS_SQL = f"""
SELECT customer_unique_id FROM ({PERSON_LABELS_SQL})
WHERE order_count > 1 AND customer_unique_id IS NOT NULL
"""

MONTHLY_REPEAT_REVENUE_SHARE_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_SQL}) WHERE order_date IS NOT NULL),
rev AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(item_revenue) AS revenue FROM f GROUP BY 1),
rr AS (
  SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, SUM(f.item_revenue) AS repeat_revenue
  FROM f JOIN customers c ON f.customer_id = c.customer_id
  JOIN ({_REPEAT_PERSONS_SQL}) p ON c.customer_unique_id = p.customer_unique_id
  GROUP BY 1
)
SELECT rev.month, CAST(rev.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(rr.repeat_revenue, 0) AS DECIMAL(28,2)) AS repeat_revenue,
       CASE WHEN rev.revenue IS NULL OR rev.revenue = 0 THEN NULL
            ELSE {exact_ratio_sql("COALESCE(rr.repeat_revenue, 0)", "rev.revenue", 2, 100)} END
         AS repeat_revenue_share_perc
FROM rev LEFT JOIN rr ON rev.month = rr.month ORDER BY 1
"""

REPEAT_RATE_BY_FIRST_STATE_SQL = f"""
WITH p AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS d,
         c.customer_state AS customer_state
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), fd AS (SELECT person, MIN(d) AS first_d, MAX(d) > MIN(d) AS returned FROM p GROUP BY person),
x AS (
  SELECT DISTINCT p.customer_state, p.person, fd.returned
  FROM p JOIN fd ON p.person = fd.person AND p.d = fd.first_d
), n AS (
  SELECT customer_state, COUNT(*) AS first_buyers, SUM(CASE WHEN returned THEN 1 ELSE 0 END) AS returning_buyers
  FROM x GROUP BY customer_state
)
SELECT customer_state, first_buyers, CAST(returning_buyers AS BIGINT) AS returning_buyers,
       CAST({exact_ratio_sql("returning_buyers", "first_buyers", 3, 100)} AS DECIMAL(38,3)) AS repeat_rate_perc
FROM n ORDER BY 4 DESC, 2 DESC
"""


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order row paired with every customer row of the same non-null ``customer_id``."""
    return orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", PERSON), "customer_id", "inner"
    )


def person_order_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct non-null order ids per person; null persons form one group."""
    return person_orders(orders, customers).groupBy(PERSON).agg(F.count_distinct("order_id").alias("order_count"))


def customer_type(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every person reached by an order, labelled ``One-time`` or ``Repeat``."""
    return person_order_counts(orders, customers).select(
        PERSON, customer_type_label(F.col("order_count")).alias("customer_type")
    )


def customer_type_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of persons per label."""
    return customer_type(orders, customers).groupBy("customer_type").agg(F.count("*").alias("customer_count"))


def labelled_customer_rows(orders: DataFrame, customers: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(customer_id, customer_type)`` for every customer row with a non-null person.

    A person's order count stands in for their number of customer rows when
    very frequent persons are spread over several tasks by salting.
    """
    labels = (
        person_order_counts(orders, customers)
        .where(F.col(PERSON).isNotNull())
        .withColumn("customer_type", customer_type_label(F.col("order_count")))
    )
    return join_per_key(customers.select("customer_id", PERSON), labels, PERSON, "order_count", hot_rows).select(
        "customer_id", "customer_type"
    )


def repeat_customer_rows(orders: DataFrame, customers: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per ``customer_id``, how many customer rows belong to a person with more than one order."""
    repeaters = person_order_counts(orders, customers).where(
        F.col(PERSON).isNotNull() & (F.col("order_count") > 1)
    )
    return (
        join_per_key(customers.select("customer_id", PERSON), repeaters, PERSON, "order_count", hot_rows)
        .groupBy("customer_id")
        .agg(F.count("*").alias("repeat_rows"))
    )


def revenue_by_customer_id(fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Fact revenue pre-aggregated per customer id (and extra keys) before any person join.

    Summing first shrinks the fact to one row per key, and the sum over the
    later customer-row pairings is unchanged because it is distributive.
    """
    return fact.groupBy("customer_id", *extra_keys).agg(F.sum("item_revenue").alias("revenue"))


def revenue_by_person(fact: DataFrame, customers: DataFrame, *extra_keys: str) -> DataFrame:
    """Fact revenue per known person (and extra keys), over every pairing with a customer row."""
    return (
        revenue_by_customer_id(fact, *extra_keys)
        .join(customers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()), "customer_id", "inner")
        .groupBy(PERSON, *extra_keys)
        .agg(F.sum("revenue").alias("revenue"))
    )


def revenue_by_customer_type(fact: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue of one-time and of repeat persons, all of a repeat person's orders included.

    Revenue and labels meet at one row per person, so no person is hot and each input is read once.
    """
    return (
        revenue_by_person(fact, customers)
        .join(customer_type(orders, customers), PERSON, "inner")
        .groupBy("customer_type")
        .agg(F.sum("revenue").cast(REVENUE).alias("total_revenue"))
    )


def monthly_revenue_by_customer_type(fact: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per purchase month (first day) and buyer label."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("month", month_start(F.col("order_date")))
    return (
        revenue_by_person(dated, customers, "month")
        .join(customer_type(orders, customers), PERSON, "inner")
        .groupBy("month", "customer_type")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy("month", "customer_type")
    )


def monthly_repeat_revenue_share(fact: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: revenue, revenue of persons with more than one order, and its percent."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("month", month_start(F.col("order_date")))
    per_customer = revenue_by_customer_id(dated, "month").join(
        repeat_customer_rows(orders, customers), "customer_id", "left"
    )
    totals = per_customer.groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(F.col("revenue") * F.col("repeat_rows")), F.lit(0)).alias("repeat_revenue"),
    )
    share = F.when(
        F.col("revenue").isNull() | (F.col("revenue") == 0), F.lit(None).cast("decimal(38,2)")
    ).otherwise(ratio(F.col("repeat_revenue"), F.col("revenue"), 2, scale=100))
    return totals.select(
        "month",
        F.col("revenue").cast(REVENUE).alias("revenue"),
        F.col("repeat_revenue").cast(REVENUE).alias("repeat_revenue"),
        share.alias("repeat_revenue_share_perc"),
    ).orderBy("month")


def first_order_date(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Earliest purchase date of every person reached by an order (null persons one row)."""
    return (
        person_orders(orders, customers)
        .groupBy(PERSON)
        .agg(F.min(purchase_date(F.col("order_purchase_timestamp"))).alias("first_order_date"))
    )


def dated_person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Person-order pairs with a known person and purchase time, with their ``purchase_date``."""
    return (
        person_orders(orders, customers)
        .where(F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .withColumn("purchase_date", purchase_date(F.col("order_purchase_timestamp")))
    )


def purchase_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person and purchase date with its number of pairs and the person's first date.

    The per-person window runs after collapsing to days, so its partitions are
    bounded by the calendar, however many orders a person has.
    """
    days = dated_person_orders(orders, customers).groupBy(PERSON, "purchase_date").agg(F.count("*").alias("purchases"))
    return with_first_date(days)


def with_first_date(days: DataFrame) -> DataFrame:
    """Add each person's first purchase date to ``(customer_unique_id, purchase_date, purchases)`` rows."""
    return days.withColumn("first_date", F.min("purchase_date").over(Window.partitionBy(PERSON)))


def gaps_from_days(days: DataFrame) -> DataFrame:
    """Later-day purchases of per-person daily counts, as ``(customer_unique_id, gap_days, purchases)``."""
    return (
        with_first_date(days)
        .where(F.col("purchase_date") > F.col("first_date"))
        .select(PERSON, F.datediff("purchase_date", "first_date").alias("gap_days"), "purchases")
    )


def buckets_from_gaps(gaps: DataFrame) -> DataFrame:
    """Repeat purchases per timing bucket, largest first (ties by label)."""
    return (
        gaps.groupBy(repeat_bucket_label(F.col("gap_days")).alias("repeat_bucket"))
        .agg(F.sum("purchases").alias("repeat_orders"))
        .orderBy(F.col("repeat_orders").desc(), "repeat_bucket")
    )


def repeat_gaps(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Later-day purchases as ``(customer_unique_id, gap_days, purchases)``; same-day ones are not repeats."""
    days = dated_person_orders(orders, customers).groupBy(PERSON, "purchase_date").agg(F.count("*").alias("purchases"))
    return gaps_from_days(days)


def days_to_repeat(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Histogram of days from a person's first purchase date to each later-day purchase."""
    return (
        repeat_gaps(orders, customers)
        .groupBy(F.col("gap_days").alias("days_to_repeat"))
        .agg(F.sum("purchases").alias("repeat_order_count"))
        .orderBy("days_to_repeat")
    )


def repeat_buckets(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Repeat purchases per timing bucket, largest first (ties by label)."""
    return buckets_from_gaps(repeat_gaps(orders, customers))


def first_purchase_dates(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: first, second (null if there is none) and last distinct purchase date."""
    later = F.when(F.col("purchase_date") > F.col("first_date"), F.col("purchase_date"))
    return (
        purchase_days(orders, customers)
        .groupBy(PERSON)
        .agg(
            F.min("first_date").alias("first_order_date"),
            F.min(later).alias("second_order_date"),
            F.max("purchase_date").alias("last_order_date"),
        )
    )


def days_to_second_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """First and second distinct purchase dates of persons who bought on two or more days."""
    return (
        first_purchase_dates(orders, customers)
        .drop("last_order_date")
        .where(F.col("second_order_date").isNotNull())
        .withColumn("days_to_second_order", F.datediff("second_order_date", "first_order_date"))
    )


def return_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of persons who have bought again by each day after their first purchase.

    Persons with a single purchase date count as watched until the last date of the data
    (the Kaplan-Meier estimate), so recent buyers do not lower the curve.  Persons are
    counted by gap or date before any window, so windows run over at most two rows per
    calendar day.
    """
    gap = F.datediff("second_order_date", "first_order_date")
    counted = (
        first_purchase_dates(orders, customers)
        .groupBy(gap.alias("gap"), F.when(gap.isNull(), F.col("first_order_date")).alias("single_date"))
        .agg(F.count("*").alias("persons"), F.max("last_order_date").alias("last_date"))
    )
    watched_days = F.datediff(F.max("last_date").over(Window.partitionBy()), "single_date")
    by_day = (
        counted.select(F.coalesce("gap", watched_days).alias("days"), "gap", "persons")
        .groupBy("days")
        .agg(F.sum("persons").alias("persons"), F.sum(F.when(F.col("gap").isNotNull(), F.col("persons"))).alias("persons_returned"))
    )
    watched = F.sum("persons").over(Window.orderBy(F.col("days").desc())).alias("persons_watched")
    stayed_away = F.product(1 - F.col("persons_returned") / F.col("persons_watched")).over(Window.orderBy("days"))
    return (
        by_day.select("days", watched, "persons_returned")
        .where(F.col("persons_returned").isNotNull())
        .withColumn("returned_share", 1 - stayed_away)
        .orderBy("days")
    )


def second_order_timing(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons per timing bucket of their second purchase date, largest first.

    Time to a second purchase is the retention lever a dashboard tracks: this
    counts each person once, by the gap between the first two distinct dates.
    """
    return (
        days_to_second_order(orders, customers)
        .groupBy(repeat_bucket_label(F.col("days_to_second_order")).alias("repeat_bucket"))
        .agg(F.count("*").alias("persons"))
        .orderBy(F.col("persons").desc(), "repeat_bucket")
    )


def monthly_active_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct persons with a purchase per calendar month (first day), oldest first."""
    return (
        dated_person_orders(orders, customers)
        .groupBy(month_start(F.col("purchase_date")).alias("month"))
        .agg(F.count_distinct(PERSON).alias("active_persons"))
        .orderBy("month")
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons active per first-purchase-month cohort and months since the cohort month."""
    person_months = (
        dated_person_orders(orders, customers).select(PERSON, month_start(F.col("purchase_date")).alias("month")).distinct()
    )
    with_cohort = person_months.withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON)))
    active = with_cohort.groupBy(
        "cohort_month", (month_index(F.col("month")) - month_index(F.col("cohort_month"))).alias("months_since")
    ).agg(F.count("*").alias("active_persons"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.withColumn("cohort_size", size).orderBy("cohort_month", "months_since")


def cohort_revenue_retention(fact: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per first-purchase-month cohort and months since the cohort month.

    The value side of cohort retention: fact revenue is summed per customer id
    and month, paired with customer rows to reach persons, summed per person
    and month, and only then joined with the persons' cohort months.
    """
    cohorts = dated_person_orders(orders, customers).groupBy(PERSON).agg(
        F.min(month_start(F.col("purchase_date"))).alias("cohort_month")
    )
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("month", month_start(F.col("order_date")))
    per_person = revenue_by_person(dated, customers, "month")
    months_since = (month_index(F.col("month")) - month_index(F.col("cohort_month"))).alias("months_since")
    return (
        per_person.join(cohorts, PERSON, "inner")
        .groupBy("cohort_month", months_since)
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy("cohort_month", "months_since")
    )


def monthly_new_vs_returning_orders(
    orders: DataFrame, customers: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Distinct orders per month from first-day purchases (``new``) and later ones (``returning``).

    The first date is joined back from a per-person aggregate that also counts
    each person's pairs; persons with more than ``hot_rows`` pairs are spread
    over several salted tasks, so a very frequent person never fills one task.
    """
    pairs = person_orders(orders, customers).where(F.col(PERSON).isNotNull())
    pairs = pairs.withColumn("purchase_date", purchase_date(F.col("order_purchase_timestamp")))
    first = pairs.groupBy(PERSON).agg(F.min("purchase_date").alias("first_date"), F.count("*").alias("pairs"))
    kind = F.when(F.col("purchase_date") == F.col("first_date"), F.lit("new")).otherwise(F.lit("returning"))
    dated = pairs.where(F.col("order_id").isNotNull() & F.col("purchase_date").isNotNull())
    return (
        join_per_key(dated, first, PERSON, "pairs", hot_rows)
        .groupBy(month_start(F.col("purchase_date")).alias("month"), kind.alias("buyer_kind"))
        .agg(F.count_distinct("order_id").alias("orders"))
        .orderBy("month", "buyer_kind")
    )


def person_order_summary(fact: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: distinct orders, first and last purchase date, revenue and label."""
    pairs = person_orders(orders, customers).where(F.col(PERSON).isNotNull())
    day = purchase_date(F.col("order_purchase_timestamp"))
    stats = pairs.groupBy(PERSON).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.min(day).alias("first_order_date"),
        F.max(day).alias("last_order_date"),
    )
    revenue = revenue_by_person(fact, customers).withColumn("revenue", F.col("revenue").cast(REVENUE))
    return stats.join(revenue, PERSON, "left").select(
        PERSON,
        "order_count",
        "first_order_date",
        "last_order_date",
        "revenue",
        customer_type_label(F.col("order_count")).alias("customer_type"),
    )


def repeat_rate_by_first_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state of a person's first purchase date, the persons who started there and the share who came back.

    The geographic side of retention: which states' new buyers buy again.  A
    person's first-day states are those of the customer rows behind their
    orders on their first purchase date (orders with or without items), so a
    person counts once per state however many orders that day holds; a null
    state forms its own group.  The person returned when any of their orders
    falls on a later day.  Pairs collapse to one row per person, day and state
    before the per-person window, so a person's window is bounded by the
    calendar, not by their number of orders.  Sorted by repeat rate, then
    first buyers, highest first.
    """
    days = (
        orders.select("customer_id", "order_purchase_timestamp")
        .where(F.col("order_purchase_timestamp").isNotNull())
        .join(customers.select("customer_id", PERSON, "customer_state").where(F.col(PERSON).isNotNull()), "customer_id")
        .select(PERSON, purchase_date(F.col("order_purchase_timestamp")).alias("purchase_date"), "customer_state")
        .distinct()
    )
    person = Window.partitionBy(PERSON)
    first_day = (
        days.withColumn("first_date", F.min("purchase_date").over(person))
        .withColumn("returned", F.max("purchase_date").over(person) > F.col("first_date"))
        .where(F.col("purchase_date") == F.col("first_date"))
        .select("customer_state", PERSON, "returned")
    )
    return (
        first_day.groupBy("customer_state")
        .agg(
            F.count("*").alias("first_buyers"),
            F.count(F.when(F.col("returned"), True)).alias("returning_buyers"),
        )
        .withColumn("repeat_rate_perc", ratio(F.col("returning_buyers"), F.col("first_buyers"), 3, scale=100))
        .orderBy(
            F.col("repeat_rate_perc").desc(), F.col("first_buyers").desc(), F.col("customer_state").asc_nulls_first()
        )
    )
