"""Category loyalty and revenue concentration over product categories.

Fact rows meet product *versions* (distinct whole product rows), so a product
id with conflicting attributes multiplies its lines, and unknown products
vanish.  A null category is its own group.

A small set of products is very popular, so the fact is first reduced to one
row per product (and label or month) before the product join; the join then
sees at most a handful of rows per product id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.cumulative import descending_cumulative
from martlens.functions.expressions import REPEAT, REPEAT_BUCKETS, month_start, ratio, repeat_bucket_label, whole_ratio
from martlens.functions.skew import HOT_KEY_ROWS, join_per_key
from martlens.functions.sql_text import FACT_SQL, PERSON_LABELS_SQL, PRODUCT_VERSIONS_SQL, exact_ratio_sql
from martlens.operators.growth import REVENUE
from martlens.operators.model import product_versions
from martlens.operators.persons import PERSON, dated_person_orders, labelled_customer_rows

CATEGORY_ITEMS_BY_CUSTOMER_TYPE_SQL = f"""
SELECT v.product_category_name AS category, l.customer_type, COUNT(*) AS order_item_count
FROM ({FACT_SQL}) f
JOIN customers c ON f.customer_id = c.customer_id
JOIN ({PERSON_LABELS_SQL}) l ON c.customer_unique_id = l.customer_unique_id
JOIN ({PRODUCT_VERSIONS_SQL}) v ON f.product_id = v.product_id
GROUP BY 1, 2 ORDER BY 3 DESC
"""

_CATEGORY_COUNTS_SQL = f"""
SELECT category, SUM(order_item_count) AS total_order_items,
       SUM(CASE WHEN customer_type = 'Repeat' THEN order_item_count ELSE 0 END) AS repeat_items
FROM ({CATEGORY_ITEMS_BY_CUSTOMER_TYPE_SQL.replace("ORDER BY 3 DESC", "")}) GROUP BY category
"""

CATEGORY_REPEAT_SHARE_SQL = f"""
SELECT category, CAST(total_order_items AS BIGINT) AS total_order_items, CAST(repeat_items AS BIGINT) AS repeat_items,
       CAST({exact_ratio_sql("repeat_items", "total_order_items", 3, 100)} AS DECIMAL(38,3)) AS repeat_share_perc
FROM ({_CATEGORY_COUNTS_SQL}) ORDER BY 4 DESC
"""

_CATEGORY_REVENUE_SQL = f"""
SELECT v.product_category_name AS category, SUM(f.item_revenue) AS revenue
FROM ({FACT_SQL}) f JOIN ({PRODUCT_VERSIONS_SQL}) v ON f.product_id = v.product_id
GROUP BY 1
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST({exact_ratio_sql("revenue", "SUM(revenue) OVER ()", 4)} AS DECIMAL(38,4)) AS revenue_share
FROM ({_CATEGORY_REVENUE_SQL}) ORDER BY revenue DESC NULLS FIRST
"""

CATEGORY_CUMULATIVE_SHARE_SQL = f"""
SELECT category, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST({exact_ratio_sql(
           "SUM(revenue) OVER (ORDER BY revenue DESC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
           "SUM(revenue) OVER ()", 4)} AS DECIMAL(38,4)) AS cumulative_revenue_share
FROM ({_CATEGORY_REVENUE_SQL}) ORDER BY revenue DESC NULLS FIRST
"""

CATEGORY_REVENUE_VS_REPEAT_SQL = f"""
SELECT s.category, s.revenue, s.revenue_share, r.repeat_share_perc
FROM ({CATEGORY_REVENUE_SHARE_SQL.replace("ORDER BY revenue DESC NULLS FIRST", "")}) s
LEFT JOIN ({CATEGORY_REPEAT_SHARE_SQL.replace("ORDER BY 4 DESC", "")}) r
  ON s.category IS NOT DISTINCT FROM r.category
ORDER BY s.revenue DESC NULLS FIRST
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, v.product_category_name AS category,
       CAST(SUM(f.item_revenue) AS DECIMAL(28,2)) AS revenue
FROM ({FACT_SQL}) f JOIN ({PRODUCT_VERSIONS_SQL}) v ON f.product_id = v.product_id
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 3 DESC
"""

CATEGORY_REPEAT_TIMING_SQL = f"""
WITH p AS (
  SELECT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS d
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), fd AS (SELECT person, MIN(d) AS first_d FROM p GROUP BY person),
x AS (
  SELECT v.product_category_name AS category, date_diff('day', fd.first_d, f.order_date) AS gap
  FROM ({FACT_SQL}) f
  JOIN customers c ON f.customer_id = c.customer_id
  JOIN fd ON c.customer_unique_id = fd.person
  JOIN ({PRODUCT_VERSIONS_SQL}) v ON f.product_id = v.product_id
  WHERE f.order_date > fd.first_d
)
SELECT category,
       CASE WHEN gap <= 7 THEN '0–7 days' WHEN gap <= 30 THEN '8–30 days'
            WHEN gap <= 60 THEN '31–60 days' ELSE '60+ days' END AS repeat_bucket,
       COUNT(*) AS order_item_count
FROM x GROUP BY 1, 2
"""


REPEAT_RATE_BY_FIRST_CATEGORY_SQL = f"""
WITH p AS (
  SELECT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS d
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), fd AS (SELECT person, MIN(d) AS first_d, MAX(d) > MIN(d) AS returned FROM p GROUP BY person),
x AS (
  SELECT DISTINCT v.product_category_name AS category, fd.person, fd.returned
  FROM ({FACT_SQL}) f
  JOIN customers c ON f.customer_id = c.customer_id
  JOIN fd ON c.customer_unique_id = fd.person
  JOIN ({PRODUCT_VERSIONS_SQL}) v ON f.product_id = v.product_id
  WHERE f.order_date = fd.first_d
), n AS (
  SELECT category, COUNT(*) AS first_buyers, SUM(CASE WHEN returned THEN 1 ELSE 0 END) AS returning_buyers
  FROM x GROUP BY category
)
SELECT category, first_buyers, CAST(returning_buyers AS BIGINT) AS returning_buyers,
       CAST({exact_ratio_sql("returning_buyers", "first_buyers", 3, 100)} AS DECIMAL(38,3)) AS repeat_rate_perc
FROM n ORDER BY 4 DESC, 2 DESC
"""


CATEGORY_CROSS_SELL_SQL = f"""
WITH b AS (
  SELECT DISTINCT f.order_id, p.product_category_name AS category
  FROM ({FACT_SQL}) f JOIN products p ON f.product_id = p.product_id WHERE p.product_category_name IS NOT NULL
), n AS (SELECT category, COUNT(*) AS orders FROM b GROUP BY category),
s AS (
  SELECT x.category, y.category AS other_category, COUNT(*) AS shared_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.category <> y.category GROUP BY 1, 2
), a AS (SELECT COUNT(DISTINCT order_id) AS orders FROM b)
SELECT s.category, s.other_category, n.orders AS category_orders, s.shared_orders,
       CAST({exact_ratio_sql("s.shared_orders", "n.orders", 2, 100)} AS DECIMAL(38,2)) AS shared_perc,
       CAST({exact_ratio_sql("s.shared_orders * a.orders", "n.orders * m.orders", 4)} AS DECIMAL(38,4)) AS lift
FROM s JOIN n ON s.category = n.category JOIN n m ON s.other_category = m.category CROSS JOIN a
ORDER BY s.shared_orders DESC
"""


def category_items_by_customer_type(
    fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Item-line pairings per category and buyer label, largest count first."""
    per_customer = fact.groupBy("customer_id", "product_id").agg(F.count("*").alias("lines"))
    per_label = (
        per_customer.join(labelled_customer_rows(orders, customers), "customer_id", "inner")
        .groupBy("customer_type", "product_id")
        .agg(F.sum("lines").alias("lines"))
    )
    return (
        per_label.join(product_versions(products), "product_id", "inner")
        .groupBy("category", "customer_type")
        .agg(F.sum("lines").alias("order_item_count"))
        .orderBy(F.col("order_item_count").desc(), F.col("category").asc_nulls_first(), "customer_type")
    )


def category_repeat_counts(
    fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Per category: all item-line pairings and those of repeat persons (unrounded inputs of the shares)."""
    items = category_items_by_customer_type(fact, orders, customers, products)
    return items.groupBy("category").agg(
        F.sum("order_item_count").alias("total_order_items"),
        F.sum(F.when(F.col("customer_type") == REPEAT, F.col("order_item_count")).otherwise(0)).alias(
            "repeat_items"
        ),
    )


def category_repeat_share(
    fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Percent of each category's item lines bought by repeat persons, to three places."""
    counts = category_repeat_counts(fact, orders, customers, products)
    return counts.withColumn(
        "repeat_share_perc", ratio(F.col("repeat_items"), F.col("total_order_items"), 3, scale=100)
    ).orderBy(F.col("repeat_share_perc").desc(), F.col("category").asc_nulls_first())


def category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category over fact-row and product-version pairings."""
    per_product = fact.groupBy("product_id").agg(F.sum("item_revenue").alias("revenue"))
    return (
        per_product.join(product_versions(products), "product_id", "inner")
        .groupBy("category")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )


def _category_running_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    return descending_cumulative(category_revenue(fact, products), "revenue", "cumulative_revenue", "total_revenue")


def _by_revenue(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("revenue").desc_nulls_first(), F.col(key).asc_nulls_first())


def category_revenue_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Category revenue and its fraction of all category revenue, to four places."""
    totals = _category_running_totals(fact, products)
    return _by_revenue(
        totals.select(
            "category", "revenue", ratio(F.col("revenue"), F.col("total_revenue"), 4).alias("revenue_share")
        ),
        "category",
    )


def category_cumulative_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pareto curve: running revenue share from the highest-revenue category down; ties share a value."""
    totals = _category_running_totals(fact, products)
    return _by_revenue(
        totals.select(
            "category",
            "revenue",
            ratio(F.col("cumulative_revenue"), F.col("total_revenue"), 4).alias("cumulative_revenue_share"),
        ),
        "category",
    )


def category_revenue_vs_repeat(
    fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Revenue share beside repeat-buyer share per category (null category matches null)."""
    shares = category_revenue_share(fact, products)
    repeat = category_repeat_share(fact, orders, customers, products).select(
        F.col("category").alias("repeat_category"), "repeat_share_perc"
    )
    joined = shares.join(repeat, F.col("category").eqNullSafe(F.col("repeat_category")), "left")
    return _by_revenue(joined.select("category", "revenue", "revenue_share", "repeat_share_perc"), "category")


def monthly_category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per purchase month (first day) and category; highest revenue first within a month."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("month", month_start(F.col("order_date")))
    per_product = dated.groupBy("month", "product_id").agg(F.sum("item_revenue").alias("revenue"))
    return (
        per_product.join(product_versions(products), "product_id", "inner")
        .groupBy("month", "category")
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy("month", F.col("revenue").desc_nulls_first(), F.col("category").asc_nulls_first())
    )


def category_repeat_timing(
    fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Item lines bought after the buyer's first purchase date, per category and timing bucket.

    Shows which categories bring buyers back and how soon.  Fact rows pair
    with customer rows and product versions as in the other category
    metrics; a line counts when its order date is later than its person's
    first purchase date, in the bucket of that gap.  Lines are summed per
    customer id, product and date before any join, and persons with very many
    purchases meet their first date spread over several tasks by salting.  Sorted by category, then
    bucket from soonest to latest.
    """
    first = (
        dated_person_orders(orders, customers)
        .groupBy(PERSON)
        .agg(F.min("purchase_date").alias("first_date"), F.count("*").alias("pairs"))
    )
    lines = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "product_id", "order_date")
        .agg(F.count("*").alias("lines"))
        .join(customers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()), "customer_id", "inner")
    )
    later = join_per_key(lines, first, PERSON, "pairs", hot_rows).where(F.col("order_date") > F.col("first_date"))
    per_product = later.groupBy(
        "product_id",
        repeat_bucket_label(F.datediff("order_date", "first_date")).alias("repeat_bucket"),
    ).agg(F.sum("lines").alias("lines"))
    bucket_order = F.array_position(F.array(*[F.lit(label) for _, label in REPEAT_BUCKETS]), F.col("repeat_bucket"))
    return (
        per_product.join(product_versions(products), "product_id", "inner")
        .groupBy("category", "repeat_bucket")
        .agg(F.sum("lines").alias("order_item_count"))
        .orderBy(F.col("category").asc_nulls_first(), bucket_order)
    )


def repeat_rate_by_first_category(
    fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Per category, the persons whose first purchase date included it and the share who came back.

    Ranks categories as acquisition channels for loyal buyers.  A person's
    first-day categories are those of the fact lines dated on their first
    purchase date; the person returned when any of their orders (with or
    without items) falls on a later day.  Each person counts once per
    category, however many lines or orders of it the first day holds.
    Lines are reduced to distinct customer id, product and date before any
    join, and persons with very many purchases are spread over several tasks by salting.
    Sorted by repeat rate, then first buyers, highest first.
    """
    persons_first = (
        dated_person_orders(orders, customers)
        .groupBy(PERSON)
        .agg(
            F.min("purchase_date").alias("first_date"),
            (F.max("purchase_date") > F.min("purchase_date")).alias("returned"),
            F.count("*").alias("pairs"),
        )
    )
    lines = (
        fact.where(F.col("order_date").isNotNull())
        .select("customer_id", "product_id", "order_date")
        .distinct()
        .join(customers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()), "customer_id", "inner")
    )
    first_day = (
        join_per_key(lines, persons_first, PERSON, "pairs", hot_rows)
        .where(F.col("order_date") == F.col("first_date"))
        .select(PERSON, "product_id", "returned")
        .distinct()
    )
    buyers = (
        first_day.join(product_versions(products), "product_id", "inner")
        .select("category", PERSON, "returned")
        .distinct()
    )
    return (
        buyers.groupBy("category")
        .agg(
            F.count("*").alias("first_buyers"),
            F.count(F.when(F.col("returned"), True)).alias("returning_buyers"),
        )
        .withColumn("repeat_rate_perc", ratio(F.col("returning_buyers"), F.col("first_buyers"), 3, scale=100))
        .orderBy(
            F.col("repeat_rate_perc").desc(), F.col("first_buyers").desc(), F.col("category").asc_nulls_first()
        )
    )


def category_cross_sell(fact: DataFrame, products: DataFrame) -> DataFrame:
    """For each category, the others bought in the same orders, and how much more often than by chance.

    Orders with the same set of categories are counted first, so pairs are formed once per set
    and not once per order.  Each set also holds null, which stands for any category: its
    pairs carry the number of orders with one category and of all orders.
    """
    named = products.where(F.col("product_category_name").isNotNull())
    sets = (
        fact.select("order_id", "product_id")
        .join(named.select("product_id", F.col("product_category_name").alias("category")), "product_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("orders"))
        .withColumn("categories", F.array_append("categories", F.lit(None)))
    )
    pairs = (
        sets.withColumn("category", F.explode("categories"))
        .withColumn("other_category", F.explode("categories"))
        .groupBy("category", "other_category")
        .agg(F.sum("orders").alias("shared_orders"))
    )

    def orders_with(null_column: str, *keys: str) -> Column:
        return F.max(F.when(F.col(null_column).isNull(), F.col("shared_orders"))).over(Window.partitionBy(*keys))

    totals = pairs.select(
        "*",
        orders_with("other_category", "category").alias("category_orders"),
        orders_with("category", "other_category").alias("other_orders"),
        F.max("shared_orders").over(Window.partitionBy()).alias("all_orders"),
    )
    count = {name: F.col(name).cast("decimal(19,0)") for name in totals.columns[2:]}
    together, apart = count["shared_orders"] * count["all_orders"], count["category_orders"] * count["other_orders"]
    return (
        totals.where("category != other_category")
        .select(
            "category",
            "other_category",
            "category_orders",
            "shared_orders",
            ratio(F.col("shared_orders"), F.col("category_orders"), 2, scale=100).alias("shared_perc"),
            whole_ratio(together, apart, 4).alias("lift"),
        )
        .orderBy(F.col("shared_orders").desc(), "category", "other_category")
    )
