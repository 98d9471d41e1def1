"""Text fragments for the reference SQL kept beside each query.

The reference SQL states what a query returns in plain SQL over the raw tables
(views ``market_orders``, ``order_items``, ``customers``, ``products`` and
``sellers``), for checking the Spark plans with an independent engine.
"""

from __future__ import annotations


def exact_ratio_sql(numerator: str, denominator: str, places: int, scale: int = 1) -> str:
    """SQL for ``scale * numerator / denominator`` rounded half away from zero.

    Both operands must be non-negative with at most two decimals.  They are
    turned into integer cents and divided with integer arithmetic, so no binary
    floating point is involved:  ``(2*A*m + B) // (2*B)`` counts units of
    ``10**-places``.
    """
    m = scale * 10**places
    a = f"CAST(({numerator}) * 100 AS HUGEINT)"
    b = f"CAST(({denominator}) * 100 AS HUGEINT)"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"(CAST((2 * {a} * {m} + {b}) // (2 * {b}) AS DECIMAL(38,0)) * {unit})"


# Fact rows: each item line paired with each order row of equal non-null order_id.
FACT_SQL = """
SELECT i.order_id, i.product_id, i.seller_id, o.customer_id,
       CAST(o.order_purchase_timestamp AS DATE) AS order_date,
       i.price AS item_revenue, i.freight_value
FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
"""

# Distinct order count and label of every person reached by an order row.
PERSON_LABELS_SQL = """
SELECT c.customer_unique_id,
       COUNT(DISTINCT o.order_id) AS order_count,
       CASE WHEN COUNT(DISTINCT o.order_id) = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type
FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id
"""

# Product versions: distinct whole product rows.
PRODUCT_VERSIONS_SQL = """
SELECT DISTINCT product_id, product_category_name, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
FROM products
"""

# Later-day purchases of each person with their gap to the first purchase date.
REPEAT_GAPS_SQL = """
WITH p AS (
  SELECT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS d
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), f AS (SELECT person, MIN(d) AS first_d FROM p GROUP BY person)
SELECT CAST(date_diff('day', f.first_d, p.d) AS INTEGER) AS gap
FROM p JOIN f ON p.person = f.person
WHERE p.d > f.first_d
"""
