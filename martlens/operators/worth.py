"""What persons are worth: scores by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.selection import exact_quantile_starts
from martlens.operators.persons import PERSON, PERSON_ORDER_SUMMARY_SQL
from martlens.sources.lake import stored

BEST_SCORE = 5

# RANK() - 1 is the number of persons with a strictly worse value.
CUSTOMER_RFM_SCORES_SQL = f"""
SELECT customer_unique_id, CAST(date_diff('day', last_order_date, MAX(last_order_date) OVER ()) AS INTEGER) AS recency_days,
       order_count, revenue,
       CAST(1 + {BEST_SCORE} * (RANK() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + {BEST_SCORE} * (RANK() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + {BEST_SCORE} * (RANK() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM ({PERSON_ORDER_SUMMARY_SQL}) WHERE last_order_date IS NOT NULL AND revenue IS NOT NULL
"""


def customer_rfm_scores(summary: DataFrame) -> DataFrame:
    """Every person with a purchase date and revenue, scored 1 to 5 on three measures; 5 is best.

    A score is 1 plus the whole fifths of persons who do strictly worse, so equal values share it.
    It rises where a value passes one of four limits, which exact selection finds without sorting
    the persons; twelve numbers are all that reaches the driver.  ``summary`` has one row per person.
    """
    known = summary.where("last_order_date IS NOT NULL AND revenue IS NOT NULL")
    persons = stored(known.select(PERSON, "last_order_date", "order_count", "revenue"), "person-worth")
    measures = {
        "recency": F.unix_date("last_order_date").cast("bigint"),
        "frequency": F.col("order_count"),
        "monetary": (F.col("revenue") * 100).cast("bigint"),
    }
    values = [F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]
    found = exact_quantile_starts(persons.select(F.inline(F.array(*values))), ["measure"], "value", BEST_SCORE).collect()
    limits = {row["measure"]: [int(row[f"q{k}"]) for k in range(1, BEST_SCORE)] for row in found}
    latest = persons.agg(F.max("last_order_date")).first()[0]

    def score(name: str):
        passed = [(measures[name] > limit).cast("int") for limit in limits.get(name, [])]
        return sum(passed, F.lit(1)).alias(f"{name}_score")

    return persons.select(
        PERSON,
        F.date_diff(F.lit(latest).cast("date"), F.col("last_order_date")).alias("recency_days"),
        "order_count",
        "revenue",
        *[score(name) for name in measures],
    )
