"""Cleans the raw tables, rebuilds the model from them and shows what the errors did to the key figures."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators.categories import CATEGORY_REVENUE_SHARE_SQL, category_revenue
from martlens.operators.cleaning import KEYS, one_row_per_key, set_aside
from martlens.operators.model import dim_customers, dim_products, fact_order_items
from martlens.plans.extracts import EXECUTIVE_KPIS_SQL, executive_kpis
from martlens.sources.lake import commit_run, default_lake, join, new_run_id, source_key, write_run
from martlens.sources.readers import read_parquet_table
from martlens.sources.schemas import RAW_SCHEMAS

AMOUNT = "decimal(38,2)"


def _cleaned_tables_sql() -> str:
    """SQL for views ``clean_<table>`` that hold one row per key."""
    views = []
    for table, keys in KEYS.items():
        columns = RAW_SCHEMAS[table].names
        nulls = " + ".join(f"({c} IS NULL)::INT" for c in columns)
        last = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
        views.append(
            f"clean_{table} AS (SELECT * FROM {table} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} "
            f"QUALIFY ROW_NUMBER() OVER (PARTITION BY {', '.join(keys)} ORDER BY {nulls}, {last}) = 1)"
        )
    return ", ".join(views)


_KPI_NAMES = ("total_revenue", "total_orders", "average_order_value", "repeat_revenue_share_perc")
_KPIS_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS kpi, CAST({name} AS DECIMAL(38,2)) AS value FROM ({EXECUTIVE_KPIS_SQL})" for name in _KPI_NAMES]
    + [f"SELECT 'category_revenue', CAST(SUM(revenue) AS DECIMAL(38,2)) FROM ({CATEGORY_REVENUE_SHARE_SQL})"]
)
CLEAN_MODEL_KPIS_SQL = f"""
WITH {_cleaned_tables_sql()}, landed AS ({_KPIS_SQL}),
cleaned AS ({re.sub(rf"\b({'|'.join(KEYS)})\b", r"clean_\1", _KPIS_SQL)})
SELECT kpi, landed.value AS value_as_landed, cleaned.value AS value_cleaned,
       CAST(cleaned.value - landed.value AS DECIMAL(38,2)) AS difference
FROM landed JOIN cleaned USING (kpi)
"""


def _write_table(df: DataFrame, root: str, run: str) -> DataFrame:
    """Write and commit one run of a table and read it back."""
    path = write_run(df, root, run)
    commit_run(df.sparkSession, root, run)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def headline_kpis(fact: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``kpi, value``: the executive summary, and revenue as the category reports add it up."""
    summary = executive_kpis(fact, orders, customers)
    kpis = [F.struct(F.lit(name).alias("kpi"), F.col(name).cast(AMOUNT).alias("value")) for name in summary.columns]
    by_category = category_revenue(fact, products).agg(F.sum("revenue").cast(AMOUNT).alias("value"))
    return summary.select(F.inline(F.array(*kpis))).unionByName(by_category.select(F.lit("category_revenue").alias("kpi"), "value"))


def clean_model_kpis(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Each headline figure over the raw tables, over the cleaned ones, and the difference.

    Writes below ``<lake>/cleaned/<source>``: the cleaned tables, the star schema built from them
    and, below ``set_aside``, the rows left out of each table with the reason.  Raw tables are only
    read.  A rerun adds a newer run of each.
    """
    root, run = join(lake_dir or default_lake(spark), "cleaned", source_key(source_dir)), new_run_id()
    landed = {name: read_parquet_table(spark, source_dir, name) for name in KEYS}
    cleaned = {}
    for name, keys in KEYS.items():
        cleaned[name] = _write_table(one_row_per_key(landed[name], keys), join(root, name), run)
        _write_table(set_aside(landed[name], cleaned[name], keys), join(root, "set_aside", name), run)

    def kpis(tables: dict[str, DataFrame], fact: DataFrame, products: DataFrame) -> DataFrame:
        return headline_kpis(fact, tables["market_orders"], tables["customers"], products)

    star = {
        "fact_order_items": fact_order_items(cleaned["order_items"], cleaned["market_orders"]),
        "dim_customers": dim_customers(cleaned["customers"]),
        "dim_products": dim_products(cleaned["products"]),
    }
    star = {name: _write_table(df, join(root, name), run) for name, df in star.items()}
    before = kpis(landed, fact_order_items(landed["order_items"], landed["market_orders"]), landed["products"])
    after = kpis(cleaned, star["fact_order_items"], star["dim_products"])
    both = before.withColumnRenamed("value", "value_as_landed").join(after.withColumnRenamed("value", "value_cleaned"), "kpi")
    return both.withColumn("difference", (F.col("value_cleaned") - F.col("value_as_landed")).cast(AMOUNT))
