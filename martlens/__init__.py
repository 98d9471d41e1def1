"""Marketplace analytics on Spark.

Loads raw order, item, customer, product and seller tables, models them as an
order-item star schema, and computes growth, retention, category-loyalty and
revenue-concentration metrics plus dashboard extracts.  Every metric is a
function from DataFrames to a lazy DataFrame built from Spark built-ins, so
Catalyst and adaptive execution choose the physical plan.
"""

__version__ = "0.1.0"
