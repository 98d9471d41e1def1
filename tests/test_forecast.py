"""Revenue forecasts on made-up series and on held-back months of the generated tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.operators.forecast import fit, revenue_forecast_by_category
from martlens.plans import jobs
from tests.conftest import table_dir

MONTHLY = "month date, category string, revenue decimal(28,2)"


def test_steady_growing_and_seasonal_series():
    assert fit(np.full(36, 40.0)).ahead == pytest.approx([40, 40, 40]) and fit(np.full(36, 40.0)).errors.max() == pytest.approx(0, abs=1e-6)
    growing = fit(np.arange(100, 136.0))
    assert 134 < growing.ahead[0] < growing.ahead[2] < 140
    year = np.array([100, 100, 100, 100, 100, 100, 100, 100, 100, 100, 300, 200.0])
    assert fit(np.tile(year, 3)[:-2]).ahead.argmax() == 0  # November comes next


def test_short_gappy_and_null_series(spark):
    rows = [(date(2022, 1, 1), "gap", 9), (date(2022, 6, 1), "gap", None), (date(2022, 6, 1), "new", 5), (date(2022, 5, 1), None, 3), (None, "x", 1)]
    found = revenue_forecast_by_category(spark.createDataFrame(rows, MONTHLY.replace("decimal(28,2)", "int"))).collect()
    assert {(r.category, r.month) for r in found} == {(c, date(2022, m, 1)) for c in ("gap", "new", None) for m in (7, 8, 9)}
    assert all(0 <= r.low <= r.forecast <= r.high for r in found)
    assert {r.category: r.backtest_error is None for r in found} == {"gap": False, "new": True, None: True}
    assert revenue_forecast_by_category(spark.createDataFrame([], MONTHLY)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_bands_hold_most_of_the_months_held_back(spark, tables):
    monthly = jobs.monthly_category_revenue(spark, table_dir(tables)).cache()
    last = monthly.agg(F.max("month")).first()[0]
    cut = F.add_months(F.lit(last), -3)
    true = defaultdict(float, {(r.category, r.month): float(r.revenue or 0) for r in monthly.where(F.col("month") > cut).collect()})
    found = revenue_forecast_by_category(monthly.where(F.col("month") <= cut)).collect()
    held = [r.low <= true[r.category, r.month] <= r.high for r in found]
    assert np.mean(held) > 0.65
    first = [r for r in found if r.month == min(r.month for r in found)]
    before = monthly.where((F.col("month") <= cut) & (F.col("month") > F.add_months(F.lit(last), -6))).agg(F.sum("revenue")).first()[0]
    assert 0.5 < sum(r.forecast for r in first) / (float(before) / 3) < 2
