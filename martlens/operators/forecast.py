"""Forecasts of monthly revenue by exponential smoothing, one small model per category."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_AHEAD = 3
# How fast a level and its growth follow new months; the pair with the least error on the category's own past is taken.
LEVEL_WEIGHTS = (0.1, 0.2, 0.35, 0.5, 0.75)
GROWTH_WEIGHTS = (0.0, 0.1, 0.3)
# Growth fades by this factor a month, since it never lasts.
FADING = 0.9
# The band is to hold this share of the true figures; it is read off the errors of so many latest months.
BAND_SHARE = 0.8
ERROR_MONTHS = 12
# Months needed before the time of year is looked at.
SEASONAL_MONTHS = 25

FORECAST = "category string, month date, forecast double, low double, high double, backtest_error double"


@dataclass
class Smoothing:
    """A fitted model: forecasts for the months ahead and the typical size of its errors on each of them."""

    ahead: np.ndarray
    errors: np.ndarray


def _seasons(values: np.ndarray) -> np.ndarray:
    """How much each month of a year lies above or below its surroundings, drawn halfway to none."""
    if len(values) < SEASONAL_MONTHS or not values.all():
        return np.ones(12)
    surroundings = np.convolve(values, np.r_[0.5, np.ones(11), 0.5] / 12, mode="valid")
    ratios = values[6:-6] / surroundings
    of_month = [ratios[(np.arange(len(ratios)) + 6) % 12 == m] for m in range(12)]
    return np.array([1 + 0.5 * (r.mean() - 1) if len(r) else 1.0 for r in of_month])


def _forecasts(values: np.ndarray, level_weight: float, growth_weight: float, months: int) -> np.ndarray:
    """After each month, what the model expects of the next ones (a row for each month)."""
    faded = np.cumsum(FADING ** np.arange(1, months + 1))
    level, growth, rows = values[0], 0.0, []
    for value in values:
        before, expected = level, level + FADING * growth
        level = expected + level_weight * (value - expected)
        growth = FADING * growth + growth_weight * (level - before - FADING * growth)
        rows.append(np.maximum(level + growth * faded, 0))
    return np.array(rows)


def fit(values: np.ndarray, months: int = MONTHS_AHEAD) -> Smoothing:
    """The smoothing that would have forecast a series best, month by month, from what was known then."""
    seasons = _seasons(values)
    factors = seasons[np.arange(len(values) + months) % 12]
    plain = values / factors[: len(values)]
    best = None
    for level_weight in LEVEL_WEIGHTS:
        for growth_weight in GROWTH_WEIGHTS:
            rows = _forecasts(plain, level_weight, growth_weight, months)
            misses = [np.abs(rows[: len(plain) - h, h - 1] * factors[h : len(plain)] - values[h:])[-ERROR_MONTHS:] for h in range(1, months + 1)]
            loss = sum(float(np.sum(m)) for m in misses)
            if best is None or loss < best[0] * (1 - 1e-9):
                best = (loss, rows[-1] * factors[len(values) :], misses)
    # A series too short to show errors may be off by all of its mean.
    errors = [np.quantile(m, BAND_SHARE) if len(m) > 2 else values.mean() * (values.std() > 0 or len(values) < 3) for m in best[2]]
    return Smoothing(best[1], np.maximum.accumulate(errors))


def _of_category(latest: date):
    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        months = pd.PeriodIndex(rows["month"], freq="M")
        every = pd.period_range(months.min(), pd.Period(latest, freq="M"), freq="M")
        values = pd.Series(rows["revenue"].to_numpy(), index=months).groupby(level=0).sum().reindex(every, fill_value=0.0).to_numpy()
        found = fit(values)
        known = values[:-MONTHS_AHEAD]
        backtest = float(np.abs(fit(known).ahead - values[-MONTHS_AHEAD:]).mean()) if len(known) else None
        return pd.DataFrame(
            {
                "category": rows["category"].iloc[0],
                "month": [(every[-1] + h).start_time.date() for h in range(1, MONTHS_AHEAD + 1)],
                "forecast": found.ahead,
                "low": np.maximum(found.ahead - found.errors, 0),
                "high": found.ahead + found.errors,
                "backtest_error": backtest,
            }
        )

    return forecast


def revenue_forecast_by_category(monthly: DataFrame) -> DataFrame:
    """``category, month, forecast, low, high, backtest_error`` for the three months after the latest one.

    ``monthly`` has the revenue per ``month`` and ``category``; months without any count as 0 from a
    category's first month on.  ``backtest_error`` is the mean error on the latest three months when
    they are forecast from the months before.  A category has at most one row a month, so its whole
    series fits one small task.
    """
    dated = monthly.where("month IS NOT NULL").select(
        "month", "category", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue")
    )
    latest = dated.agg(F.max("month")).first()[0]
    return dated.groupBy("category").applyInPandas(_of_category(latest), FORECAST)
