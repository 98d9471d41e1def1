"""How often persons will buy again, from how often and how lately they bought.

A person buys at random at a rate of their own, and after each purchase date may be lost for
good with a chance of their own.  Rates follow a gamma and chances a beta distribution over all
persons (known as the BG/NBD model).  Its four parameters are fitted by maximum likelihood to
counts of persons by repeat dates, recency and age, so the fit works on a table that the
calendar bounds, however many persons there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.operators.persons import PERSON, dated_person_orders

# The fit counts persons by weeks; forecasts use exact days.
FIT_DAYS = 7
STEPS = 600


@dataclass(frozen=True)
class PurchaseModel:
    """Buying rates are gamma(``r``, ``alpha`` days), chances of being lost beta(``a``, ``b``)."""

    r: float
    alpha: float
    a: float
    b: float

    def expected(self, repeats: np.ndarray, recency: np.ndarray, age: np.ndarray, days: float) -> np.ndarray:
        """Expected purchase dates in the next ``days``, for repeat dates, days from first to latest date and since the first."""
        a = self.a if abs(self.a - 1) > 1e-4 else 1 + 1e-4
        x, r, alpha, b = repeats.astype(float), self.r, self.alpha, self.b
        share = days / (alpha + age + days)
        # The Gauss hypergeometric series at ``share``, until its terms no longer count.
        term = total = np.ones(len(x))
        for k in range(100_000):
            term = term * (r + x + k) * (b + x + k) / (a + b + x - 1 + k) / (k + 1) * share
            total = total + term
            if np.all(np.abs(term) < 1e-12 * np.abs(total)):
                break
        kept = (a + b + x - 1) / (a - 1) * (1 - np.exp((r + x) * np.log((alpha + age) / (alpha + age + days))) * total)
        odds = np.exp(np.minimum((r + x) * np.log((alpha + age) / (alpha + recency)), 600))  # beyond, they are lost for sure
        lost = np.where(x > 0, a / (b + np.maximum(x, 1) - 1) * odds, 0)
        return np.clip(np.nan_to_num(kept / (1 + lost)), 0, days)


def _misfit(logs: np.ndarray, x: np.ndarray, recency: np.ndarray, age: np.ndarray, persons: np.ndarray) -> float:
    """Negative log-likelihood for each person, with a light pull of the parameters towards 1."""
    r, alpha, a, b = np.exp(np.clip(logs, -12, 12))
    i = np.arange(x.max() + 1)
    rising = lambda start: np.append(0, np.cumsum(np.log(start + i)))[x]
    alive = -(r + x) * np.log(alpha + age)
    lost = np.where(x > 0, np.log(a) - np.log(b + np.maximum(x, 1) - 1) - (r + x) * np.log(alpha + recency), -np.inf)
    fit = rising(r) + r * np.log(alpha) + rising(b) - rising(a + b) + np.logaddexp(alive, lost)
    return -float(persons @ fit) / persons.sum() + 1e-5 * float(logs @ logs)


def fit_purchases(counts: pd.DataFrame) -> PurchaseModel:
    """The most likely model for ``repeats, recency, age, persons``, found by a downhill simplex over the parameters' logarithms."""
    if not len(counts):
        return PurchaseModel(1.0, 1.0, 1.0, 1.0)
    columns = [counts[c].to_numpy() for c in ("repeats", "recency", "age", "persons")]
    start = np.log([0.5, 200.0, 0.8, 2.0])
    points = [start, *(start + step for step in np.eye(4))]
    found = sorted(((_misfit(p, *columns), tuple(p)) for p in points))
    for _ in range(STEPS):
        best, worst = found[0], found[-1]
        if worst[0] - best[0] < 1e-10:
            break
        centre = np.mean([p for _, p in found[:-1]], axis=0)
        towards = lambda far: (lambda p: (_misfit(p, *columns), tuple(p)))(centre + far * (centre - np.array(worst[1])))
        new = towards(1.0)
        if new[0] < best[0]:
            new = min(new, towards(2.0))
        elif new[0] >= found[-2][0]:
            new = min(towards(0.5), towards(-0.5))
        if new[0] < worst[0]:
            found[-1] = new
        else:  # draw all points towards the best one
            shrunk = [(np.array(p) + np.array(best[1])) / 2 for _, p in found[1:]]
            found = [best, *((_misfit(p, *columns), tuple(p)) for p in shrunk)]
        found.sort()
    return PurchaseModel(*np.exp(found[0][1]).tolist())


def purchase_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``person, date``: every date on which a known person bought, once."""
    days = dated_person_orders(orders, customers).select(F.col(PERSON).alias("person"), F.col("purchase_date").alias("date"))
    return days.where("person IS NOT NULL AND date IS NOT NULL").distinct()


def histories(days: DataFrame, last_day) -> DataFrame:
    """``person, repeats, recency, age`` of those who had bought by a day."""
    known = days.where(F.col("date") <= F.lit(last_day))
    per_person = known.groupBy("person").agg(F.count("*").alias("dates"), F.min("date").alias("first"), F.max("date").alias("latest"))
    return per_person.select(
        "person", (F.col("dates") - 1).alias("repeats"), F.date_diff("latest", "first").alias("recency"), F.date_diff(F.lit(last_day), "first").alias("age")
    )


def learn_purchases(persons: DataFrame) -> PurchaseModel:
    """Fit the model to persons' histories, counted by weeks."""
    weeks = [(F.round(F.col(c) / FIT_DAYS) * FIT_DAYS).alias(c) for c in ("recency", "age")]
    return fit_purchases(persons.select("repeats", *weeks).groupBy("repeats", "recency", "age").agg(F.count("*").alias("persons")).toPandas())


def with_expected(persons: DataFrame, model: PurchaseModel, days: int) -> DataFrame:
    """``persons`` with ``expected_orders``, the dates on which each will buy in the next ``days``."""

    @F.pandas_udf("double")
    def expected(repeats: pd.Series, recency: pd.Series, age: pd.Series) -> pd.Series:
        return pd.Series(model.expected(repeats.to_numpy(), recency.to_numpy(float), age.to_numpy(float), float(days)))

    return persons.withColumn("expected_orders", expected("repeats", "recency", "age"))
