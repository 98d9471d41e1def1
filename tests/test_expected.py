"""Expected orders: parameters of simulated buyers are found again, and sums fit the year before."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlens.operators.expected import PurchaseModel, fit_purchases, histories, purchase_days
from martlens.plans.scoring import expected_orders
from martlens.sources.lake import join, read_latest, source_key
from martlens.sources.readers import load_raw_tables
from tests.conftest import table_dir


def simulated(model: PurchaseModel, persons: int, days: int, ahead: int):
    """Made-up buyers who follow the model: repeats, recency and age by ``days``, and purchases in the days ahead."""
    rng, rows = np.random.RandomState(4), []
    for _ in range(persons):
        age, rate, lost = rng.uniform(1, days), rng.gamma(model.r, 1 / model.alpha), rng.beta(model.a, model.b)
        at, past, later = 0.0, [0.0], 0
        while rate > 0 and (at == 0.0 or rng.rand() > lost):
            at += rng.exponential(1 / rate)
            if at > age + ahead:
                break
            past, later = (past + [at], later) if at <= age else (past, later + 1)
        rows.append((len(past) - 1, past[-1], age, later))
    return pd.DataFrame(rows, columns=["repeats", "recency", "age", "later"]).assign(persons=1)


def test_simulated_buyers_are_forecast():
    made = simulated(PurchaseModel(0.6, 90.0, 0.9, 2.5), 6000, 700, 365)
    model = fit_purchases(made)
    assert model.r == pytest.approx(0.6, rel=0.25) and model.alpha == pytest.approx(90, rel=0.3)
    guess = model.expected(made.repeats.to_numpy(), made.recency.to_numpy(), made.age.to_numpy(), 365.0)
    assert guess.sum() == pytest.approx(made.later.sum(), rel=0.1)
    for repeats in (0, 1, 3, 20):  # those who often bought are expected more often, too
        group = made.repeats == repeats
        if group.sum() > 100:
            assert guess[group].mean() == pytest.approx(made.later[group].mean(), rel=0.3)


def test_a_later_latest_date_never_lowers_the_expectation():
    recency = np.arange(0.0, 1000.0)
    for model in (PurchaseModel(0.6, 90, 0.9, 2.5), PurchaseModel(0.02, 5, 1.0, 0.1), PurchaseModel(3, 2000, 4, 0.3)):
        for repeats in (1, 5, 200):
            found = model.expected(np.full(1000, repeats), recency, np.full(1000, 1000.0), 365.0)
            assert (np.diff(found) >= 0).all() and 0 <= found.min() and found.max() <= 365


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_expectations_fit_the_year_before(spark, tables, scratch_dir):
    source = table_dir(tables)
    raw = load_raw_tables(spark, source)
    days = purchase_days(raw.orders, raw.customers).cache()
    found = expected_orders(spark, source, scratch_dir)
    summary = found.agg(F.count("*"), F.countDistinct("customer_unique_id"), F.count("expected_orders"), F.sum("purchase_dates"), F.sum("expected_orders")).first()
    persons = days.select("person").distinct().count()
    assert tuple(summary)[:4] == (persons, persons, persons, days.count())
    last = days.agg(F.max("date")).first()[0]
    old = histories(days, last - timedelta(days=365)).select("person")
    repeated = days.where(F.col("date") > F.lit(last - timedelta(days=365))).join(old, "person", "left_semi").count()
    assert repeated < 100 or repeated / 3 < summary[4] < 3 * repeated
    stored = read_latest(spark, join(scratch_dir, "models", "expected_orders", source_key(source))).first()
    assert stored.held_out_expected == pytest.approx(stored.held_out_bought, rel=0.6)
