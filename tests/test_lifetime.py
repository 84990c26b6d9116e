"""Lifetime value: the purchase model against simulation, and forecasts against what customers bought."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from sendwise.operators.lifetime import PurchaseModel, fit_purchases
from sendwise.plans import tables, value_reports


def _simulated(model: PurchaseModel, n: int, days: float, horizon: float):
    """Purchases, last day and later purchases of made-up customers who follow ``model``."""
    rng = np.random.default_rng(7)
    rows = np.zeros((n, 3))
    for row, rate, stop in zip(rows, rng.gamma(model.r, 1 / model.alpha, n), rng.beta(model.a, model.b, n)):
        at = rng.exponential(1 / rate)
        while at < days + horizon:
            if at < days:
                row[:2] = row[0] + 1, at
            else:
                row[2] += 1
            if rng.random() < stop:
                break
            at += rng.exponential(1 / rate)
    return rows.T


def test_known_parameters_are_recovered():
    true = PurchaseModel(r=0.8, alpha=20.0, a=1.2, b=4.0)
    x, last, later = _simulated(true, 20_000, 180, 90)
    fitted = fit_purchases(x, last, 180, np.ones(len(x)))
    assert abs(fitted.r / true.r - 1) < 0.1 and abs(fitted.alpha / true.alpha - 1) < 0.15
    assert abs(fitted.a / (fitted.a + fitted.b) - true.a / (true.a + true.b)) < 0.03
    expected = true.expected_purchases(x, last, 180, 90)
    assert abs(expected.sum() / later.sum() - 1) < 0.05
    for few, many in ((0, 0), (1, 3), (4, 50)):
        group = (x >= few) & (x <= many)
        assert abs(expected[group].mean() / later[group].mean() - 1) < 0.15


def test_forecast_meets_later_purchases(spark, mid_dir, scratch_dir):
    found = value_reports.customer_lifetime_value(spark, mid_dir, target=f"{scratch_dir}/value")
    later = tables.transactions(spark, mid_dir).where("amount > 0").where(F.col("timestamp") >= datetime(2024, 4, 1)).where(F.col("timestamp") < datetime(2024, 7, 1))
    later = later.groupBy("user_id").agg(F.countDistinct(F.to_date("timestamp")).alias("bought"), F.sum("amount").alias("paid"))
    rows = found.join(later, F.col("user_id") == F.col("customer_id"), "left").fillna(0).toPandas()
    assert len(rows) == rows.customer_id.nunique() and (rows.expected_purchases > 0).all()
    assert abs(rows.expected_purchases.sum() / rows.bought.sum() - 1) < 0.08
    assert abs(rows.expected_value.sum() / rows.paid.sum() - 1) < 0.15
    error = lambda forecast: ((forecast - rows.bought) ** 2).mean()
    assert error(rows.expected_purchases) <= 0.95 * error(rows.purchases)


def test_later_payments_change_nothing(spark, odd_dir, scratch_dir):
    customers = tables.campaign(spark, odd_dir, ("customer_id",))
    payments = tables.transactions(spark, odd_dir)
    start = date(2024, 4, 1)
    told = lambda rows: sorted(tuple(r) for r in value_reports.purchase_histories(customers, rows, start)[0].drop("mean_value", "spread").collect())
    assert told(payments) == told(payments.where(F.col("timestamp") < datetime(2024, 4, 1)))
    none, days = value_reports.purchase_histories(customers, payments.limit(0), start)
    assert days == 1 and none.where("purchases > 0").count() == 0
