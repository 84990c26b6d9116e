"""Expected purchases and their value per customer, from purchase histories.

Purchases follow the BG/NBD model: a customer buys at a rate of their own, drawn
from a gamma distribution, and stops for good after any purchase with a chance
of their own, drawn from a beta distribution.  The likelihood needs only how many
customers share a number of purchases and a day of the last one.  These counts
are bounded by the days of the window, so the model is fitted on them alone.

The value of a purchase is the customer's own mean drawn towards the mean of all,
the more so the fewer purchases there are and the less customers differ
(Buehlmann's credibility).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = np.linspace(-6.5, 6.5, 2001)
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


@dataclass(frozen=True)
class PurchaseModel:
    """Gamma shape ``r`` and rate ``alpha`` of buying; beta parameters ``a`` and ``b`` of stopping."""

    r: float
    alpha: float
    a: float
    b: float

    def _parts(self, x, last, days):
        """Log-likelihood of each history when the customer still buys, and when they have stopped."""
        r, alpha, a, b = self.r, self.alpha, self.a, self.b
        log_beta = lambda p, q: _log_gamma(p) + _log_gamma(q) - _log_gamma(p + q)
        rate = _log_gamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        active = rate + log_beta(a, b + x) - log_beta(a, b) - (r + x) * np.log(alpha + days)
        stopped = rate + log_beta(a + 1, b + np.maximum(x, 1) - 1) - log_beta(a, b) - (r + x) * np.log(alpha + last)
        return active, np.where(x > 0, stopped, -np.inf)

    def log_likelihood(self, x, last, days) -> np.ndarray:
        return np.logaddexp(*self._parts(x, last, days))

    def expected_purchases(self, x, last, days: float, horizon: float) -> np.ndarray:
        """Purchases expected in the ``horizon`` days after a window of ``days``.

        The mean over the chance ``p`` of stopping is taken numerically, in steps
        that close in on 0 and 1.
        """
        active, stopped = self._parts(x, last, days)
        logit = np.pi * np.sinh(STEPS)
        log_p, log_q = -np.logaddexp(0, -logit), -np.logaddexp(0, logit)
        p = np.maximum(np.exp(log_p), 1e-300)
        counts, place = np.unique(x, return_inverse=True)
        means = []
        for n in counts:
            density = self.a * log_p + (self.b + n) * log_q + np.log(np.cosh(STEPS))
            weight = np.exp(density - density.max())
            bought = -np.expm1(-(self.r + n) * np.log1p(p * horizon / (self.alpha + days))) / p
            means.append(float(weight @ bought / weight.sum()))
        return np.array(means)[place] * np.exp(active - np.logaddexp(active, stopped))


def fit_purchases(x, last, days: float, customers) -> PurchaseModel:
    """Maximum likelihood over counts of ``customers`` by purchases ``x`` and day of the last one.

    Searches the logarithms of the parameters with a shrinking simplex; they stay
    within e**-6 to e**8, also where the data don't settle them.
    """
    customers = customers / customers.sum()
    model = lambda point: PurchaseModel(*np.exp(np.clip(point, -6, 8)))
    loss = lambda point: -float(customers @ model(point).log_likelihood(x, last, days)) + 1e-3 * float(np.sum((point - np.clip(point, -6, 8)) ** 2))
    mean = max(float(customers @ x), 1e-6)
    start = np.array([0.0, math.log(days / mean), 0.0, 1.5])
    simplex = sorted(((loss(q), q) for q in [start, *(start + np.eye(4))]), key=lambda v: v[0])
    for _ in range(2000):
        if simplex[-1][0] - simplex[0][0] < 1e-12:
            break
        centre, worst = np.mean([q for _, q in simplex[:-1]], axis=0), simplex[-1][1]
        tried = lambda k: (lambda q: (loss(q), q))(centre + k * (centre - worst))
        best = tried(1.0)
        if best[0] < simplex[0][0]:
            best = min(best, tried(2.0), key=lambda v: v[0])
        elif best[0] >= simplex[-2][0]:
            best = min(tried(0.5), tried(-0.5), key=lambda v: v[0])
        if best[0] < simplex[-1][0]:
            simplex[-1] = best
        else:
            simplex = [simplex[0], *((loss(q), q) for q in ((simplex[0][1] + q) / 2 for _, q in simplex[1:]))]
        simplex.sort(key=lambda v: v[0])
    return model(simplex[0][1])


def purchase_value(histories: DataFrame) -> DataFrame:
    """Add ``purchase_value``, the value expected of a purchase, to ``purchases, mean_value, spread``.

    ``spread`` is the sum of squared distances of a customer's purchases from their mean.
    """
    bought = histories.where("purchases > 0").withColumn("purchases", F.col("purchases").cast("double"))
    n, mean = F.col("purchases"), F.col("mean_value")
    t = bought.agg(
        F.count("*").alias("customers"), F.sum(n).alias("n"), F.sum(n * n).alias("n2"), F.sum(n * mean).alias("total"), F.sum("spread").alias("within"),
    ).first()
    if not t.customers:
        return histories.withColumn("purchase_value", F.lit(0.0))
    overall = t.total / t.n
    within = t.within / (t.n - t.customers) if t.n > t.customers else math.inf
    between = bought.agg(F.sum(n * (mean - overall) ** 2)).first()[0] - (t.customers - 1) * within
    between = between / (t.n - t.n2 / t.n) if t.n2 < t.n * t.n else 0.0
    trust = F.col("purchases") / (F.col("purchases") + within / between) if between > 0 else F.lit(0.0)
    own = F.coalesce("mean_value", F.lit(overall))
    return histories.withColumn("purchase_value", F.lit(overall) + trust * (own - overall))


def forecast(histories: DataFrame, days: int, horizon: int) -> DataFrame:
    """Add ``expected_purchases`` and ``expected_value`` in the next ``horizon`` days to each customer's history.

    ``histories`` has ``recent``, the purchases in a window of ``days``, and
    ``last_day``, the day of the latest of them counted from the window's start (0 for none),
    besides the columns of ``purchase_value``.
    """
    spark = histories.sparkSession
    cells = histories.groupBy("recent", "last_day").agg(F.count("*").alias("customers")).toPandas()
    if cells.empty:
        return histories.withColumns({"expected_purchases": F.lit(0.0), "expected_value": F.lit(0.0)})
    x, last = cells["recent"].to_numpy(float), cells["last_day"].to_numpy(float)
    model = fit_purchases(x, last, days, cells["customers"].to_numpy(float))
    cells["expected_purchases"] = model.expected_purchases(x, last, days, horizon)
    # One row for each pair of a count and a day of the window.
    expected = F.broadcast(spark.createDataFrame(cells.drop(columns="customers"), "recent bigint, last_day bigint, expected_purchases double"))
    found = purchase_value(histories).join(expected, ["recent", "last_day"], "left")
    return found.withColumn("expected_value", F.col("expected_purchases") * F.col("purchase_value"))
