"""Closed-form statistics as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun, formula 7.1.26: erf(x) = 1 - t*(a1 + t*(a2 + ...)) * exp(-x^2),
# t = 1 / (1 + p*x), for x >= 0; absolute error below 1.5e-7.
AS_P = 0.3275911
AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc(x: Column) -> Column:
    """Complementary error function of a column (Abramowitz and Stegun 7.1.26).

    Neither Spark nor common SQL engines ship ``erfc``; this is the classical
    rational approximation, accurate to 1.5e-7, extended to negative x with
    erfc(-x) = 2 - erfc(x).
    """
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * ax)
    a1, a2, a3, a4, a5 = AS_A
    poly = t * (F.lit(a1) + t * (F.lit(a2) + t * (F.lit(a3) + t * (F.lit(a4) + t * F.lit(a5)))))
    tail = poly * F.exp(-(ax * ax))
    return F.when(x >= 0, tail).otherwise(F.lit(2.0) - tail)


def yates_chi2(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Yates-corrected chi-square statistic of a two-by-two table; null when a margin is zero."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    core = F.greatest(F.abs(a * d - b * c) - n / 2, F.lit(0.0))
    return F.when(margins > 0, n * core * core / margins)


def erfc_py(x: float) -> float:
    """The same approximation in plain Python, for checks against ``math.erfc``."""
    ax = abs(x)
    t = 1.0 / (1.0 + AS_P * ax)
    a1, a2, a3, a4, a5 = AS_A
    tail = t * (a1 + t * (a2 + t * (a3 + t * (a4 + t * a5)))) * math.exp(-ax * ax)
    return tail if x >= 0 else 2.0 - tail


def erfc_sql(x_sql: str) -> str:
    """The same approximation as SQL text (for reference queries)."""
    a1, a2, a3, a4, a5 = AS_A
    t = f"(1.0 / (1.0 + {AS_P} * abs({x_sql})))"
    poly = f"({t} * ({a1} + {t} * ({a2} + {t} * ({a3} + {t} * ({a4} + {t} * {a5})))))"
    tail = f"({poly} * exp(-(abs({x_sql}) * abs({x_sql}))))"
    return f"(CASE WHEN {x_sql} >= 0 THEN {tail} ELSE 2.0 - {tail} END)"
