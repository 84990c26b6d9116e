"""How far the values of features have moved from those of a baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwise.functions.text import normalise_category
from sendwise.operators.selection import values_at_ranks

LEAST_SHARE = 0.0001
NUMERIC_BINS = 10


def quantile_edges(df: DataFrame, columns: tuple[str, ...], bins: int = NUMERIC_BINS) -> dict[str, list[float]]:
    """For each column the smallest values with at least 1/bins, 2/bins, ... of all values at or below them."""
    each = [F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("value")) for c in columns]
    places = lambda n: [-(-k * n // bins) for k in range(1, bins)]
    found = values_at_ranks(df.select(F.inline(F.array(*each))), places)
    return {c: [found[c][1][k] for k in places(found[c][0])] if c in found else [] for c in columns}


def binned(df: DataFrame, edges: dict[str, list[float]], categorical: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """A row ``feature, bin`` for every value: the number of edges below a number, or the category itself."""

    def number(name: str, limits: list[float]) -> Column:
        below = sum((F.when(F.col(name) > e, 1).otherwise(0) for e in limits), F.lit(0))
        return F.when(F.col(name).isNotNull(), below.cast("string"))

    bins = {name: number(name, limits) for name, limits in edges.items()} | {c: normalise_category(c) for c in categorical}
    each = [F.struct(F.lit(name).alias("feature"), value.alias("bin")) for name, value in bins.items()]
    return df.select(*keep, F.inline(F.array(*each))).where("bin is not null")


def stability_index(served: DataFrame, baseline: DataFrame, period: str) -> DataFrame:
    """The population stability index of each period and feature: ``period, feature, served, psi``.

    Both tables have rows ``feature, bin``, the first also ``period``.  The index
    sums ``(s - b) * ln(s / b)`` over all bins, with the shares ``s`` served and
    ``b`` in the baseline, of which small ones count as ``LEAST_SHARE``.  Lists of bins
    may be open and long: they meet in a join, and bins that a period lacks
    are summed once for all periods.
    """

    def shares(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        counts = rows.groupBy(*keys, "feature", "bin").agg(F.count("*").alias("n"))
        total = counts.groupBy(*keys, "feature").agg(F.sum("n").alias(f"{name}_rows"))
        return counts.join(total, [*keys, "feature"]).withColumn(name, F.greatest(F.col("n") / F.col(f"{name}_rows"), F.lit(LEAST_SHARE))).drop("n")

    term = lambda s, b: (s - b) * F.ln(s / b)
    absent = lambda b: term(F.lit(LEAST_SHARE), b)
    known = shares(baseline, [], "known")
    without = known.groupBy("feature").agg(F.sum(absent(F.col("known"))).alias("without"))
    b = F.coalesce("known", F.lit(LEAST_SHARE))
    seen = shares(served, [period], "share").join(known.drop("known_rows"), ["feature", "bin"], "left")
    moved = seen.groupBy(period, "feature").agg(
        F.any_value("share_rows").alias("served"), F.sum(term(F.col("share"), b) - absent(b)).alias("moved")
    )
    psi = F.greatest(F.col("moved") + F.coalesce("without", F.lit(0.0)), F.lit(0.0))
    return moved.join(without, "feature", "left").select(period, "feature", "served", psi.alias("psi"))
