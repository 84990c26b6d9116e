"""Seeded, exact-size splits, samples, permutations and folds.

Every draw is keyed on the customer id (``keyed_uniform``), so membership
does not depend on partitioning or row order, and sizes are exact, unlike
``randomSplit`` and ``sample`` whose sizes are only approximately right.

Three roundings are in use, as each consumer of a split expects:
test and holdout sizes are ``ceil(f*n)``, sample sizes round ``f*n`` half to
even, audience sizes truncate.  All products are taken in doubles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.functions.keys import keyed_uniform
from sendwise.operators.ranking import global_rank, selected, smallest_k_thresholds


def ceil_size(fraction: float, n: int) -> int:
    return int(math.ceil(fraction * n))


def round_half_even_size(fraction: float, n: int) -> int:
    return int(round(fraction * n))


def floor_size(fraction: float, n: int) -> int:
    return int(math.floor(fraction * n))


def largest_remainder_quotas(total: int, counts: dict) -> dict:
    """Split ``total`` over classes in proportion to ``counts``.

    Each class first gets floor(total * n_c / n); the rows left over go one
    each to the classes with the largest remainders, ties to the smaller label.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * m) // n for c, m in counts.items()}
    rem = {c: total * m - base[c] * n for c, m in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def _with_u(df: DataFrame, key: str, salt: str, seed: int) -> DataFrame:
    return df.withColumn("_u", keyed_uniform(key, salt, seed))


def first_k_flag(
    df: DataFrame,
    key: str,
    salt: str,
    seed: int,
    size_of_n,
    stratum: str | None = None,
    flag: str = "_picked",
) -> tuple[DataFrame, dict]:
    """Flag the rows with the smallest keyed uniforms, an exact number per stratum.

    ``size_of_n`` maps the per-stratum row counts to per-stratum quotas.
    Returns the flagged frame and the per-stratum counts.
    """
    staged = _with_u(df, key, salt, seed).withColumn("_s", F.col(stratum) if stratum else F.lit(0))
    base = staged.select("_s", "_u", key)
    thresholds, counts = smallest_k_thresholds(base, key, size_of_n)
    out = staged.withColumn(flag, selected(F.col("_u"), F.col(key), F.col("_s"), thresholds))
    return out.drop("_u", "_s"), counts


def holdout_split(df: DataFrame, key: str = "customer_id", fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Label every row 'holdout' (exactly ceil(fraction*n) rows) or 'train'."""

    def quota(counts):
        return {s: ceil_size(fraction, n) for s, n in counts.items()}

    flagged, _ = first_k_flag(df, key, "holdout", seed, quota)
    return flagged.withColumn("side", F.when(F.col("_picked"), "holdout").otherwise("train")).drop("_picked")


def stratified_split(
    df: DataFrame, label: str = "opened", key: str = "customer_id", fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Label rows 'test' or 'train', keeping class proportions, with exact sizes.

    Test size is ceil(fraction*m); class quotas follow largest remainders.
    A class with a single row cannot be split and raises ``ValueError``.
    """

    def quota(counts):
        small = [c for c, n in counts.items() if n < 2]
        if small:
            raise ValueError(f"class {small[0]!r} of {label} has fewer than 2 rows; cannot stratify")
        total = ceil_size(fraction, sum(counts.values()))
        return largest_remainder_quotas(total, counts)

    flagged, _ = first_k_flag(df, key, "stratified", seed, quota, stratum=label)
    return flagged.withColumn("side", F.when(F.col("_picked"), "test").otherwise("train")).drop("_picked")


def exact_sample(df: DataFrame, key: str = "customer_id", fraction: float = 0.3, seed: int = 42, salt: str = "sample") -> DataFrame:
    """A uniform sample without replacement of exactly round-half-even(fraction*n) rows."""

    def quota(counts):
        return {s: round_half_even_size(fraction, n) for s, n in counts.items()}

    flagged, _ = first_k_flag(df, key, salt, seed, quota)
    return flagged.filter(F.col("_picked")).drop("_picked")


def shuffle_positions(df: DataFrame, key: str = "customer_id", seed: int = 42) -> DataFrame:
    """A seeded uniform permutation: ``position`` 0..n-1, each used once."""
    staged = _with_u(df, key, "shuffle", seed)
    ranked = global_rank(staged, [F.col("_u").asc(), F.col(key).asc()], rank_col="_rank")
    return ranked.withColumn("position", F.col("_rank") - 1).drop("_u", "_rank")


def stratified_folds(
    df: DataFrame, label: str = "opened", key: str = "customer_id", k: int = 5, seed: int = 42
) -> DataFrame:
    """Assign rows to k folds balanced within each class.

    Within a class of n_c rows, rows are put in a seeded random order and row
    r (1-based) goes to fold (r - 1) mod k, so fold sizes differ by at most
    one and folds 0, 1, ... take the extra rows first.
    """
    staged = _with_u(df, key, "folds", seed)
    ranked = global_rank(staged, [F.col(label).asc(), F.col("_u").asc(), F.col(key).asc()], rank_col="_rank")
    counts = {r[label]: r["count"] for r in ranked.groupBy(label).count().collect()}
    offsets, acc = {}, 0
    for c in sorted(counts):
        offsets[c] = acc
        acc += counts[c]
    off = F.lit(0).cast("bigint")
    for c, o in offsets.items():
        off = F.when(F.col(label) == F.lit(c), F.lit(o)).otherwise(off)
    within = F.col("_rank") - off
    return ranked.withColumn("fold", F.pmod(within - 1, F.lit(k)).cast("int")).drop("_u", "_rank")
