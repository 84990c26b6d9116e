"""Whom to contact and what it is worth: audiences, capture, profit, backtests, A/B.

Everything starts from one scored population (key, score, label).  The audience
is ranked once with an exact global rank (score descending, key ascending), and
every audience-size question is then a filter or a conditional sum over that
ranked table.  Random arms use keyed uniforms, and their exact-size cut-offs
are found by bucket counting (see ``ranking.smallest_k_thresholds``), so no
step replicates the population or sorts it more than once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwise.functions.keys import keyed_uniform
from sendwise.functions.stats import erfc, yates_chi2
from sendwise.operators.ranking import global_rank, selected, smallest_k_thresholds
from sendwise.operators.splits import first_k_flag, floor_size, round_half_even_size

FRACTIONS = tuple(round(0.10 + 0.05 * i, 2) for i in range(9))  # 0.10, 0.15, ..., 0.50


@dataclass(frozen=True)
class Economics:
    """Campaign economics: cost of one send, conversion rate of an open, order value."""

    cost_per_send: float = 0.05
    conversion_rate: float = 0.1
    order_value: float = 100.0

    def profit(self, opens: Column, sends: Column) -> Column:
        return opens * F.lit(self.conversion_rate) * F.lit(self.order_value) - sends * F.lit(self.cost_per_send)


def rank_audience(scored: DataFrame, key: str = "customer_id", score: str = "score") -> DataFrame:
    """Rank scored rows by score descending (nulls last), then key ascending."""
    return global_rank(scored, [F.col(score).desc_nulls_last(), F.col(key).asc()], rank_col="rank")


def top_fraction(ranked: DataFrame, n: int, p: float = 0.3) -> DataFrame:
    """The first floor(p*n) ranked rows (product in doubles)."""
    return ranked.filter(F.col("rank") <= F.lit(floor_size(p, n)))


def capture(ranked: DataFrame, n: int, p: float = 0.3, label: str = "opened") -> DataFrame:
    """Audience size, opens in it, opens overall and their ratio (null with no opens)."""
    k = floor_size(p, n)
    agg = ranked.agg(
        F.sum(F.when(F.col("rank") <= k, F.coalesce(F.col(label), F.lit(0))).otherwise(0)).alias("_in"),
        F.sum(F.coalesce(F.col(label), F.lit(0))).alias("_all"),
    )
    return agg.select(
        F.lit(k).cast("bigint").alias("audience_size"),
        F.coalesce(F.col("_in"), F.lit(0)).cast("bigint").alias("opens_in_audience"),
        F.coalesce(F.col("_all"), F.lit(0)).cast("bigint").alias("total_opens"),
        F.try_divide(F.col("_in").cast("double"), F.col("_all").cast("double")).alias("capture_rate"),
    )


def cost_benefit(
    ranked: DataFrame, n: int, p: float = 0.3, econ: Economics = Economics(), label: str = "opened", score: str = "score"
) -> DataFrame:
    """Sends, opens, conversions, revenue, cost and profit, from labels and from scores."""
    k = floor_size(p, n)
    inside = F.col("rank") <= k
    agg = ranked.agg(
        F.sum(F.when(inside, F.coalesce(F.col(label), F.lit(0))).otherwise(0)).cast("double").alias("_ol"),
        F.sum(F.when(inside, F.col(score)).otherwise(0.0)).cast("double").alias("_os"),
    )
    rows = agg.select(F.expr("stack(2, 'labels', _ol, 'scores', _os) as (mode, opens)"))
    sends = F.lit(k).cast("bigint")
    opens = F.coalesce(F.col("opens"), F.lit(0.0))
    conversions = opens * F.lit(econ.conversion_rate)
    revenue = conversions * F.lit(econ.order_value)
    cost = sends.cast("double") * F.lit(econ.cost_per_send)
    return rows.select(
        "mode", sends.alias("sends"), opens.alias("opens"), conversions.alias("conversions"),
        revenue.alias("revenue"), cost.alias("cost"), (revenue - cost).alias("profit"),
    )


def fraction_curve(
    ranked: DataFrame, n: int, fractions=FRACTIONS, econ: Economics = Economics(), label: str = "opened"
) -> DataFrame:
    """Audience size, opens, capture rate and profit at each fraction, in one pass."""
    sizes = [floor_size(p, n) for p in fractions]
    opened = F.coalesce(F.col(label), F.lit(0))
    agg = ranked.agg(
        F.sum(opened).alias("_all"),
        *[F.sum(F.when(F.col("rank") <= k, opened).otherwise(0)).alias(f"_o{i}") for i, k in enumerate(sizes)],
    )
    triples = ", ".join(f"{float(p)}D, {k}L, _o{i}" for i, (p, k) in enumerate(zip(fractions, sizes)))
    rows = agg.select("_all", F.expr(f"stack({len(sizes)}, {triples}) as (fraction, audience_size, opens)"))
    opens = F.coalesce(F.col("opens"), F.lit(0)).cast("bigint")
    return rows.select(
        F.col("fraction").cast("double"),
        F.col("audience_size").cast("bigint"),
        opens.alias("opens_in_audience"),
        F.try_divide(opens.cast("double"), F.col("_all").cast("double")).alias("capture_rate"),
        econ.profit(opens.cast("double"), F.col("audience_size").cast("double")).alias("profit"),
    )


def quantile_audience(scored: DataFrame, q: float = 0.7, accuracy: int = 10000, score: str = "score") -> DataFrame:
    """Everyone whose score reaches an approximate q-quantile threshold, ties included.

    One sketch aggregate gives the threshold; the audience is a filter, so
    no sort is needed.  The threshold is a value of the data.
    """
    t = scored.agg(F.percentile_approx(score, q, accuracy).alias("t")).collect()[0]["t"]
    if t is None:
        return scored.filter(F.lit(False)).withColumn("threshold", F.lit(None).cast("double"))
    return scored.filter(F.col(score) >= F.lit(t)).withColumn("threshold", F.lit(float(t)))


def random_selection(
    population: DataFrame, draws: dict, size: int, key: str = "customer_id", seed: int = 42
) -> tuple[dict, DataFrame]:
    """Independent exact-size uniform selections without replacement.

    ``draws`` maps a draw id to its salt.  Returns the per-draw thresholds and
    a long frame of the draw id with the stratum-free uniform for each row,
    generated on the fly (``explode``) so no replicated table is stored or
    shuffled: only per-bucket counts leave the map side.
    """
    ids = list(draws)
    arr = F.array(*[F.struct(F.lit(d).alias("_s"), keyed_uniform(key, F.lit(draws[d]), seed).alias("_u")) for d in ids])
    base = population.select(key, F.explode(arr).alias("_d")).select("_d._s", "_d._u", key)
    thresholds, _ = smallest_k_thresholds(base, key, {d: size for d in ids})
    return thresholds, base


def backtest_periods(
    ranked: DataFrame,
    n: int,
    p: float = 0.3,
    runs: int = 10,
    periods: int = 6,
    random_periods: int = 3,
    key: str = "customer_id",
    label: str = "opened",
    seed: int = 42,
) -> DataFrame:
    """Opens per (run, period): random targeting first, then model targeting.

    Every period draws on the whole population.  A random period selects
    round-half-even(p*n) rows, independently per (run, period) with its own
    keyed uniform; a model period selects the top floor(p*n) and is the same
    in every run, so it is computed once.
    """
    rand_size = round_half_even_size(p, n)
    model_size = floor_size(p, n)
    draws = {r * periods + t: f"backtest:{r}:{t}" for r in range(runs) for t in range(random_periods)}
    thresholds, _ = random_selection(ranked.select(key), draws, rand_size, key, seed)
    chosen = {
        f"draw_{d}": selected(keyed_uniform(key, F.lit(salt), seed), F.col(key), F.lit(d), {d: thresholds[d]})
        for d, salt in draws.items()
    }
    chosen["model"] = F.col("rank") <= model_size
    opens = ranked.agg(*[F.coalesce(F.sum(F.when(hit, F.col(label))), F.lit(0)).alias(name) for name, hit in chosen.items()]).first()
    rows = [
        (r, t, "random", rand_size, opens[f"draw_{r * periods + t}"]) if t < random_periods else (r, t, "model", model_size, opens["model"])
        for r in range(runs)
        for t in range(periods)
    ]
    return ranked.sparkSession.createDataFrame(rows, "run int, period int, strategy string, selected bigint, opens bigint")


def backtest_lift(periods: DataFrame) -> DataFrame:
    """Per-run lift of model over random opens, and its mean over runs.

    lift_pct = (model opens / random opens - 1) * 100, null when a run has no
    random opens; the mean skips those and is 0.0 when none remain.  The
    input has one row per (run, period), a fixed small grid.
    """
    per_run = periods.groupBy("run").agg(
        F.sum(F.when(F.col("strategy") == "random", F.col("opens")).otherwise(0)).cast("bigint").alias("random_opens"),
        F.sum(F.when(F.col("strategy") == "model", F.col("opens")).otherwise(0)).cast("bigint").alias("model_opens"),
    )
    lift = F.when(
        F.col("random_opens") > 0, (F.col("model_opens") / F.col("random_opens") - 1) * 100
    )
    with_lift = per_run.withColumn("lift_pct", lift)
    mean = with_lift.agg(F.avg("lift_pct").alias("m")).collect()[0]["m"]
    return with_lift.select(
        "run", "random_opens", "model_opens", "lift_pct", F.lit(float(mean or 0.0)).alias("mean_lift_pct")
    )


def ab_arms(
    ranked: DataFrame, n: int, p: float = 0.3, key: str = "customer_id", label: str = "opened", seed: int = 42
) -> DataFrame:
    """Random control arm against the model's top arm: sizes, opens, overlap and lift.

    The arms may overlap; lift is a ratio of open counts, null without control opens.
    """
    control_size = round_half_even_size(p, n)
    model_size = floor_size(p, n)
    thresholds, _ = random_selection(ranked.select(key), {0: "ab_control"}, control_size, key, seed)
    u = keyed_uniform(key, F.lit("ab_control"), seed)
    in_control = selected(u, F.col(key), F.lit(0), thresholds)
    in_model = F.col("rank") <= model_size
    y = F.coalesce(F.col(label), F.lit(0))
    agg = ranked.agg(
        F.sum(F.when(in_control, 1).otherwise(0)).alias("control_size"),
        F.sum(F.when(in_control, y).otherwise(0)).alias("control_opens"),
        F.sum(F.when(in_model, 1).otherwise(0)).alias("model_size"),
        F.sum(F.when(in_model, y).otherwise(0)).alias("model_opens"),
        F.sum(F.when(in_control & in_model, 1).otherwise(0)).alias("overlap"),
    )
    cols = ["control_size", "control_opens", "model_size", "model_opens", "overlap"]
    typed = agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    lift = F.when(F.col("control_opens") > 0, F.col("model_opens") / F.col("control_opens") - 1)
    return typed.withColumn("lift", lift)


def yates_chi_square(arms: DataFrame) -> DataFrame:
    """Yates-corrected chi-square test of a two-arm table, as column arithmetic.

    Cells: a control opens, b control non-opens, c model opens, d model non-opens.
    chi2 = n * max(|ad - bc| - n/2, 0)^2 / ((a+b)(c+d)(a+c)(b+d)), p = erfc(sqrt(chi2/2)).
    Null statistic, p-value and significance when a margin is zero.
    """
    a = F.col("control_opens").cast("double")
    b = (F.col("control_size") - F.col("control_opens")).cast("double")
    c = F.col("model_opens").cast("double")
    d = (F.col("model_size") - F.col("model_opens")).cast("double")
    chi2 = yates_chi2(a, b, c, d)
    p_value = erfc(F.sqrt(chi2 / 2))
    control_share = F.try_divide(a, a + b)
    model_share = F.try_divide(c, c + d)
    direction = (
        F.when(model_share > control_share, "gain").when(model_share < control_share, "loss").otherwise("none")
    )
    return arms.select(
        F.col("control_opens").cast("bigint"),
        F.col("control_size").cast("bigint"),
        F.col("model_opens").cast("bigint"),
        F.col("model_size").cast("bigint"),
        chi2.alias("chi2"),
        F.when(chi2.isNotNull(), p_value).alias("p_value"),
        F.when(chi2.isNotNull(), p_value < 0.05).alias("significant"),
        direction.alias("direction"),
    )


def assign_test_arms(scored: DataFrame, p: float = 0.3, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """Arms of a live test: ``key, arm, score, send``.

    Exactly floor(n / 2) rows, drawn at random, form the arm 'model', which
    sends to its top share ``p`` by score.  The others form the arm 'control',
    which sends to a random share ``p``.  Draws depend only on seed and key.
    """
    halves, counts = first_k_flag(scored.select(key, "score"), key, "test-arm", seed, lambda n: {s: k // 2 for s, k in n.items()}, flag="in_model")
    n = sum(counts.values())
    ranked = rank_audience(halves.where("in_model"), key)
    model = ranked.select(key, F.lit("model").alias("arm"), "score", (F.col("rank") <= floor_size(p, n // 2)).alias("send"))
    control, _ = first_k_flag(
        halves.where("not in_model"), key, "test-send", seed, lambda n: {s: floor_size(p, k) for s, k in n.items()}, flag="send"
    )
    return model.unionByName(control.select(key, F.lit("control").alias("arm"), "score", "send"))
