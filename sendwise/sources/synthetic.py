"""A seeded synthetic campaign table of any size, generated where it is used.

Rows come from ``spark.range`` and every value is a pure function of (seed,
column, customer_id) through keyed uniforms, so the table is identical on any
cluster layout and each executor generates its own slice; nothing passes
through the driver.  Normal draws use the Box-Muller transform.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.functions.keys import keyed_uniform
from sendwise.operators.preprocess import rule_points

CHANNELS = ("email", "social", "push")
CAMPAIGN_TYPES = ("promotional", "informational", "loyalty")


def _uniform_int(u: Column, low: int, high: int) -> Column:
    """Integer uniform on [low, high)."""
    return (F.lit(low) + F.floor(u * (high - low))).cast("bigint")


def _normal(u1: Column, u2: Column, mean: float, sd: float) -> Column:
    """Box-Muller: a standard normal from two independent uniforms, scaled."""
    z = F.sqrt(-2.0 * F.log(F.greatest(u1, F.lit(1e-300)))) * F.cos(2.0 * math.pi * u2)
    return F.lit(mean) + F.lit(sd) * z


def _choice(u: Column, values: tuple[str, ...]) -> Column:
    idx = F.floor(u * len(values)).cast("int")
    out = F.lit(values[-1])
    for i in range(len(values) - 2, -1, -1):
        out = F.when(idx == i, F.lit(values[i])).otherwise(out)
    return out


def synthetic_customers(
    spark: SparkSession, n: int = 5000, seed: int = 42, sent_prob: float = 0.8, preset: str = "main"
) -> DataFrame:
    """Campaign table of ``n`` customers with the label drawn from the rule preset.

    age uniform 18..69; income normal(50000, 15000) truncated; tenure 1..119;
    last_purchase_days 1..364; avg_order_value normal(100, 30) clipped to
    [20, 300] and truncated; channel and type equally likely; sent with
    probability ``sent_prob``; opened drawn from the capped rule probability
    (unsent customers have labels too).
    """
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")

    def u(salt: str) -> Column:
        return keyed_uniform("customer_id", salt, seed)

    df = ids.select(
        "customer_id",
        _uniform_int(u("age"), 18, 70).alias("age"),
        _normal(u("income1"), u("income2"), 50000.0, 15000.0).cast("bigint").alias("income"),
        _uniform_int(u("tenure"), 1, 120).alias("tenure"),
        _uniform_int(u("recency"), 1, 365).alias("last_purchase_days"),
        F.least(F.greatest(_normal(u("aov1"), u("aov2"), 100.0, 30.0), F.lit(20.0)), F.lit(300.0))
        .cast("bigint")
        .alias("avg_order_value"),
        _choice(u("channel"), CHANNELS).alias("campaign_channel"),
        _choice(u("type"), CAMPAIGN_TYPES).alias("campaign_type"),
        (u("sent") < sent_prob).cast("int").alias("sent"),
    )
    return draw_label(df, preset, seed)


def draw_label(df: DataFrame, preset: str = "main", seed: int = 42, key: str = "customer_id") -> DataFrame:
    """Add ``opened``: 1 with the rule's capped additive probability, drawn per key."""
    pts = rule_points(df, preset)
    opened = (F.lit(100.0) * keyed_uniform(key, "opened", seed) < F.col("open_points")).cast("int")
    return pts.withColumn("opened", opened).drop("open_points", "open_prob")
