"""Stored propensity scores: history reduced to the current score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(path)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Current score per (customer_id, model_name): the latest scored_at row.

    The latest row wins even when its score is null.  Both aggregates have
    fixed-width buffers, so this is a map-side-combining hash aggregate: a
    customer scored many times sends one partial row per partition.
    """
    return scores.groupBy("customer_id", "model_name").agg(
        F.max_by("score", "scored_at").alias("score"), F.max("scored_at").alias("scored_at")
    )


def current_model_scores(scores: DataFrame, model: str) -> DataFrame:
    """Current (customer_id, score) of one model; the model filter reaches the scan.

    Grouping by customer alone leaves the result hash-partitioned on the key
    that the join with the campaign table uses, so that join needs no
    further exchange of the score side.
    """
    one = scores.filter(F.col("model_name") == model)
    latest = F.max_by(F.col("score"), F.col("scored_at"))
    return one.groupBy("customer_id").agg(latest.alias("score"))
