"""Features as known at a moment: busy card holders in pieces, and nothing from later."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from sendwise.operators.known_features import features_as_known
from sendwise.plans import tables


def test_pieces_of_busy_holders_change_nothing(spark, small_dir):
    moments = tables.scores_raw(spark, small_dir).select(F.col("customer_id").alias("user_id"), F.col("scored_at").alias("known_at"))
    moments = moments.union(spark.createDataFrame([(17, datetime(2024, 6, 1))], "user_id bigint, known_at timestamp_ntz"))
    transactions = tables.transactions(spark, small_dir)
    told = lambda rows: {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows.collect()}
    whole = told(features_as_known(moments, transactions))
    assert told(features_as_known(moments, transactions, hot_rows=3)) == whole
    assert any(r[0] == 17 and r[2] > 50 for r in whole)
    later = (F.col("timestamp") <= datetime(2024, 6, 1)) & (F.col("ingested_at") <= datetime(2024, 6, 1))
    once = moments.where(F.col("known_at") == datetime(2024, 6, 1))
    assert told(features_as_known(once, transactions.where(later))) == told(features_as_known(once, transactions))
