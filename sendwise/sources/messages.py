"""Campaign messages and the opens reported for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_opened(sends: DataFrame, opens: DataFrame) -> DataFrame:
    """Add ``opened`` to messages: 1 when an open is reported that is not earlier than the message, else 0."""
    latest = opens.where("opened_at is not null").groupBy("send_id").agg(F.max("opened_at").alias("latest_open"))
    opened = F.coalesce(F.col("latest_open") >= F.col("sent_at"), F.lit(False)).cast("int")
    return sends.join(latest, "send_id", "left").withColumn("opened", opened).drop("latest_open")
