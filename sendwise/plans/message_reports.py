"""Reports over campaign messages and the opens reported for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.operators.engagement import HOUR, engagement_history
from sendwise.session import table_path


def engagement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every message, how its customer responded to the messages of the 90 days before it, as then known."""
    sends = spark.read.parquet(table_path(tables_dir, "campaign_sends"))
    opens = spark.read.parquet(table_path(tables_dir, "campaign_opens"))
    history = engagement_history(sends, opens)
    weekdays = sends.select("send_id", (F.weekday("sent_at") + 1).alias("weekday"))
    return history.join(weekdays, "send_id").select(
        "send_id", "customer_id", F.col("messages").alias("messages_90d"), F.col("opened").alias("opened_90d"),
        F.try_divide(F.col("response") / HOUR, "opened").alias("mean_response_hours"), "weekday",
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names; the tests compare the Spark results with them.

ENGAGEMENT_FEATURES_SQL = """
WITH known AS (
    SELECT t.send_id, h.send_id AS earlier, h.sent_at, min(o.opened_at) AS first_open
    FROM campaign_sends t
    JOIN campaign_sends h ON h.customer_id = t.customer_id AND h.sent_at < t.sent_at AND h.sent_at >= t.sent_at - INTERVAL 90 DAY
    LEFT JOIN campaign_opens o ON o.send_id = h.send_id AND o.opened_at >= h.sent_at AND o.ingested_at < t.sent_at
    GROUP BY ALL
)
SELECT t.send_id, t.customer_id, count(k.earlier) AS messages_90d, count(k.first_open) AS opened_90d,
       avg(date_diff('microsecond', k.sent_at, k.first_open) / 3600000000.0) AS mean_response_hours,
       CAST(isodow(t.sent_at) AS INTEGER) AS weekday
FROM campaign_sends t LEFT JOIN known k ON k.send_id = t.send_id
GROUP BY t.send_id, t.customer_id, t.sent_at
"""
