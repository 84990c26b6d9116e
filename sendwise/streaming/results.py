"""The result of every campaign message, kept up to date while opens are reported.

The stream stores each distinct (message, time of opening) once.  Whether an open
counts is decided against the messages when results are read, so an open whose
message arrives later still counts, and repeated or late reports change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.session import complete_folders
from sendwise.streaming.common import file_stream, run_until_caught_up
from sendwise.streaming.merged import MERGE_EVERY, store_batch, stored_state

REPORT_SCHEMA = "send_id bigint, opened_at timestamp_ntz, ingested_at timestamp_ntz"
OPEN_SCHEMA = "send_id bigint, opened_at timestamp_ntz"


def _distinct_opens(rows: DataFrame) -> DataFrame:
    return rows.where("opened_at is not null").select("send_id", "opened_at").distinct()


def rejected_opens(sends: DataFrame, reports: DataFrame) -> DataFrame:
    """The reports that don't count, with ``reason``: no_time, unknown_message or before_message."""
    known = reports.join(sends.select("send_id", "sent_at"), "send_id", "left")
    reason = (
        F.when(F.col("opened_at").isNull(), "no_time")
        .when(F.col("sent_at").isNull(), "unknown_message")
        .when(F.col("opened_at") < F.col("sent_at"), "before_message")
    )
    return known.select(*reports.columns, reason.alias("reason")).where("reason is not null")


def quarantined_opens(spark: SparkSession, target: str) -> DataFrame:
    """Reports that did not count when they arrived."""
    paths = [f"{target}/quarantine/{name}" for name in complete_folders(spark, f"{target}/quarantine")]
    schema = f"{REPORT_SCHEMA}, reason string"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def message_results(spark: SparkSession, sends: DataFrame, target: str) -> DataFrame:
    """The result of each of ``sends`` by the opens stored so far: ``opened, opens, first_opened_at``."""
    opens = stored_state(spark, target, OPEN_SCHEMA, _distinct_opens)
    counted = opens.join(sends.select("send_id", "sent_at"), "send_id").where("opened_at >= sent_at")
    found = counted.groupBy("send_id").agg(F.count("*").alias("opens"), F.min("opened_at").alias("first_opened_at"))
    return sends.select("send_id", "customer_id", "sent_at").join(found, "send_id", "left").select(
        "send_id", "customer_id", "sent_at", F.col("opens").isNotNull().cast("int").alias("opened"),
        F.coalesce("opens", F.lit(0)).cast("bigint").alias("opens"), "first_opened_at",
    )


def results_stream(
    spark: SparkSession,
    sends: DataFrame,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Take in the opens reported at ``source`` until caught up; return the results of ``sends``.

    ``target`` and ``checkpoint`` belong together: a new checkpoint needs a new target.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rejected_opens(sends, batch).write.mode("overwrite").parquet(f"{target}/quarantine/{batch_id}")
        store_batch(spark, batch, target, batch_id, OPEN_SCHEMA, _distinct_opens, merge_every)

    run_until_caught_up(file_stream(spark, source, REPORT_SCHEMA, max_files_per_trigger), process, checkpoint)
    return message_results(spark, sends, target)
