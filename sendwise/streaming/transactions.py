"""Continuous ingestion of card transactions, each transaction once.

Every micro-batch is collapsed to one row per tx_id (earliest ingested_at),
then anti-joined with the curated table to drop transactions already stored.
Copies of a transaction share its timestamp, so the lookup reads only the day
partitions the batch touches: the cost follows the batch, not the history.
The curated table itself is the record of seen transactions, so a replayed
batch finds its rows already written and appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.sources import transactions as tx
from sendwise.streaming.common import distinct_values, existing, file_stream, partition_filter, run_until_caught_up


def new_transactions(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Curated rows of ``batch`` whose tx_id is not yet in ``target``, with their day column."""
    cur = tx.with_partition_column(tx.curate_transactions(batch)).persist()
    days = distinct_values(cur, tx.PARTITION_COLUMN)
    if existing(spark, target) and days:
        seen = (
            spark.read.parquet(target)
            .filter(partition_filter(tx.PARTITION_COLUMN, days))
            .select(tx.TX_KEY)
        )
        cur = cur.join(seen, tx.TX_KEY, "left_anti")
    return cur


def append_new(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Append the batch's unseen transactions to the day-partitioned curated table."""
    fresh = new_transactions(spark, batch, target)
    fresh.select(*tx.CURATED_COLUMNS, tx.PARTITION_COLUMN).write.mode("append").partitionBy(
        tx.PARTITION_COLUMN
    ).parquet(target)
    fresh.unpersist()
    return fresh


def ingest_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the ingestion stream until it has caught up; return the curated table."""
    stream = file_stream(spark, source, tx.RAW_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        append_new(spark, batch, target)

    run_until_caught_up(stream, process, checkpoint)
    if not existing(spark, target):
        return spark.createDataFrame([], tx.RAW_SCHEMA).select(
            "tx_id", "user_id", "timestamp", "amount", "is_fraud",
            F.lit(None).cast("timestamp_ntz").alias("card_issued_at"), "ingested_at",
        )
    return tx.read_curated(spark, target)
