"""One-hour velocity kept current while transactions stream in, late ones included.

A transaction at time t changes the counts of the holder's rows in
[t, t + 1 hour] and needs the rows in [t - 1 hour, t] for its own count.  Each
micro-batch therefore:

1. appends its unseen transactions to a day-partitioned store (see
   ``streaming.transactions``), the durable record of what has arrived;
2. recomputes velocity for the days its rows fall on and the day after, from
   the store's rows of those days and the day before;
3. replaces exactly those day partitions of the results table.

Late rows simply land on their own day and refresh it.  Because step 2 is a
pure function of the store, a replayed or restarted batch rewrites the same
partitions with the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.operators import features
from sendwise.sources import transactions as tx
from sendwise.streaming.common import existing, file_stream, partition_filter, run_until_caught_up, shift_days
from sendwise.streaming.transactions import append_new

RESULT_COLUMNS = ("tx_id", "user_id", "timestamp", "tx_rolling")


def refresh_days(spark: SparkSession, store: str, results: str, days: list) -> None:
    """Recompute velocity of the listed days from the store and overwrite them in ``results``."""
    if not days:
        return
    wanted = list(days) + shift_days(days, 1)
    read_days = wanted + shift_days(days, -1)
    rows = spark.read.parquet(store).filter(partition_filter(tx.PARTITION_COLUMN, read_days))
    counted = features.velocity(rows.select("tx_id", "user_id", "timestamp"))
    out = tx.with_partition_column(counted).filter(partition_filter(tx.PARTITION_COLUMN, wanted))
    out = out.checkpoint(eager=True)
    (
        out.select(*RESULT_COLUMNS, tx.PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(tx.PARTITION_COLUMN)
        .parquet(results)
    )


def velocity_stream(
    spark: SparkSession, source: str, store: str, results: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the velocity stream until caught up; return the results table."""
    stream = file_stream(spark, source, tx.RAW_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(F.to_date("timestamp")).distinct().collect()]
        append_new(spark, batch, store)
        refresh_days(spark, store, results, touched)

    run_until_caught_up(stream, process, checkpoint)
    if not existing(spark, results):
        return spark.createDataFrame([], "tx_id bigint, user_id bigint, timestamp timestamp_ntz, tx_rolling bigint")
    return spark.read.parquet(results).select(*RESULT_COLUMNS)
