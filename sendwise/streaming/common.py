"""Shared plumbing for the streaming jobs: sources, triggers and partition-pruned lookups."""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwise.session import path_exists


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over a directory, or over one file of a directory.

    Files are taken in modification order, so a directory that receives files
    in arrival order is read in arrival order.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = source[len("file:"):] if source.startswith("file:") else source
    if os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        source = os.path.dirname(local)
    return reader.parquet(source)


def run_until_caught_up(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> None:
    """Process everything available now in micro-batches, then stop.

    Offsets and batch commits live in ``checkpoint``: a restarted query
    resumes after the last committed batch, and a batch that was interrupted
    is replayed, so ``process`` must be idempotent for a replayed batch.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def partition_filter(column: str, values: list) -> Column:
    """Predicate selecting the listed partition values (null included when listed)."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column of a micro-batch (e.g. its days)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def existing(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def shift_days(days: list, delta: int) -> list:
    return [d + datetime.timedelta(days=delta) for d in days if d is not None]
