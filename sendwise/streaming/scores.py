"""Current score per (customer, model), maintained by merging streamed score rows.

An older row never wins over a newer one, so the result does not depend on batch
boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendwise.sources.scores import SCORE_SCHEMA, latest_scores
from sendwise.streaming.common import file_stream, run_until_caught_up
from sendwise.streaming.merged import MERGE_EVERY, store_batch, stored_state


def current_scores(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """The current scores stored below ``target``, after batch ``upto`` or after all."""
    return stored_state(spark, target, SCORE_SCHEMA, latest_scores, upto)


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, batch_id: int, merge_every: int = MERGE_EVERY) -> None:
    """Store one batch of score rows; batch ids count up from 0."""
    store_batch(spark, batch, target, batch_id, SCORE_SCHEMA, latest_scores, merge_every)


def upsert_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Run the merge stream until caught up; return the current scores.

    ``target`` and ``checkpoint`` belong together: a new checkpoint needs a new target.
    """
    stream = file_stream(spark, source, SCORE_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, batch_id: merge_batch(spark, batch, target, batch_id, merge_every), checkpoint)
    return current_scores(spark, target)
