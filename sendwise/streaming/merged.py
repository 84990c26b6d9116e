"""State of a stream that is kept as one table per batch, merged from time to time.

Each micro-batch is reduced and written under its batch id.  Every few batches
all rows so far are merged into a new table.  The state is the newest complete
table together with the batches after it.  Nothing that is read is ever
overwritten, so a stop at any point loses nothing, and a replayed batch replaces
itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sendwise.session import complete_folders

MERGE_EVERY = 16
Reduce = Callable[[DataFrame], DataFrame]


def stored_state(spark: SparkSession, target: str, schema: T.StructType | str, reduce: Reduce, upto: int | None = None) -> DataFrame:
    """The state below ``target``, after batch ``upto`` or after all."""
    merged, batches = (
        {int(name): f"{target}/{kind}/{name}" for name in complete_folders(spark, f"{target}/{kind}")} for kind in ("merged", "batches")
    )
    start = max((n for n in merged if upto is None or n < upto), default=-1)
    paths = [path for n, path in sorted(batches.items()) if n > start and (upto is None or n <= upto)]
    paths += [merged[start]] if start in merged else []
    if not paths:
        return spark.createDataFrame([], schema)
    return reduce(spark.read.schema(schema).parquet(*paths))


def store_batch(
    spark: SparkSession, batch: DataFrame, target: str, batch_id: int, schema: T.StructType | str, reduce: Reduce, merge_every: int = MERGE_EVERY
) -> None:
    """Store one batch; batch ids count up from 0."""
    reduce(batch).write.mode("overwrite").parquet(f"{target}/batches/{batch_id}")
    if (batch_id + 1) % merge_every == 0:
        stored_state(spark, target, schema, reduce, batch_id).write.mode("overwrite").parquet(f"{target}/merged/{batch_id}")
