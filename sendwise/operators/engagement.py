"""Customers' response to earlier campaign messages, as known when each message was sent.

What a customer's history holds at a moment is a running sum of changes: a
message enters it when sent and leaves it after the window, an open enters when
its report lands, and a late report of an earlier open corrects the response
time.  So no message meets the other messages of its customer in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendwise.functions.text import epoch_micros

HOUR = 3_600_000_000
TALLIES = ("messages", "opened", "response")


def _open_changes(sends: DataFrame, opens: DataFrame) -> DataFrame:
    """When a message first counts as opened, and when its earliest known open moves: ``customer_id, at, leaves, ...``."""
    reports = opens.select("send_id", epoch_micros("opened_at").alias("time"), epoch_micros("ingested_at").alias("landed"))
    counted = sends.join(reports, "send_id").where("time >= sent and landed < leaves")
    counted = counted.groupBy("send_id", "customer_id", "sent", "leaves", "landed").agg(F.min(F.col("time") - F.col("sent")).alias("response"))
    earlier = Window.partitionBy("send_id").orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
    moved = counted.withColumn("best", F.min("response").over(earlier))
    return moved.where("best is null or response < best").select(
        "customer_id", F.greatest("landed", "sent").alias("at"), "leaves",
        F.lit(0).alias("messages"), F.col("best").isNull().cast("int").alias("opened"),
        (F.col("response") - F.coalesce("best", F.lit(0))).alias("response"),
    )


def _totals_before(changes: DataFrame) -> DataFrame:
    """Rows with a ``send_id``, with each tally's sum over the customer's changes at earlier moments.

    Changes are summed within the hour, and the hours before are added as one
    row each, so a customer with very many messages is spread over tasks.
    """
    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR))
    hours = changes.groupBy("customer_id", "hour").agg(*[F.sum(c).alias(c) for c in TALLIES])
    past = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("customer_id", "hour", *[F.sum(c).over(past).alias(f"past_{c}") for c in TALLIES])
    within = Window.partitionBy("customer_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    summed = changes.select("send_id", "customer_id", "hour", *[F.sum(c).over(within).alias(c) for c in TALLIES])
    both = summed.where("send_id is not null").join(hours, ["customer_id", "hour"])
    total = lambda c: (F.coalesce(c, F.lit(0)) + F.coalesce(f"past_{c}", F.lit(0))).alias(c)
    return both.select("send_id", "customer_id", *map(total, TALLIES))


def engagement_history(sends: DataFrame, opens: DataFrame, days: int = 90) -> DataFrame:
    """For each message, its customer's messages of the ``days`` before and their response as then known.

    An open counts when it is not earlier than its message; only reports that
    landed before the message was sent are known.  Returns ``send_id,
    customer_id, messages, opened`` and ``response``, the microseconds from
    sending to the earliest known open, summed over the opened messages.
    """
    sent = epoch_micros("sent_at")
    timed = sends.select("send_id", "customer_id", sent.alias("sent"), (sent + F.lit(days * 24 * HOUR)).alias("leaves"))
    entering = timed.select(
        "send_id", "customer_id", F.col("sent").alias("at"), "leaves", F.lit(1).alias("messages"), F.lit(0).alias("opened"), F.lit(0).alias("response")
    ).unionByName(_open_changes(timed, opens), allowMissingColumns=True)
    # Every change is taken back when its message leaves the window.
    steps = F.array(
        F.struct("send_id", "at", *[F.col(c).cast("bigint").alias(c) for c in TALLIES]),
        F.struct(F.lit(None).cast("bigint").alias("send_id"), F.col("leaves").alias("at"), *[(-F.col(c)).cast("bigint").alias(c) for c in TALLIES]),
    )
    return _totals_before(entering.select("customer_id", F.inline(steps)))
