"""Card features as they were known at some moment, so that models can be trained without hindsight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendwise.functions.text import parse_issue_time
from sendwise.operators.features import card_age_days

LATEST_ROWS = 7
HOT_ROWS = 50_000
MOST_HOT_HOLDERS = 10_000


def _hot_holders(payments: DataFrame, least_rows: int) -> DataFrame:
    """Holders with so many payments that they are cut in pieces: ``user_id, pieces``.

    No more than ``MOST_HOT_HOLDERS`` can pass the limit, as it grows with the table.
    """
    limit = max(least_rows, payments.count() // MOST_HOT_HOLDERS)
    counts = payments.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > limit)
    return counts.select("user_id", F.ceil(F.col("n") / limit).cast("int").alias("pieces"))


def features_as_known(moments: DataFrame, transactions: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The card features of ``moments(user_id, known_at)`` from payments that had happened and landed by then.

    ``transactions`` has one row for each payment.  Returns for each distinct
    moment with a known payment ``transactions``, their number; ``tx_rolling``, those
    in the hour up to the latest one; ``amount_z_score`` of the latest amount
    against all known ones; ``rolling_fraud_rate`` of the latest seven; and
    ``card_age_days`` at the moment.  Of payments at the same time the greater
    ``tx_id`` is the latest.

    Holders with many payments are cut in pieces that meet their moments in
    tasks of their own, and only sums and the latest rows of each leave it.
    """
    payments = transactions.where("user_id is not null and timestamp is not null and ingested_at is not null")
    hot = F.broadcast(_hot_holders(payments, hot_rows))
    pieces = F.coalesce("pieces", F.lit(1))
    dealt = payments.join(hot, "user_id", "left").withColumn("piece", F.pmod(F.xxhash64("tx_id"), pieces).cast("int")).drop("pieces")
    asked = moments.where("user_id is not null and known_at is not null").select("user_id", "known_at").distinct()
    asked = asked.join(hot, "user_id", "left").withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("pieces")
    known = dealt.join(asked, ["user_id", "piece"]).where("timestamp <= known_at and ingested_at <= known_at")

    moment = ["user_id", "known_at"]
    sums = known.groupBy(moment).agg(
        F.count("*").alias("transactions"), F.count("amount").alias("amounts"), F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("deviation"), (F.min("amount") == F.max("amount")).alias("level"),
        F.max(F.struct("timestamp", "tx_id", "amount", "card_issue_date")).alias("latest"),
    )
    newest = [F.desc("timestamp"), F.desc("tx_id")]
    last = known.select(*moment, "piece", "timestamp", "tx_id", "is_fraud")
    for keys in ([*moment, "piece"], moment):
        last = last.withColumn("place", F.row_number().over(Window.partitionBy(keys).orderBy(newest))).where(F.col("place") <= LATEST_ROWS)
    rates = last.groupBy(moment).agg(F.avg("is_fraud").alias("rolling_fraud_rate"))
    latest = sums.select(*moment, F.col("latest.timestamp").alias("latest_at"))
    recent = known.select(*moment, "timestamp").join(latest, moment).where(F.col("timestamp") >= F.col("latest_at") - F.expr("interval 1 hour"))
    recent = recent.groupBy(moment).agg(F.count("*").alias("tx_rolling"))
    amount = F.col("latest.amount")
    z = F.when(amount.isNotNull() & (F.col("amounts") > 1), F.when(F.col("level"), 0.0).otherwise((amount - F.col("mean")) / F.col("deviation")))
    return sums.join(rates, moment).join(recent, moment).select(
        *moment, "transactions", "tx_rolling", z.alias("amount_z_score"), "rolling_fraud_rate",
        card_age_days(parse_issue_time("latest.card_issue_date"), F.col("known_at")).alias("card_age_days"),
    )
