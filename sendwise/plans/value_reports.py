"""Customer lifetime value from card payments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.operators import lifetime
from sendwise.plans import tables
from sendwise.session import dataset_work_dir

HISTORY_DAYS = 365


def purchase_histories(customers: DataFrame, payments: DataFrame, start: date, most_days: int = HISTORY_DAYS) -> tuple[DataFrame, int]:
    """Each customer's purchases before ``start``, and the days of the window that the rates are learned from.

    A purchase is a day with payments above 0.  The window starts with the first
    payment, but no more than ``most_days`` before ``start``.
    """
    paid = payments.where(F.col("timestamp") < F.lit(start).cast("timestamp_ntz")).where("amount > 0 and not isnan(amount) and user_id is not null")
    first = paid.agg(F.to_date(F.min("timestamp"))).first()[0] or start - timedelta(days=1)
    opening = max(first, start - timedelta(days=most_days))
    days = paid.groupBy(F.col("user_id").alias("customer_id"), F.to_date("timestamp").alias("day")).agg(F.sum("amount").alias("value"))
    place = F.date_diff("day", F.lit(opening)) + 1
    found = days.groupBy("customer_id").agg(
        F.count("*").alias("purchases"), F.count_if(place > 0).alias("recent"), F.max(F.greatest(place, F.lit(0))).cast("bigint").alias("last_day"),
        F.avg("value").alias("mean_value"), (F.var_pop("value") * F.count("*")).alias("spread"),
    )
    counts = ["purchases", "recent", "last_day"]
    return customers.select("customer_id").join(found, "customer_id", "left").fillna(0, counts), (start - opening).days


def customer_lifetime_value(
    spark: SparkSession, tables_dir: str, start: date = date(2024, 4, 1), end: date = date(2024, 7, 1), target: str | None = None
) -> DataFrame:
    """Forecast every customer's purchases and their value from ``start`` to ``end``; write the forecast, overwriting."""
    customers = tables.campaign(spark, tables_dir, ("customer_id",))
    histories, days = purchase_histories(customers, tables.transactions(spark, tables_dir), start)
    target = target or f"{dataset_work_dir(spark, tables_dir)}/lifetime_value"
    found = lifetime.forecast(histories, days, (end - start).days)
    found.select("customer_id", "purchases", "expected_purchases", "expected_value").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
