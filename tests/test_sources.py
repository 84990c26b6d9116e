"""Sources: synthetic generation, CSV round trips, and keys of parsed records on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from sendwise.plans import modeling, tables
from sendwise.sources import campaign as cs
from sendwise.sources.files import read_csv, write_csv
from sendwise.sources.synthetic import synthetic_customers


def test_synthetic_customers_ranges_and_rates(spark):
    df = synthetic_customers(spark, n=4000)
    s = df.agg(
        F.count(F.lit(1)).alias("n"), F.min("age").alias("a0"), F.max("age").alias("a1"),
        F.min("tenure").alias("t0"), F.max("tenure").alias("t1"),
        F.min("last_purchase_days").alias("l0"), F.max("last_purchase_days").alias("l1"),
        F.min("avg_order_value").alias("v0"), F.max("avg_order_value").alias("v1"),
        F.avg("sent").alias("sent"), F.avg("opened").alias("opened"),
        F.countDistinct("campaign_channel").alias("ch"),
    ).collect()[0]
    assert s.n == 4000 and 18 <= s.a0 and s.a1 <= 69 and 1 <= s.t0 and s.t1 <= 119
    assert 1 <= s.l0 and s.l1 <= 364 and 20 <= s.v0 and s.v1 <= 300 and s.ch == 3
    assert abs(s.sent - 0.8) < 0.03
    assert abs(s.opened - 0.298) < 0.03
    assert df.columns == list(cs.CAMPAIGN_COLUMNS)


def test_synthetic_customers_reproducible(spark):
    a = synthetic_customers(spark, n=300, seed=7).toPandas()
    b = synthetic_customers(spark, n=300, seed=7).repartition(5).toPandas().sort_values("customer_id")
    assert rows_of(a, a.columns, 9) == rows_of(b, b.columns, 9)


def test_csv_round_trip_keeps_empty_and_null(spark, odd_dir, scratch_dir):
    rows = tables.campaign(spark, odd_dir)
    write_csv(rows, f"{scratch_dir}/c.csv")
    back = read_csv(spark, f"{scratch_dir}/c.csv", cs.CAMPAIGN_SCHEMA)
    cols = list(cs.CAMPAIGN_COLUMNS)
    assert rows_of(back.toPandas(), cols, 9) == rows_of(rows.toPandas(), cols, 9)
    assert back.filter(F.col("campaign_channel") == "").count() == rows.filter(F.col("campaign_channel") == "").count()


def test_csv_inferred_types(spark, scratch_dir):
    write_csv(spark.createDataFrame([(1, "a", 2.5)], "k bigint, s string, x double"), f"{scratch_dir}/t.csv")
    got = dict(read_csv(spark, f"{scratch_dir}/t.csv").dtypes)
    assert got == {"k": "int", "s": "string", "x": "double"}


def test_holdout_write_reads_back_same_rows(spark, small_dir, scratch_dir):
    back = modeling.holdout_write(spark, small_dir, path=f"{scratch_dir}/h.csv")
    n = tables.campaign(spark, small_dir).count()
    assert back.count() == -(-n // 5)
    stored = tables.campaign(spark, small_dir).join(back.select("customer_id"), "customer_id")
    cols = list(cs.CAMPAIGN_COLUMNS)
    assert rows_of(back.toPandas(), cols, 9) == rows_of(stored.select(*cols).toPandas(), cols, 9)


def test_campaign_requires_columns(spark, scratch_dir):
    # a campaign table without income, made up for the test
    spark.createDataFrame([(1, 30)], "customer_id bigint, age bigint").write.parquet(f"{scratch_dir}/c.parquet")
    with pytest.raises(ValueError, match="income"):
        cs.read_campaign(spark, f"{scratch_dir}/c.parquet")
