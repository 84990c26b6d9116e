"""Boundary cases of parsing and time arithmetic, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sendwise.functions.text import epoch_micros, floor_days_between, parse_issue_time
from sendwise.operators.models import forest
from sendwise.session import lasting_work_dir

GOOD = (
    '{"age":30,"income":1,"tenure":2,"last_purchase_days":3,"avg_order_value":4,'
    '"campaign_channel":"email","campaign_type":"loyalty"}'
)


def test_issue_date_ends_with_the_text(spark):
    rows = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "d string")
    assert [r[0] is None for r in rows.select(parse_issue_time("d")).collect()] == [False, True]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("select timestamp_ntz'2024-03-10 01:30:00' a, timestamp_ntz'2024-03-11 01:30:00.000001' b")
        got = rows.select(epoch_micros("b") - epoch_micros("a"), floor_days_between(F.col("a"), F.col("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == (86_400_000_001, 1)


def test_too_deep_forest_is_refused():
    with pytest.raises(ValueError, match="30"):
        forest(max_depth=31)


def test_lasting_folder_stays_when_a_file_arrives(spark, scratch_dir):
    before = lasting_work_dir(spark, scratch_dir)
    with open(f"{scratch_dir}/new.parquet", "w") as file:
        file.write("x")
    assert lasting_work_dir(spark, scratch_dir) == before
