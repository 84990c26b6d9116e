"""Plan checks: row-level work never funnels into one task or row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest
from sendwise.plans import campaign_reports, tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is already a sort key (no PARTITION BY)."""
    out = []
    for chunk in plan.split("windowspecdefinition(")[1:]:
        first = chunk.split(",")[0]
        if " ASC " in first + " " or " DESC " in first + " ":
            out.append(first)
    return out


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(tables.scored_population(spark, small_dir, "forest_v3"))
    assert "PushedFilters: [IsNotNull(model_name), EqualTo(model_name,forest_v3)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(campaign_reports.open_rate(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("income" not in s and "campaign_channel" not in s for s in schemas)


def test_detector_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(df))
    ok = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not _unpartitioned_windows(_plan(ok))
