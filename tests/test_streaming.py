"""Streams equal their batch counterparts, whatever the batch sizes, across restarts."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import rows_of
from sendwise.operators import models
from sendwise.plans import modeling, tables
from sendwise.sources import campaign as cs
from sendwise.sources import scores as sc
from sendwise.streaming import scores as score_stream


def _split_into_files(spark, df, order_col, folder, parts):
    """Lay a table out as ``parts`` files in arrival order (oldest file first)."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths, target_dir):
    """Move prepared files into the watched folder, one at a time, oldest first."""
    os.makedirs(target_dir, exist_ok=True)
    for i, p in enumerate(paths):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                dest = f"{target_dir}/batch{i:03d}.parquet"
                os.rename(f"{p}/{name}", dest)
                stamp = time.time() - 1000 + i
                os.utime(dest, (stamp, stamp))


def _same(a, b):
    cols = list(a.columns)
    assert cols == list(b.columns)
    assert rows_of(a.toPandas(), cols, 9) == rows_of(b.toPandas(), cols, 9)


@pytest.fixture(scope="module")
def tx_files(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("txfiles"))
    raw = tables.transactions_raw(spark, small_dir)
    paths = _split_into_files(spark, raw, "ingested_at", f"{root}/prep", 4)
    return raw, paths, root


def test_current_scores_upsert_equals_latest(spark, small_dir, scratch_dir):
    raw = tables.scores_raw(spark, small_dir)
    src = f"{scratch_dir}/src"
    paths = _split_into_files(spark, raw, "scored_at", f"{scratch_dir}/prep", 3)
    _publish(paths, src)
    target = f"{scratch_dir}/t"
    got = score_stream.upsert_stream(spark, src, target, f"{scratch_dir}/ck", max_files_per_trigger=1, merge_every=2)
    want = sc.latest_scores(raw)
    _same(got, want)
    score_stream.merge_batch(spark, raw, target, 3, merge_every=2)
    _same(score_stream.current_scores(spark, target), want)


def test_interrupted_merge_loses_no_score(spark, small_dir, scratch_dir):
    raw, target = tables.scores_raw(spark, small_dir), f"{scratch_dir}/t"
    first, second = raw.where("customer_id % 2 = 0"), raw.where("customer_id % 2 = 1")
    score_stream.merge_batch(spark, first, target, 0, merge_every=1)
    score_stream.merge_batch(spark, second, target, 1, merge_every=1)
    for unfinished in ("batches/1", "merged/1"):
        os.rename(f"{target}/{unfinished}/_SUCCESS", f"{target}/{unfinished}/_unfinished")
    _same(score_stream.current_scores(spark, target), sc.latest_scores(first))
    score_stream.merge_batch(spark, second, target, 1, merge_every=1)
    _same(score_stream.current_scores(spark, target), sc.latest_scores(raw))


@pytest.fixture(scope="module")
def small_model(spark, small_dir):
    rows = cs.complete_rows(cs.sent_only(tables.campaign_curated(spark, small_dir)))
    return modeling.fit_pair(rows, models.forest(num_trees=10))
