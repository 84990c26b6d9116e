"""Exact global ranks and exact-size selections against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sendwise.functions.keys import keyed_uniform
from sendwise.operators.ranking import global_rank, grouped_running_totals, selected, smallest_k_thresholds


def test_global_rank_matches_sort_with_ties(spark):
    rnd = random.Random(3)
    rows = [(i, float(rnd.randint(0, 20))) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, s double").repartition(7)
    got = {r.k: r.rank for r in global_rank(df, [F.col("s").desc(), F.col("k").asc()], partitions=5).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_running_totals_per_group(spark):
    rows = [(g, float(v), 1 if (v + (g == "b")) % 3 == 0 else 0) for g in ("a", "b") for v in range(500)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    out = grouped_running_totals(df, ["g"], [F.col("s").desc()], ["y"], partitions=4).collect()
    for g in ("a", "b"):
        mine = sorted([r for r in out if r.g == g], key=lambda r: r.position)
        ys = [y for gg, s, y in sorted(rows, key=lambda r: -r[1]) if gg == g]
        acc = 0
        for r, y in zip(mine, ys):
            acc += y
            assert r.cum_y == acc
        assert [r.position for r in mine] == list(range(1, 501))


def test_selection_equals_brute_force(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k").withColumn("_u", keyed_uniform("k", "t"))
    base = df.withColumn("_s", (F.col("k") % 2).cast("int")).select("_s", "_u", "k")
    quotas = {0: 777, 1: 1234}
    thresholds, counts = smallest_k_thresholds(base, "k", quotas, buckets=4)
    flagged = base.withColumn("hit", selected(F.col("_u"), F.col("k"), F.col("_s"), thresholds))
    got = {(r._s, r.k) for r in flagged.filter("hit").collect()}
    rows = base.collect()
    want = set()
    for s, q in quotas.items():
        part = sorted([r for r in rows if r._s == s], key=lambda r: (r._u, r.k))[:q]
        want |= {(s, r.k) for r in part}
    assert got == want and counts == {0: 2500, 1: 2500}
