"""Order statistics, quartiles and feature drift against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from sendwise.operators.drift import binned, quantile_edges, stability_index
from sendwise.operators.selection import values_at_ranks


@pytest.mark.parametrize("buckets", [2, 7, 1024])
def test_values_at_ranks(spark, buckets):
    draw = random.Random(buckets)
    rows = [("spread", draw.uniform(-1, 1) * 10.0 ** draw.randrange(-200, 300)) for _ in range(12)]
    rows += [("ties", float(draw.choice([0, 1, 1, 1, 2**53]))) for _ in range(300)]
    rows += [("one", 5.0), ("none", None), ("odd", math.nan), ("odd", math.inf), ("odd", -1.0), ("big", 1.7e308), ("big", -1.7e308), ("big", 0.5)]
    every = lambda n: {1, n, (n + 1) // 2, max(n // 3, 1)}
    got = values_at_ranks(spark.createDataFrame(rows, "key string, value double").repartition(5), every, buckets)
    by_key = defaultdict(list)
    for key, value in rows:
        if value is not None and math.isfinite(value):
            by_key[key].append(value)
    assert got == {k: (len(v), {i: sorted(v)[i - 1] for i in every(len(v))}) for k, v in by_key.items()}


def plain_psi(served, baseline):
    share = lambda counts, b: max(counts[b] / sum(counts.values()), 0.0001)
    served, baseline = Counter(served), Counter(baseline)
    pairs = [(share(served, b), share(baseline, b) if baseline else 0.0001) for b in served | baseline]
    return sum((s - b) * math.log(s / b) for s, b in pairs)


def test_stability_of_open_lists_of_bins(spark):
    draw = random.Random(4)
    baseline = [("f", draw.choice("abcdefg")) for _ in range(500)] + [("g", "x")]
    served = [(m, "f", draw.choice("bcdxyz")) for m in ("1", "2") for _ in range(90)] + [("2", "g", "x"), ("1", "h", "new")]
    rows = spark.createDataFrame(served, "month string, feature string, bin string")
    got = {(r.month, r.feature): r for r in stability_index(rows, spark.createDataFrame(baseline, "feature string, bin string"), "month").collect()}
    assert got.keys() == {(m, f) for m, f, _ in served}
    for (month, feature), r in got.items():
        own = [b for m, f, b in served if (m, f) == (month, feature)]
        assert r.served == len(own)
        assert r.psi == pytest.approx(plain_psi(own, [b for f, b in baseline if f == feature]))


def test_no_values(spark):
    none = spark.createDataFrame([], "x double, kind string")
    assert quantile_edges(none, ("x",)) == {"x": []}
    assert binned(none, {"x": []}, ("kind",)).count() == 0
