"""Hand-worked cases for ties, boundaries and degenerate groups."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sendwise.functions.stats import erfc_py
from sendwise.operators import metrics, preprocess, splits, targeting
from sendwise.operators.splits import floor_size, round_half_even_size

HOUR = dt.timedelta(hours=1)


def _tx(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, base + 10 * HOUR, 10.0, 0),
        (2, 1, base + 10.5 * HOUR, 20.0, 1),
        (3, 1, base + 11 * HOUR, 30.0, 0),
        (4, 2, base + 10 * HOUR, 5.0, 1),
        (5, 2, base + 11 * HOUR + dt.timedelta(microseconds=1), 5.0, 0),
        (6, 3, base + 9 * HOUR, 7.0, 0),
        (7, 4, base + 9 * HOUR, 1.0, 1),
        (8, 4, base + 9 * HOUR, 3.0, 0),
        (9, None, base + 9 * HOUR, 3.0, 0),
        (10, 5, None, 4.0, 1),
    ]
    return spark.createDataFrame(rows, "tx_id bigint, user_id bigint, timestamp timestamp_ntz, amount double, is_fraud int")


def _scores(spark):
    rows = [(1, 0.9, 1), (2, 0.8, 1), (3, 0.8, 0), (4, 0.5, 1), (5, 0.3, 0), (6, 0.1, 0)]
    return spark.createDataFrame(rows, "customer_id bigint, score double, opened int").withColumn(
        "model_name", F.lit("m")
    )


def test_auc_ties_count_half(spark):
    row = metrics.roc_auc(_scores(spark)).collect()[0]
    assert row.roc_auc == pytest.approx(7.5 / 9)
    assert (row.positives, row.negatives) == (3, 3)


def test_auc_binned_close(spark):
    row = metrics.roc_auc_binned(_scores(spark)).collect()[0]
    assert row.roc_auc == pytest.approx(7.5 / 9, abs=0.002)


def test_roc_curve_points_and_thinning(spark):
    pts = sorted(metrics.roc_curve(_scores(spark)).collect(), key=lambda r: r.point)
    got = [(round(r.fpr, 6), round(r.tpr, 6), r.kept) for r in pts]
    third = round(1 / 3, 6)
    assert got == [
        (0, 0, True), (0, third, True), (third, round(2 / 3, 6), True), (third, 1, True), (round(2 / 3, 6), 1, False),
        (1, 1, True),
    ]


def test_confusion_and_report(spark):
    rows = metrics.with_prediction(_scores(spark))
    cm = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(rows).collect()}
    assert cm == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 2}
    rep = {r.label: r for r in metrics.classification_report(rows).collect()}
    for lbl in ("0", "1", "macro avg", "weighted avg"):
        assert rep[lbl].precision == pytest.approx(2 / 3) and rep[lbl].recall == pytest.approx(2 / 3)
        assert rep[lbl].f1 == pytest.approx(2 / 3)
    assert rep["accuracy"].f1 == pytest.approx(2 / 3) and rep["accuracy"].precision is None
    assert rep["0"].support == 3 and rep["accuracy"].support == 6


def test_capture_and_profit_at_forty_percent(spark):
    ranked = targeting.rank_audience(_scores(spark))
    cap = targeting.capture(ranked, 6, 0.4).collect()[0]
    assert cap.audience_size == 2 and cap.opens_in_audience == 2 and cap.capture_rate == pytest.approx(2 / 3)
    cb = {r.mode: r.profit for r in targeting.cost_benefit(ranked, 6, 0.4).collect()}
    assert cb["labels"] == pytest.approx(19.90) and cb["scores"] == pytest.approx(16.90)
    top = [r.customer_id for r in targeting.top_fraction(ranked, 6, 0.4).collect()]
    assert sorted(top) == [1, 2]


def test_backtest_lift_all_rows(spark):
    ranked = targeting.rank_audience(_scores(spark))
    lift = targeting.backtest_lift(targeting.backtest_periods(ranked, 6, p=1.0)).collect()
    assert all(r.lift_pct == pytest.approx(0) for r in lift)
    lift2 = targeting.backtest_lift(targeting.backtest_periods(ranked, 6, p=1.0, random_periods=2)).collect()
    assert all(r.lift_pct == pytest.approx(100) for r in lift2)


def test_sizes_and_roundings():
    assert (splits.ceil_size(0.5, 5), round_half_even_size(0.5, 5), floor_size(0.5, 5)) == (3, 2, 2)
    assert (splits.ceil_size(0.5, 7), round_half_even_size(0.5, 7), floor_size(0.5, 7)) == (4, 4, 3)
    assert floor_size(0.35, 180) == 62


def test_largest_remainder_quotas():
    assert splits.largest_remainder_quotas(3, {0: 5, 1: 5}) == {0: 2, 1: 1}
    q = splits.largest_remainder_quotas(1277, {0: 4145, 1: 2237})
    assert sum(q.values()) == 1277


def test_chi_square_examples(spark):
    arms = spark.createDataFrame(
        [(30, 10, 30, 20), (30, 10, 30, 10), (30, 0, 30, 0)],
        "control_size bigint, control_opens bigint, model_size bigint, model_opens bigint",
    )
    got = targeting.yates_chi_square(arms).collect()
    assert got[0].chi2 == pytest.approx(5.4) and got[0].p_value == pytest.approx(0.020137, abs=1e-6)
    assert got[0].significant and got[0].direction == "gain"
    assert got[1].chi2 == pytest.approx(0) and got[1].p_value == pytest.approx(1, abs=1e-6)
    assert got[2].chi2 is None and got[2].p_value is None and got[2].direction == "none"


@pytest.mark.parametrize("x", [0.0, 0.1, 0.5, 1.0, 1.64, 2.5, 4.0, -0.7])
def test_erfc_approximation(x):
    assert erfc_py(x) == pytest.approx(math.erfc(x), abs=1.5e-7)


def test_standard_scale_population_deviation(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, 3, 5)], "customer_id bigint, age bigint, income bigint")
    state = preprocess.fit_preprocessor(df, numeric=("age", "income"), categorical=())
    got = {r.customer_id: (r.age, r.income) for r in state.apply(df.select("customer_id", "age", "income")).collect()}
    assert got[1][0] == pytest.approx(-1.224745, abs=1e-6) and got[2][0] == 0 and got[3][0] == pytest.approx(1.224745, abs=1e-6)
    assert all(v[1] == 0 for v in got.values())


def test_one_hot_unknown_is_zero(spark):
    df = spark.createDataFrame(
        [(1, "email"), (2, "push"), (3, " Social "), (4, "sms"), (5, None)], "customer_id bigint, campaign_channel string"
    ).withColumn("campaign_type", F.lit("loyalty"))
    got = {r.customer_id: (r.campaign_channel_push, r.campaign_channel_social) for r in preprocess.one_hot(df).collect()}
    assert got == {1: (0, 0), 2: (1, 0), 3: (0, 1), 4: (0, 0), 5: (0, 0)}


def test_exact_sizes_with_tiny_tables(spark):
    for n, expect in ((5, (3, 2)), (7, (4, 4))):
        df = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
        hold = splits.holdout_split(df, fraction=0.5).filter("side = 'holdout'").count()
        samp = splits.exact_sample(df, fraction=0.5).count()
        assert (hold, samp) == expect


def test_binned_auc_of_close_and_frequent_scores(spark):
    rows = [("close", 0.5 + i * 1e-9, int(i >= 3000)) for i in range(6000)]
    rows += [("ties", 0.25 if i % 3 else 7.0 + i, i % 2) for i in range(3000)]
    scores = spark.createDataFrame(rows, "model_name string, score double, opened int")
    exact = {r.model_name: r.roc_auc for r in metrics.roc_auc(scores).collect()}
    binned = {r.model_name: r.roc_auc for r in metrics.roc_auc_binned(scores).collect()}
    assert exact["close"] == 1 and binned == pytest.approx(exact, abs=0.001)
    assert metrics.roc_auc_binned(scores.limit(0)).count() == 0
