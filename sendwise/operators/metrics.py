"""Evaluation metrics computed as distributed aggregates.

Inputs are labelled score tables with a ``group`` column (usually the model
name), a ``score`` and a 0/1 ``label``.  Scores are first collapsed to one row
per distinct (group, score) with positive and negative counts, so every later
step is proportional to the number of distinct scores, not rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendwise.operators.ranking import grouped_running_totals
from sendwise.operators.selection import values_at_ranks


def score_counts(df: DataFrame, group: str = "model_name", score: str = "score", label: str = "opened") -> DataFrame:
    """One row per distinct (group, score): positives and negatives."""
    return df.groupBy(group, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("neg"),
    )


def roc_table(df: DataFrame, group: str = "model_name", score: str = "score", label: str = "opened") -> DataFrame:
    """Distinct scores per group, descending, with running positive and negative counts."""
    counts = score_counts(df, group, score, label)
    return grouped_running_totals(
        counts, [group], [F.col(score).desc()], ["pos", "neg"], position_col="point"
    )


def roc_auc(df: DataFrame, group: str = "model_name", score: str = "score", label: str = "opened") -> DataFrame:
    """Exact tie-aware AUC per group: P(random positive outranks random negative).

    Over distinct scores in descending order with running negatives C(s),
    AUC = (P*N - sum pos*C + sum pos*neg/2) / (P*N); ties count one half.
    Null when a class is missing.
    """
    table = roc_table(df, group, score, label)
    agg = table.groupBy(group).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos").cast("double") * F.col("cum_neg")).alias("_s1"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_s2"),
    )
    pn = F.col("positives").cast("double") * F.col("negatives")
    auc = F.when(pn > 0, (pn - F.col("_s1") + F.col("_s2") / 2) / pn)
    return agg.select(group, "positives", "negatives", auc.alias("roc_auc"))


def roc_curve(df: DataFrame, group: str = "model_name", score: str = "score", label: str = "opened") -> DataFrame:
    """ROC points per group, with the flag for points kept by collinear thinning.

    Point 0 is (0, 0) with a null threshold; point k is the k-th distinct score
    in descending order.  An interior point whose step in (negatives,
    positives) equals the next point's step lies on a straight segment and is
    flagged ``kept = false``; the first and last score points are always kept.
    A group with no positives or no negatives gives no rows.
    """
    table = roc_table(df, group, score, label)
    totals = table.groupBy(group).agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.max("point").alias("_last")
    ).filter((F.col("_P") > 0) & (F.col("_N") > 0))
    nxt = table.select(
        group, (F.col("point") - 1).alias("point"), F.col("pos").alias("_npos"), F.col("neg").alias("_nneg")
    )
    pts = table.join(F.broadcast(totals), group).join(nxt, [group, "point"], "left")
    interior = (F.col("point") > 1) & (F.col("point") < F.col("_last"))
    collinear = (F.col("pos") == F.col("_npos")) & (F.col("neg") == F.col("_nneg"))
    body = pts.select(
        group,
        F.col("point").cast("int").alias("point"),
        F.col(score).alias("threshold"),
        (F.col("cum_neg") / F.col("_N")).alias("fpr"),
        (F.col("cum_pos") / F.col("_P")).alias("tpr"),
        (~(interior & F.coalesce(collinear, F.lit(False)))).alias("kept"),
    )
    origin = totals.select(
        group,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
        F.lit(True).alias("kept"),
    )
    return origin.unionByName(body)


def roc_auc_binned(
    df: DataFrame, group: str = "model_name", score: str = "score", label: str = "opened", bins: int = 2000
) -> DataFrame:
    """Approximate AUC per group from bins that hold about equally many rows.

    The edges are approximate quantiles of each group's scores, wherever these
    lie.  An edge has a bin of its own, so frequent scores are exact.  Pairs in
    one bin count one half; the error is at most the largest share of rows
    between two edges, 1.2 / ``bins``.
    """
    steps = [i / bins for i in range(bins + 1)]
    found = df.groupBy(group).agg(F.percentile_approx(score, steps, 10 * bins).alias("edges"))
    edges = {r["edge"] for r in found.select(F.explode("edges").alias("edge")).distinct().collect() if math.isfinite(r["edge"])} or {0.0}
    splits = {-math.inf, math.inf} | edges | {math.nextafter(e, math.inf) for e in edges}
    bucket = Bucketizer(splits=sorted(splits), inputCol=score, outputCol="_bin", handleInvalid="keep")
    return roc_auc(bucket.transform(df.select(group, score, label)), group, "_bin", label)


def confusion_matrix(
    df: DataFrame, group: str = "model_name", label: str = "opened", predicted: str = "predicted"
) -> DataFrame:
    """Counts by (group, actual, predicted) for all four cells, zeros included."""
    cells = df.groupBy(group).agg(
        *[
            F.sum(F.when((F.col(label) == a) & (F.col(predicted) == p), 1).otherwise(0)).cast("bigint").alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    stack = "stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) as (actual, predicted, count)"
    return cells.select(group, F.expr(stack)).select(
        group, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("bigint")
    )


def classification_report(
    df: DataFrame, group: str = "model_name", label: str = "opened", predicted: str = "predicted"
) -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and weighted means.

    Undefined ratios are 0.  Built from the four confusion cells, so it costs
    one aggregate over the rows.
    """
    cm = confusion_matrix(df, group, label, predicted)
    wide = cm.groupBy(group).agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    c00, c01, c10, c11 = (F.col(x) for x in ("c00", "c01", "c10", "c11"))
    p0, r0 = ratio(c00, c00 + c10), ratio(c00, c00 + c01)
    p1, r1 = ratio(c11, c11 + c01), ratio(c11, c11 + c10)
    s0, s1 = c00 + c01, c10 + c11
    total = s0 + s1
    metrics = wide.select(
        group,
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        ratio(c00 + c11, total).alias("acc"), total.alias("n"),
    )

    def wavg(a, b):
        weighted = F.col(a) * F.col("s0") + F.col(b) * F.col("s1")
        return F.coalesce(F.try_divide(weighted, F.col("n").cast("double")), F.lit(0.0))

    metrics = metrics.select("*", wavg("p0", "p1").alias("wp"), wavg("r0", "r1").alias("wr"), wavg("f0", "f1").alias("wf"))
    rows = metrics.select(
        group,
        F.expr(
            "stack(5,"
            " '0', p0, r0, f0, s0,"
            " '1', p1, r1, f1, s1,"
            " 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n,"
            " 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n,"
            " 'weighted avg', wp, wr, wf, n)"
            " AS (label, precision, recall, f1, support)"
        ),
    )
    return rows.select(group, "label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def rank_by_auc(aucs: DataFrame, group: str = "model_name") -> DataFrame:
    """Rank groups by AUC, best first; equal AUCs share the smaller rank; nulls last.

    The input has one row per model, so a global window over it is tiny.
    """
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last())
    return aucs.withColumn("rank", F.rank().over(w).cast("int"))


def auc_with_error(df: DataFrame, group: str, score: str = "score", label: str = "opened") -> DataFrame:
    """AUC of each group with its standard error: ``group, positives, negatives, roc_auc, standard_error``.

    A row's placement is the share of the other class that it beats, ties half.
    The AUC is the mean placement, and its variance follows from the sample variances
    of the placements of both classes (DeLong), so no pair is ever formed.
    Groups need two rows of each class and are few.
    """
    table = roc_table(df, group, score, label).persist()
    totals = table.groupBy(group).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    beaten = (F.col("negatives") - F.col("cum_neg") + F.col("neg") / 2) / F.col("negatives")
    beating = (F.col("cum_pos") - F.col("pos") / 2) / F.col("positives")
    placed = table.join(totals.where("positives > 1 and negatives > 1"), group)
    placed = placed.select(group, "pos", "neg", "positives", "negatives", beaten.alias("won"), beating.alias("lost"))
    auc = placed.groupBy(group).agg((F.sum(F.col("pos") * F.col("won")) / F.any_value("positives")).alias("roc_auc"))
    spread = lambda n, place: F.sum(F.col(n) * (F.col(place) - F.col("roc_auc")) ** 2)
    variance = spread("pos", "won") / (F.col("positives") - 1) / F.col("positives") + spread("neg", "lost") / (F.col("negatives") - 1) / F.col("negatives")
    return placed.join(auc, group).groupBy(group, "positives", "negatives", "roc_auc").agg(F.sqrt(variance).alias("standard_error"))


def open_rate(df: DataFrame) -> DataFrame:
    """Customers, labelled customers, opens and open rate: all, and sent = 1."""
    sent = F.col("sent") == 1
    agg = df.agg(
        F.count(F.lit(1)).alias("a_c"),
        F.count("opened").alias("a_l"),
        F.sum("opened").alias("a_o"),
        F.sum(F.when(sent, 1).otherwise(0)).alias("s_c"),
        F.sum(F.when(sent & F.col("opened").isNotNull(), 1).otherwise(0)).alias("s_l"),
        F.sum(F.when(sent, F.col("opened"))).alias("s_o"),
    )
    rows = agg.select(F.expr("stack(2, 'all', a_c, a_l, a_o, 'sent', s_c, s_l, s_o) as (population, customers, labelled, opens)"))
    return rows.select(
        "population",
        F.col("customers").cast("bigint"),
        F.col("labelled").cast("bigint"),
        F.coalesce(F.col("opens"), F.lit(0)).cast("bigint").alias("opens"),
        F.try_divide(F.col("opens").cast("double"), F.col("labelled").cast("double")).alias("open_rate"),
    )


def _long_features(df: DataFrame, features, label: str) -> DataFrame:
    pairs = ", ".join(f"'{f}', cast({f} as double)" for f in features)
    return df.select(label, F.expr(f"stack({len(features)}, {pairs}) as (feature, value)")).filter(
        F.col(label).isNotNull() & F.col("value").isNotNull()
    )


def class_box_stats(df: DataFrame, features=("last_purchase_days", "income"), label: str = "opened") -> DataFrame:
    """Quartiles, whiskers and outlier counts of features by label class.

    Quartiles interpolate linearly between order statistics, which are found by
    counting, so that memory grows neither with rows nor with distinct values.
    Whiskers are the most extreme values within 1.5 IQR, found in a second
    aggregate with the per-group fences broadcast back.
    """
    long = _long_features(df, features, label)
    place = lambda q, n: divmod(q * (n - 1), 4)
    near = lambda n: [k for q in (1, 2, 3) for k in (place(q, n)[0] + 1, min(place(q, n)[0] + 2, n))]
    rows = []
    for key, (n, values) in values_at_ranks(long.select(F.struct("feature", label).alias("key"), "value"), near).items():
        q1, median, q3 = (
            values[k + 1] + (values[min(k + 2, n)] - values[k + 1]) * rest / 4 for k, rest in (place(q, n) for q in (1, 2, 3))
        )
        rows.append((key["feature"], key[label], n, q1, median, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))
    label_type = df.schema[label].dataType.simpleString()
    schema = f"feature string, `{label}` {label_type}, rows bigint, q1 double, median double, q3 double, _lo double, _hi double"
    fences = df.sparkSession.createDataFrame(rows, schema)
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    whiskers = long.join(F.broadcast(fences.select("feature", label, "_lo", "_hi")), ["feature", label]).groupBy("feature", label).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("outliers"),
    )
    return fences.join(whiskers, ["feature", label]).select(
        "feature", F.col(label).cast("int").alias(label), F.col("rows").cast("bigint"), "q1", "median", "q3",
        "whisker_low", "whisker_high", "outliers",
    )


def class_box_stats_approx(
    df: DataFrame, features=("last_purchase_days", "income"), label: str = "opened", accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles by label class with rank error about 1/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the data; each returned value is a value of the group.
    """
    long = _long_features(df, features, label)
    return long.groupBy("feature", label).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(
        "feature", F.col(label).cast("int").alias(label), "rows",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def with_prediction(df: DataFrame, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Hard 0/1 prediction: 1 when score > threshold; exactly the threshold is 0."""
    return df.withColumn("predicted", F.when(F.col(score).isNotNull(), (F.col(score) > threshold).cast("int")))
