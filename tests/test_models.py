"""Model jobs: quality floors, persistence, scoring laws and exact TreeSHAP."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from sendwise.operators import explain, metrics, models
from sendwise.operators.preprocess import fit_preprocessor
from sendwise.plans import modeling, tables
from sendwise.sources import campaign as cs


def _auc(df, score="score"):
    rows = df.select(F.lit("m").alias("model_name"), F.col(score).alias("score"), "opened")
    return metrics.roc_auc(rows).collect()[0].roc_auc


@pytest.fixture(scope="module")
def trained(spark, mid_dir):
    return modeling.train_job(spark, mid_dir).collect()


def test_train_job_quality_and_outputs(spark, mid_dir, trained):
    got = {r.model: r for r in trained}
    assert got["random_forest"].roc_auc >= 0.74
    assert got["boosted_trees"].roc_auc >= 0.72
    assert got["random_forest"].train_rows > 4 * got["random_forest"].test_rows - 5
    out = modeling.trained_models(spark, mid_dir)
    holdout = modeling.read_holdout_csv(spark, f"{out}/holdout.csv")
    n = tables.campaign(spark, mid_dir).count()
    assert holdout.count() == math.ceil(0.2 * n)


def test_train_job_requires_columns(spark, scratch_dir):
    # a table without income, made up for the test
    spark.createDataFrame([(1, 30)], "customer_id bigint, age bigint").write.parquet(
        f"{scratch_dir}/campaign_customers.parquet"
    )
    with pytest.raises(ValueError, match="income"):
        modeling.train_job(spark, scratch_dir)


def test_evaluate_job(spark, mid_dir, trained):
    got = {r.metric: r.value for r in modeling.evaluate_job(spark, mid_dir).collect()}
    assert got["roc_auc"] >= 0.74
    assert got["backtest_mean_lift_pct"] > 0
    assert 0 <= got["accuracy"] <= 1


def test_importances(spark, mid_dir, trained):
    imp = modeling.feature_importances(spark, mid_dir).collect()
    assert len(imp) == 9
    assert sum(r.importance for r in imp) == pytest.approx(1, abs=1e-9)
    assert min(r.importance for r in imp) >= 0
    assert [r for r in imp if r.rank == 1][0].feature == "last_purchase_days"
    by_col = {r.source_column: r.importance for r in modeling.importance_by_column(spark, mid_dir).collect()}
    assert len(by_col) == 7 and sum(by_col.values()) == pytest.approx(1, abs=1e-9)
    assert by_col["campaign_channel"] == pytest.approx(
        sum(r.importance for r in imp if r.source_column == "campaign_channel")
    )


def test_batch_score_laws(spark, mid_dir, trained):
    scores = modeling.batch_score_job(spark, mid_dir)
    cust = tables.campaign(spark, mid_dir)
    assert scores.count() == cust.count()
    joined = scores.join(cust.filter((F.col("sent") == 1) & F.col("opened").isNotNull()), "customer_id")
    assert _auc(joined.filter(F.col("open_probability").isNotNull()), "open_probability") >= 0.74
    again = modeling.score(spark, mid_dir).withColumnRenamed("pred_open_prob", "again")
    diff = scores.join(again, "customer_id").filter(~F.col("open_probability").eqNullSafe(F.col("again"))).count()
    assert diff == 0
    nulls = scores.join(cust.filter(F.col("age").isNull()), "customer_id").filter(
        F.col("open_probability").isNotNull()
    )
    assert nulls.count() == 0


def test_score_requires_feature_columns(spark, mid_dir, trained):
    model = modeling.load_pipeline(spark, f"{modeling.trained_models(spark, mid_dir)}/models/random_forest")
    with pytest.raises(ValueError, match="income"):
        models.score(model, tables.campaign(spark, mid_dir).drop("income"))


def test_boosting_starts_few_tasks(spark):
    assert [models.fit_partitions(n, 12) for n in (0, 60_000, 4_000_000, 50_000_000)] == [1, 2, 12, 50]
    rows = [(i, 20 + i % 50, 1000 * i, i % 30, i % 300, i % 90, "email", "loyalty", i % 2) for i in range(400)]
    names = "customer_id bigint, age bigint, income bigint, tenure bigint, last_purchase_days bigint, avg_order_value bigint"
    train = spark.createDataFrame(rows, f"{names}, campaign_channel string, campaign_type string, opened int").repartition(40)
    seen = []

    class Watched(GBTClassifier):
        def _fit(self, dataset):
            seen.append((dataset.rdd.getNumPartitions(), dataset.count()))
            return super()._fit(dataset)

    modeling.fit_pair(train, Watched(labelCol=cs.LABEL, maxIter=2))
    assert seen == [(1, 400)]


def test_missing_model_names_path(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match=scratch_dir):
        modeling.load_pipeline(spark, f"{scratch_dir}/nothing")


def test_model_roundtrip(spark, small_dir, scratch_dir):
    out = modeling.model_roundtrip(spark, small_dir, path=f"{scratch_dir}/pair")
    rows = out.collect()
    assert rows and all(r.score_before == r.score_after for r in rows)
    assert all(0 <= r.score_before <= 1 for r in rows)


def test_shap_adds_up_to_probability(spark, mid_dir, trained):
    contrib = modeling.shapley_contributions(spark, mid_dir)
    sums = contrib.groupBy("customer_id").agg(
        (F.first("base_value") + F.sum("contribution")).alias("total"), F.count(F.lit(1)).alias("k")
    )
    probs = modeling.score(spark, mid_dir)
    joined = sums.join(probs, "customer_id").collect()
    assert joined and all(r.k == 9 for r in joined)
    assert max(abs(r.total - r.pred_open_prob) for r in joined) < 1e-6


def _expected(nodes_by_id, x, known, nid=0):
    r = nodes_by_id[nid]
    if r.left < 0:
        s = np.asarray(r.stats, dtype=float)
        return s[1] / s.sum()
    f, thr = int(r.feature), float(r.thr[0])
    if f in known:
        return _expected(nodes_by_id, x, known, int(r.left) if x[f] <= thr else int(r.right))
    cl, cr = np.sum(nodes_by_id[int(r.left)].stats), np.sum(nodes_by_id[int(r.right)].stats)
    return (cl * _expected(nodes_by_id, x, known, int(r.left)) + cr * _expected(nodes_by_id, x, known, int(r.right))) / (cl + cr)


@pytest.mark.parametrize("depth", [4, 14])
def test_shap_equals_brute_force(spark, small_dir, scratch_dir, depth):
    rows = cs.complete_rows(cs.sent_only(tables.campaign_curated(spark, small_dir)))
    state = fit_preprocessor(rows)
    enc = state.transformer().transform(rows)
    rf = RandomForestClassifier(labelCol="opened", numTrees=1, maxDepth=depth, seed=7, featureSubsetStrategy="all",
                                subsamplingRate=1.0, bootstrap=False)
    model = rf.fit(enc)
    model.write().overwrite().save(f"{scratch_dir}/tree")
    nodes = explain.read_forest_nodes(spark, f"{scratch_dir}/tree")
    trees, base = explain.tree_arrays(explain.forest_leaves(nodes, 1))
    names = [c[len("_f_"):] for c in state.transformer().stages[-1].getInputCols()]
    X = np.array([[float(r[f"_f_{n}"]) for n in names] for r in enc.limit(5).collect()])
    phi = explain.shap_values(X, trees, len(names))
    by_id = {int(r.id): r for r in nodes.itertuples(index=False)}
    d = len(names)
    for i, x in enumerate(X):
        for j in range(d):
            others = [k for k in range(d) if k != j]
            want = 0.0
            for size in range(d):
                for subset in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(d - size - 1) / math.factorial(d)
                    with_j = _expected(by_id, x, set(subset) | {j})
                    without = _expected(by_id, x, set(subset))
                    want += w * (with_j - without)
            assert phi[i, j] == pytest.approx(want, abs=1e-9)
    assert base == pytest.approx(_expected(by_id, X[0], set()), abs=1e-12)


def test_grid_search_fits_every_setting_on_every_fold(spark, small_dir):
    rows = cs.complete_rows(cs.sent_only(tables.campaign_curated(spark, small_dir)))
    train = rows.withColumn("fold", F.pmod("customer_id", F.lit(2))).persist()
    grid = models.grid_candidates(trees=(3, 6), depths=(2, 5), min_splits=(5,))
    results = models.grid_search(train, candidates=grid, folds=2)
    assert [{k: r[k] for k in grid[0]} for r in results] == grid
    top = max(r["mean_cv_auc"] for r in results)
    assert [r["is_best"] for r in results].index(True) == [r["mean_cv_auc"] for r in results].index(top)
    assert sum(r["is_best"] for r in results) == 1
    for setting in (0, 3):
        aucs = []
        for fold in (0, 1):
            model = modeling.fit_pair(train.where(F.col("fold") != fold).repartition(1), models.candidate_forest(grid[setting]))
            aucs.append(_auc(models.score(model, train.where(F.col("fold") == fold), keep=("customer_id", "opened"))))
        assert results[setting]["mean_cv_auc"] == pytest.approx(sum(aucs) / 2, abs=0.03)


def test_boosting_keeps_no_copy_of_node_ids():
    assert not models.boosted_trees().getCacheNodeIds()


def test_shallow_forests_store_no_node_ids(spark, small_dir):
    assert not models.forest().getCacheNodeIds()
    assert models.forest(max_depth=None).getCacheNodeIds()
    rows = cs.complete_rows(cs.sent_only(tables.campaign_curated(spark, small_dir))).persist()
    encoded = fit_preprocessor(rows).transformer().transform(rows).persist()
    forests = [models.forest(num_trees=5).setCacheNodeIds(stored).fit(encoded) for stored in (False, True)]
    assert forests[0].toDebugString.split("\n")[1:] == forests[1].toDebugString.split("\n")[1:]
