"""End-to-end model jobs: train, evaluate, score, tune, benchmark and explain.

Artefacts (holdout CSV, saved pipelines, run log, score tables) live in a
per-dataset folder under the session's work root, so later jobs (evaluation,
scoring, explanations) find what training wrote.  Jobs that need a trained
model call ``trained_models``, which trains once and then reuses the saved
pipelines of the same input.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.operators import explain, metrics, models, splits, targeting
from sendwise.operators.preprocess import FEATURES_COL, PreprocessorState, fit_preprocessor
from sendwise.plans import tables
from sendwise.session import dataset_work_dir, lasting_work_dir, path_exists, table_path
from sendwise.sources import campaign as cs
from sendwise.sources.files import csv_header, read_csv, write_csv
from sendwise.sources import runs as run_log

EXPERIMENT = "audience_targeting"
FOREST_PARAMS = {"num_trees": 100, "max_depth": models.DEFAULT_FOREST_DEPTH, "seed": 42}
BOOSTED_PARAMS = {"rounds": 100, "max_depth": 6, "learning_rate": 0.3, "seed": 42}


def _out(spark: SparkSession, tables_dir: str) -> str:
    return dataset_work_dir(spark, tables_dir)


def auc_of(scored: DataFrame, score: str = "score", label: str = cs.LABEL) -> float | None:
    rows = metrics.roc_auc(scored.select(F.lit("m").alias("model_name"), F.col(score).alias("score"), label)).collect()
    return rows[0]["roc_auc"] if rows else None


def _labelled_complete(df: DataFrame) -> DataFrame:
    return cs.complete_rows(cs.sent_only(df))


def fit_pair(train: DataFrame, classifier, state: PreprocessorState | None = None) -> PipelineModel:
    """Fit the preprocessor on ``train`` (unless given), then the classifier on its output.

    The returned pipeline holds both fitted stages and scores raw rows.
    """
    state = state or fit_preprocessor(train)
    prep = state.transformer()
    weight = [classifier.getWeightCol()] if classifier.isDefined("weightCol") else []
    encoded = prep.transform(train).select(FEATURES_COL, classifier.getLabelCol(), *weight)
    if isinstance(classifier, GBTClassifier):
        encoded = encoded.coalesce(models.fit_partitions(train.count(), train.sparkSession.sparkContext.defaultParallelism))
    encoded.persist()
    try:
        fitted = classifier.fit(encoded if isinstance(classifier, GBTClassifier) else models.bounded_partitions(encoded))
    finally:
        encoded.unpersist()
    return PipelineModel(stages=[prep, fitted])


def save_pipeline(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; a clear error names the path when nothing is there."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}; run the training job first")
    return PipelineModel.load(path)


def _holdout_and_rest(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    raw = cs.read_campaign(spark, table_path(tables_dir, "campaign_customers"), fmt)
    stored = cs.distinct_customers(raw)
    labelled = splits.holdout_split(stored)
    holdout = labelled.filter(F.col("side") == "holdout").select(*cs.CAMPAIGN_COLUMNS)
    rest = labelled.filter(F.col("side") == "train").select(*cs.CAMPAIGN_COLUMNS)
    return holdout, rest


def write_holdout_csv(holdout: DataFrame, path: str) -> None:
    """Headed CSV, no index column, overwriting; empty text and null stay distinct."""
    write_csv(holdout, path)


def read_holdout_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a holdout written by ``write_holdout_csv`` with its header."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no holdout at {path}; run the training job first")
    cs.require_columns(csv_header(spark, path))
    return read_csv(spark, path, cs.CAMPAIGN_SCHEMA)


def holdout_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the seeded 20% holdout as a headed CSV and return it as read back."""
    holdout, _ = _holdout_and_rest(spark, tables_dir)
    path = path or f"{_out(spark, tables_dir)}/holdout_check/holdout.csv"
    write_holdout_csv(holdout, path)
    return read_holdout_csv(spark, path)


def train_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, hold out, fit preprocessing and two tree models, log the runs, save the models.

    * the campaign table must carry the nine required columns;
    * a seeded ceil(0.2 n) of the distinct customers is written as a CSV holdout;
    * of the rest, contacted customers with complete features and label are
      split 80/20 stratified by the label; preprocessing is fitted on the 80%;
    * a forest and boosted trees are fitted on the 80% and measured on the 20%;
    * one run record per model is appended to the run log, and each model is
      saved with its fitted preprocessor.
    """
    out = out_dir or _out(spark, tables_dir)
    holdout, rest = _holdout_and_rest(spark, tables_dir)
    write_holdout_csv(holdout, f"{out}/holdout.csv")
    usable = _labelled_complete(cs.normalise_categories(rest))
    sided = splits.stratified_split(usable).persist()
    train = sided.filter(F.col("side") == "train").drop("side")
    test = sided.filter(F.col("side") == "test").drop("side")
    n_train, n_test = train.count(), test.count()
    state = fit_preprocessor(train)
    results = []
    records = None
    specs = [
        ("random_forest", models.forest(**FOREST_PARAMS), FOREST_PARAMS),
        ("boosted_trees", models.boosted_trees(**BOOSTED_PARAMS), BOOSTED_PARAMS),
    ]
    for name, clf, params in specs:
        model = fit_pair(train, clf, state)
        path = save_pipeline(model, f"{out}/models/{name}")
        auc = auc_of(models.score(model, test, keep=("customer_id", cs.LABEL)))
        results.append((name, n_train, n_test, auc, path))
        rec = run_log.make_run_record(
            spark, EXPERIMENT, uuid.uuid4().hex, f"{name}_train", name, json.dumps(params, sort_keys=True), auc, path
        )
        records = rec if records is None else records.unionByName(rec)
    run_log.append_runs(spark, records, f"{lasting_work_dir(spark, tables_dir)}/run_log")
    sided.unpersist()
    schema = "model string, train_rows bigint, test_rows bigint, roc_auc double, model_path string"
    summary = spark.createDataFrame(results, schema)
    summary.write.mode("overwrite").parquet(f"{out}/train_summary")
    return spark.read.schema(schema).parquet(f"{out}/train_summary")


def trained_models(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the saved models for this input, training them first if needed."""
    out = _out(spark, tables_dir)
    if not path_exists(spark, f"{out}/train_summary/_SUCCESS"):
        train_job(spark, tables_dir, out)
    return out


def _model_and_names(spark: SparkSession, out: str, name: str = "random_forest") -> tuple[PipelineModel, list[str]]:
    model = load_pipeline(spark, f"{out}/models/{name}")
    assembler = model.stages[0].stages[-1]
    names = [c[len("_f_"):] for c in assembler.getInputCols()]
    return model, names


def _source_of(names: list[str]) -> dict[str, str]:
    out = {}
    for n in names:
        src = next((c for c in cs.CATEGORICAL_FEATURES if n.startswith(c + "_")), n)
        out[n] = src
    return out


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the trained forest's encoded features, largest first."""
    out = trained_models(spark, tables_dir)
    model, names = _model_and_names(spark, out)
    rows = explain.importances(model.stages[-1], names, _source_of(names))
    return spark.createDataFrame(rows, "feature string, source_column string, importance double, rank int")


def importance_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest importances summed back to the seven raw input columns."""
    out = trained_models(spark, tables_dir)
    model, names = _model_and_names(spark, out)
    per = explain.importances(model.stages[-1], names, _source_of(names))
    totals: dict[str, float] = {}
    for _, src, imp, _ in per:
        totals[src] = totals.get(src, 0.0) + imp
    ordered = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(c, v, i + 1) for i, (c, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "source_column string, importance double, rank int")


def shapley_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact TreeSHAP contributions of the trained forest for every scored customer."""
    out = trained_models(spark, tables_dir)
    model, names = _model_and_names(spark, out)
    nodes = explain.read_forest_nodes(spark, explain.forest_path(model, f"{out}/models/random_forest"))
    trees, base = explain.tree_arrays(explain.forest_leaves(nodes, model.stages[-1].getNumTrees))
    cust = cs.complete_rows(tables.campaign_curated(spark, tables_dir), cs.NUMERIC_FEATURES)
    sql = model.stages[0].stages[0]
    encoded = sql.transform(cust).select("customer_id", *[F.col(f"_f_{n}").cast("double").alias(n) for n in names])
    return explain.shapley_contributions(encoded, names, trees, base)


def audience_reasons(spark: SparkSession, tables_dir: str, fraction: float = 0.3, model_dir: str | None = None) -> DataFrame:
    """For each customer of the boosted trees' audience, what each feature adds to the log-odds of an open."""
    out = model_dir or trained_models(spark, tables_dir)
    model, names = _model_and_names(spark, out, "boosted_trees")
    nodes = explain.read_forest_nodes(spark, explain.forest_path(model, f"{out}/models/boosted_trees"))
    trees, base = explain.tree_arrays(explain.boosted_leaves(nodes, model.stages[-1].treeWeights))
    customers = cs.complete_rows(tables.campaign_curated(spark, tables_dir), cs.NUMERIC_FEATURES)
    encoded = [f"_f_{n}" for n in names]
    scored = models.positive_probability(model.transform(customers), "open_probability")
    scored = scored.select("customer_id", "open_probability", *[F.col(c).cast("double").alias(n) for c, n in zip(encoded, names)])
    ranked = targeting.rank_audience(scored, score="open_probability")
    audience = targeting.top_fraction(ranked, ranked.count(), fraction)
    return explain.ranked_reasons(audience, _source_of(names), trees, base, ["customer_id", "open_probability"]).select(
        "customer_id", "feature", "contribution", "reason", "base_value", "open_probability"
    )


def score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of opening for every customer, from the trained forest."""
    raw = spark.read.parquet(table_path(tables_dir, "campaign_customers"))
    cs.require_all_columns(raw.columns, cs.FEATURES)
    out = trained_models(spark, tables_dir)
    model = load_pipeline(spark, f"{out}/models/random_forest")
    cust = tables.campaign_curated(spark, tables_dir)
    return models.score(model, cust, out="pred_open_prob")


def batch_score_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every customer with the saved forest and write the scores, overwriting."""
    raw = spark.read.parquet(table_path(tables_dir, "campaign_customers"))
    cs.require_all_columns(raw.columns, cs.FEATURES)
    out = model_dir or trained_models(spark, tables_dir)
    model = load_pipeline(spark, f"{out}/models/random_forest")
    cust = tables.campaign_curated(spark, tables_dir)
    target = f"{out}/scores/open_probability"
    models.score(model, cust, out="open_probability").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("customer_id", "open_probability")


def evaluate_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Measure the saved forest on the contacted holdout and backtest targeting on the whole holdout.

    The saved preprocessor is applied as it is.  Writes the ROC curve points
    and the last run's per-period opens next to the models.
    """
    out = model_dir or trained_models(spark, tables_dir)
    holdout = cs.normalise_categories(read_holdout_csv(spark, f"{out}/holdout.csv"))
    model = load_pipeline(spark, f"{out}/models/random_forest")
    holdout = holdout.withColumn("complete", F.forall(F.array(*[F.col(c).isNotNull() for c in (*cs.FEATURES, cs.LABEL)]), lambda c: c))
    scored_all = models.score(model, holdout, keep=("customer_id", cs.LABEL, cs.SENT, "complete")).persist()
    measured = scored_all.filter((F.col(cs.SENT) == 1) & F.col("complete") & F.col("score").isNotNull())
    mm = measured.select(F.lit("random_forest").alias("model_name"), "score", cs.LABEL)
    auc = metrics.roc_auc(mm).collect()[0]["roc_auc"]
    report = {
        r["label"]: r for r in metrics.classification_report(metrics.with_prediction(mm)).collect()
    }
    metrics.roc_curve(mm).write.mode("overwrite").parquet(f"{out}/evaluation/roc_curve")
    ranked = targeting.rank_audience(scored_all.select("customer_id", "score", cs.LABEL))
    n = ranked.count()
    periods = targeting.backtest_periods(ranked, n)
    lift = targeting.backtest_lift(periods).collect()
    last_run = max(r["run"] for r in lift) if lift else 0
    periods.filter(F.col("run") == last_run).write.mode("overwrite").parquet(f"{out}/evaluation/last_run_periods")
    scored_all.unpersist()
    mean_lift = lift[0]["mean_lift_pct"] if lift else 0.0
    rows = [
        ("roc_auc", auc),
        ("accuracy", report["accuracy"]["f1"] if report else None),
        ("precision_1", report["1"]["precision"] if report else None),
        ("recall_1", report["1"]["recall"] if report else None),
        ("f1_1", report["1"]["f1"] if report else None),
        ("backtest_mean_lift_pct", mean_lift),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def _contacted_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    cust = tables.campaign_curated(spark, tables_dir)
    return cust.filter((F.col(cs.SENT) == 1) & F.col(cs.LABEL).isNotNull())


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratified 80/20 split of contacted customers and the nine encoded features of both sides."""
    sided = splits.stratified_split(_contacted_labelled(spark, tables_dir))
    state = fit_preprocessor(sided.filter(F.col("side") == "train"))
    names = state.output_names()
    enc = state.apply(sided, prefix="_e_")
    return enc.select("customer_id", "side", "opened", *[F.col(f"_e_{n}").alias(n) for n in names])


def _preprocessed_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of ``preprocess``, rows with a null feature left out of both."""
    sided = splits.stratified_split(_contacted_labelled(spark, tables_dir))
    sided = cs.complete_rows(sided, cs.NUMERIC_FEATURES).persist()
    return sided.filter(F.col("side") == "train"), sided.filter(F.col("side") == "test")


def random_forest(spark: SparkSession, tables_dir: str, balanced: bool = False) -> DataFrame:
    """Forest of 100 trees fitted on the training side; scores of the test side."""
    train, test = _preprocessed_sides(spark, tables_dir)
    state = fit_preprocessor(train)
    clf = models.forest(**FOREST_PARAMS, weight_col="weight" if balanced else None)
    if balanced:
        train, _ = models.balanced_weights(train)
    model = fit_pair(train, clf, state)
    return models.score(model, test, keep=("customer_id", cs.LABEL)).select("customer_id", "opened", "score")


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, log loss) fitted on the training side; scores of the test side."""
    train, test = _preprocessed_sides(spark, tables_dir)
    model = fit_pair(train, models.boosted_trees(**BOOSTED_PARAMS))
    return models.score(model, test, keep=("customer_id", cs.LABEL)).select("customer_id", "opened", "score")


def _complete_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cs.complete_rows(_contacted_labelled(spark, tables_dir))
    return splits.stratified_split(rows)


def end_to_end_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessing and forest fitted as one estimator; scores of raw test rows."""
    sided = _complete_split(spark, tables_dir).persist()
    train = sided.filter(F.col("side") == "train")
    test = sided.filter(F.col("side") == "test")
    fitted = models.pipeline(models.forest(**FOREST_PARAMS)).fit(train)
    return models.score(fitted, test, keep=("customer_id", cs.LABEL)).select("customer_id", "opened", "score")


def _tuned(train: DataFrame) -> tuple[list[dict], PipelineModel]:
    """The results of the grid search on ``train``, and its best forest refitted on all of it."""
    folds = splits.stratified_folds(train.select("customer_id", cs.LABEL)).select("customer_id", "fold")
    with_folds = train.join(folds, "customer_id").persist()
    results = models.grid_search(with_folds)
    with_folds.unpersist()
    return results, fit_pair(train, models.candidate_forest(next(r for r in results if r["is_best"])))


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated AUC of 27 forest settings; the best is refitted on all training rows and saved."""
    sided = _complete_split(spark, tables_dir).persist()
    results, best = _tuned(sided.filter(F.col("side") == "train").drop("side"))
    sided.unpersist()
    save_pipeline(best, f"{_out(spark, tables_dir)}/models/tuned_forest")
    schema = "num_trees int, max_depth int, min_samples_split int, mean_cv_auc double, is_best boolean"
    return spark.createDataFrame(results, schema)


def model_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline forest, tuned forest and boosted trees on one split; test AUC of each."""
    sided = _complete_split(spark, tables_dir).persist()
    train = sided.filter(F.col("side") == "train").drop("side")
    test = sided.filter(F.col("side") == "test").drop("side")
    fitted = {
        "baseline_forest": fit_pair(train, models.forest(**FOREST_PARAMS)),
        "tuned_forest": _tuned(train)[1],
        "boosted_trees": fit_pair(train, models.boosted_trees(**BOOSTED_PARAMS)),
    }
    n_test = test.count()
    rows = []
    records = None
    for name, model in fitted.items():
        auc = auc_of(models.score(model, test, keep=("customer_id", cs.LABEL)))
        rows.append((name, n_test, auc))
        rec = run_log.make_run_record(spark, EXPERIMENT, uuid.uuid4().hex, f"{name}_benchmark", name, "{}", auc, None)
        records = rec if records is None else records.unionByName(rec)
    run_log.append_runs(spark, records, f"{lasting_work_dir(spark, tables_dir)}/run_log")
    sided.unpersist()
    return spark.createDataFrame(rows, "model string, test_rows bigint, roc_auc double")


def model_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save a fitted preprocessor and forest together, reload, and score with both."""
    rows = cs.complete_rows(_contacted_labelled(spark, tables_dir))
    model = fit_pair(rows, models.forest(**FOREST_PARAMS))
    path = path or f"{_out(spark, tables_dir)}/models/roundtrip"
    save_pipeline(model, path)
    loaded = load_pipeline(spark, path)
    before = models.score(model, rows, out="score_before")
    after = models.score(loaded, rows, out="score_after")
    return before.join(after, "customer_id").select("customer_id", "score_before", "score_after")

