"""Tree models on Spark ML: forests, boosted trees, pipelines, tuning and scoring."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.operators.preprocess import FEATURES_COL, ScaleEncode, fit_preprocessor
from sendwise.sources.campaign import FEATURES, LABEL, NUMERIC_FEATURES, require_all_columns

# Spark trees need a finite depth; "unlimited" depth maps to Spark's maximum.
UNLIMITED_DEPTH = 30
# Forest defaults: shallow trees with a few rows per leaf generalise best on
# the noisy open label (measured on held-out customers).
DEFAULT_FOREST_DEPTH = 6
DEFAULT_FOREST_MIN_ROWS = 5
FOREST_BINS = 64
# Every partition keeps its own statistics of all tree nodes, so deep forests fit fastest in few partitions.
FIT_PARTITION_ROWS = 50_000
# A forest keeps the draws of all its trees with every row, and a task works on a whole partition of them.
FOREST_PARTITION_ROWS = 500_000
# Deeper trees find a row's node faster when it is stored, which takes three times the memory.
STORED_NODES_DEPTH = 10
# A partition may hold this many rows before there are more partitions than cores.
MOST_PARTITION_ROWS = 1_000_000
# Spark's boosting has no L2 penalty on leaf values, so 100 rounds at rate 0.3
# overfit; a minimum child weight as a share of the data and row and feature
# subsampling regularise it instead, independently of the data size.
BOOSTED_MIN_WEIGHT_FRACTION = 0.08
BOOSTED_SUBSAMPLE = 0.7
BOOSTED_BINS = 128


def forest(
    num_trees: int = 100,
    max_depth: int | None = DEFAULT_FOREST_DEPTH,
    seed: int = 42,
    weight_col: str | None = None,
    min_instances_per_node: int = DEFAULT_FOREST_MIN_ROWS,
    label: str = LABEL,
) -> RandomForestClassifier:
    """Random forest with square-root feature subsets; depth None means the deepest that Spark grows."""
    if max_depth is not None and max_depth > UNLIMITED_DEPTH:
        raise ValueError(f"max_depth is {max_depth}; Spark grows trees to {UNLIMITED_DEPTH} levels at most")
    depth = UNLIMITED_DEPTH if max_depth is None else max_depth
    rf = RandomForestClassifier(
        featuresCol=FEATURES_COL,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        minInstancesPerNode=min_instances_per_node,
        maxBins=FOREST_BINS,
        seed=seed,
        cacheNodeIds=depth >= STORED_NODES_DEPTH,
    )
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def boosted_trees(
    rounds: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    seed: int = 42,
    label: str = LABEL,
    min_weight_fraction: float = BOOSTED_MIN_WEIGHT_FRACTION,
    subsample: float = BOOSTED_SUBSAMPLE,
) -> GBTClassifier:
    """Gradient-boosted trees with log loss, regularised by child weight and subsampling.

    Rows find their node from the root at each level; for one shallow tree at a
    time that takes less than to store every row's node.
    """
    return GBTClassifier(
        featuresCol=FEATURES_COL,
        labelCol=label,
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=learning_rate,
        lossType="logistic",
        minWeightFractionPerNode=min_weight_fraction,
        subsamplingRate=subsample,
        featureSubsetStrategy="sqrt",
        maxBins=BOOSTED_BINS,
        seed=seed,
        checkpointInterval=10,
    )


def fit_partitions(rows: int, cores: int) -> int:
    """In how many partitions boosted trees fit fastest: one for each core, fewer for few rows.

    Boosting runs a job for every level of every tree, and each job starts a task
    for every partition.
    """
    return max(1, min(math.ceil(rows / FIT_PARTITION_ROWS), max(cores, math.ceil(rows / MOST_PARTITION_ROWS))))


def bounded_partitions(rows: DataFrame, most: int = FOREST_PARTITION_ROWS) -> DataFrame:
    """``rows`` as they are, or dealt evenly to more partitions when one holds more than ``most`` of them."""
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    if max(sizes, default=0) <= most:
        return rows
    return rows.repartition(max(len(sizes), math.ceil(sum(sizes) / most)))


def min_split_to_min_instances(min_samples_split: int) -> int:
    """Nearest Spark setting for a minimum split size: ceil(m / 2) rows per child."""
    return int(math.ceil(min_samples_split / 2))


def balanced_weights(df: DataFrame, label: str = LABEL, weight_col: str = "weight") -> tuple[DataFrame, dict]:
    """Attach n / (2 * n_c) as a per-row weight; returns the frame and the weights."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    weights = {c: n / (2.0 * m) for c, m in counts.items()}
    w = F.lit(None).cast("double")
    for c, v in weights.items():
        w = F.when(F.col(label) == F.lit(c), F.lit(v)).otherwise(w)
    return df.withColumn(weight_col, w), weights


def pipeline(classifier, categories=None) -> Pipeline:
    """Preprocessing and a classifier as one estimator over raw columns."""
    return Pipeline(stages=[ScaleEncode(categories=categories), classifier])


def positive_probability(predictions: DataFrame, out: str = "score", numeric=NUMERIC_FEATURES) -> DataFrame:
    """P(label = 1) from a probability vector; null when a numeric feature is null.

    A model that was trained on label 0 alone knows no other class and gives 0.
    """
    complete = F.lit(True)
    for c in numeric:
        complete &= F.col(c).isNotNull()
    prob = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return predictions.withColumn(out, F.when(complete, prob))


def score(model: PipelineModel, df: DataFrame, out: str = "score", keep=("customer_id",)) -> DataFrame:
    """Check the feature columns, then attach the model's probability of opening.

    Fails before any work when a feature column is absent.  Only ``keep`` and
    the score are returned, so extra input columns stay out of the result.
    """
    require_all_columns(df.columns, FEATURES)
    scored = positive_probability(model.transform(df), out)
    return scored.select(*keep, out)


def auc_evaluator(label: str = LABEL) -> BinaryClassificationEvaluator:
    """Exact area under ROC (numBins=0 keeps every distinct score)."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label, metricName="areaUnderROC", numBins=0
    )


def grid_candidates(trees=(50, 100, 150), depths=(10, 20, None), min_splits=(5, 10, 15)) -> list[dict]:
    """Candidate settings in listed order (trees slowest, minimum split fastest)."""
    return [
        {"num_trees": t, "max_depth": UNLIMITED_DEPTH if d is None else d, "min_samples_split": m}
        for t in trees
        for d in depths
        for m in min_splits
    ]


def grid_search(
    train: DataFrame,
    fold_col: str = "fold",
    candidates: list[dict] | None = None,
    seed: int = 42,
    folds: int = 5,
    parallelism: int = 8,
) -> list[dict]:
    """Mean cross-validated AUC of every candidate, from one fit per candidate and fold.

    Each fold fits the preprocessor on its own training rows.  ``parallelism``
    forests are fitted at a time.  The best candidate has ``is_best``; ties go
    to the first one listed.
    """
    candidates = candidates or grid_candidates()
    aucs = [
        _fold_aucs(train.where(F.col(fold_col) != k), train.where(F.col(fold_col) == k), candidates, seed, parallelism)
        for k in range(folds)
    ]
    means = [sum(own) / folds for own in zip(*aucs, strict=True)]
    best = means.index(max(means))
    return [dict(c, mean_cv_auc=m, is_best=i == best) for i, (c, m) in enumerate(zip(candidates, means, strict=True))]


def candidate_forest(candidate: dict, seed: int = 42) -> RandomForestClassifier:
    """The forest that a candidate of the grid describes."""
    return forest(
        num_trees=candidate["num_trees"],
        max_depth=candidate["max_depth"],
        seed=seed,
        min_instances_per_node=min_split_to_min_instances(candidate["min_samples_split"]),
    )


def _fold_aucs(fit_rows: DataFrame, held: DataFrame, candidates: list[dict], seed: int, parallelism: int) -> list[float]:
    """AUC on ``held`` of every candidate fitted on ``fit_rows``, which are encoded once."""
    encode = fit_preprocessor(fit_rows).transformer()
    parts = math.ceil(fit_rows.count() / FIT_PARTITION_ROWS) or 1
    fit_rows, held = (encode.transform(d).select(FEATURES_COL, LABEL).repartition(parts).persist() for d in (fit_rows, held))
    evaluator = auc_evaluator()
    try:
        with ThreadPoolExecutor(parallelism) as pool:
            return list(pool.map(lambda c: evaluator.evaluate(candidate_forest(c, seed).fit(fit_rows).transform(held)), candidates))
    finally:
        fit_rows.unpersist()
        held.unpersist()
