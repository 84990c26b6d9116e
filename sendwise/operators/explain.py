"""Explanations of fitted trees: impurity importances and exact TreeSHAP values.

TreeSHAP here is path-dependent (no background data).  A leaf is reached when
every feature on its path lies in one interval.  When only the features in S
are known, the leaf's expected output is v * prod(o_j for j in S) * prod(z_j
for j not in S), where o_j is 1 when the row's value lies in the interval and
z_j is the share of training rows that follow the path at the splits on j.  The
coefficients of prod_j (z_j + o_j t) sum these products by the size of S, which
gives each feature's Shapley value without listing the sets.

Rows meet one tree at a time inside ``mapInPandas``.  Rows that satisfy the same
intervals of a leaf share its values, so these are worked out once.  Only the
trees (bounded by the model's size, not the data's) go to the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pairs of a row and a leaf that are worked on at a time.
BLOCK_CELLS = 1 << 18


def importances(rf_model, names: list[str], source_of: dict[str, str]) -> list[tuple[str, str, float, int]]:
    """(feature, source_column, importance, rank) sorted largest first, ties by name."""
    vec = rf_model.featureImportances.toArray()
    rows = sorted(zip(names, (float(x) for x in vec)), key=lambda r: (-r[1], r[0]))
    return [(f, source_of[f], imp, i + 1) for i, (f, imp) in enumerate(rows)]


def read_forest_nodes(spark: SparkSession, forest_path: str) -> pd.DataFrame:
    """Node table of a saved forest (one row per node, with its tree id)."""
    data = f"{forest_path.rstrip('/')}/data"
    df = spark.read.parquet(data).selectExpr(
        "treeID AS tree",
        "nodeData.id AS id",
        "nodeData.prediction AS prediction",
        "nodeData.impurityStats AS stats",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "nodeData.split.leftCategoriesOrThreshold AS thr",
    )
    return df.toPandas()


def forest_path(model: PipelineModel, pipeline_path: str) -> str:
    """Where the last stage of a pipeline lies that was saved at ``pipeline_path``."""
    last = len(model.stages) - 1
    folder = f"{pipeline_path.rstrip('/')}/stages"
    return PipelineSharedReadWrite.getStagePath(model.stages[last].uid, last, last + 1, folder)


def boosted_leaves(nodes: pd.DataFrame, tree_weights: list[float]) -> pd.DataFrame:
    """Nodes of boosted trees with ``cover``, the training rows, and ``value``, what a leaf adds to the log-odds.

    The probability is 1 / (1 + exp(-2 m)) for the weighted sum m of the trees'
    predictions, so a leaf adds twice its weighted prediction.
    """
    weights = nodes["tree"].map(dict(enumerate(tree_weights)))
    return nodes.assign(cover=[float(s[0]) for s in nodes["stats"]], value=2 * weights * nodes["prediction"])


def forest_leaves(nodes: pd.DataFrame, n_trees: int) -> pd.DataFrame:
    """Nodes of a forest with ``cover``, the training rows, and ``value``, what a leaf adds to the probability."""
    cover = np.array([float(np.sum(s)) for s in nodes["stats"]])
    ones = np.array([float(s[1]) if len(s) > 1 else 0.0 for s in nodes["stats"]])
    return nodes.assign(cover=cover, value=np.divide(ones, cover, out=np.zeros(len(nodes)), where=cover > 0) / n_trees)


def tree_arrays(nodes: pd.DataFrame) -> tuple[list[dict], float]:
    """Per tree, its leaves as padded arrays; and the base value of all trees.

    For each leaf and each feature on its path: the ``feature``, its interval
    ``low < value <= high`` and the ``share`` of training rows that follow the
    path at its splits.  Sums of ``value`` over trees give the model's output.
    Padding has feature -1, an endless interval and share 1, and so no effect.
    """
    trees, base = [], 0.0
    for _, tree in nodes.groupby("tree"):
        by_id = {int(r.id): r for r in tree.itertuples(index=False)}
        cover = {i: r.cover for i, r in by_id.items()}
        leaves, stack = [], [(0, {})]
        while stack:
            at, path = stack.pop()
            node = by_id[at]
            if node.left < 0:
                leaves.append((node.value, path))
                continue
            feature, split = int(node.feature), float(node.thr[0])
            low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, interval in ((int(node.left), (low, min(high, split))), (int(node.right), (max(low, split), high))):
                followed = cover[child] / cover[at] if cover[at] > 0 else 0.0
                stack.append((child, path | {feature: (*interval, share * followed)}))
        shape = len(leaves), max(1, *(len(path) for _, path in leaves))
        arrays = {
            "feature": np.full(shape, -1), "low": np.full(shape, -np.inf), "high": np.full(shape, np.inf),
            "share": np.ones(shape), "value": np.array([value for value, _ in leaves]),
        }
        for i, (_, path) in enumerate(leaves):
            for k, (feature, (low, high, share)) in enumerate(path.items()):
                arrays["feature"][i, k], arrays["low"][i, k], arrays["high"][i, k], arrays["share"][i, k] = feature, low, high, share
        base += float(arrays["value"] @ arrays["share"].prod(axis=1))
        trees.append(arrays)
    return trees, base


def leaf_contributions(inside: np.ndarray, share: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Shapley value of every feature on a leaf's path, for pairs of a leaf and the intervals that a row satisfies."""
    n, k = share.shape
    weights = np.array([math.factorial(s) * math.factorial(k - 1 - s) / math.factorial(k) for s in range(k)])
    out = np.empty((n, k))
    for i in range(k):
        sums = np.zeros((n, k))
        sums[:, 0] = 1.0
        for j in range(k):
            if j != i:
                larger = sums[:, :-1] * inside[:, j, None]
                sums *= share[:, j, None]
                sums[:, 1:] += larger
        out[:, i] = value * (inside[:, i] - share[:, i]) * (sums @ weights)
    return out


def shap_values(rows: np.ndarray, trees: list[dict], n_features: int) -> np.ndarray:
    """Contributions (rows x features), tree by tree and in blocks of bounded size."""
    out = np.zeros((len(rows), n_features))
    for tree in trees:
        n_leaves, k = tree["feature"].shape
        leaves, bits = np.arange(n_leaves), np.arange(k)
        step = max(1, BLOCK_CELLS // n_leaves)
        for start in range(0, len(rows), step):
            block = rows[start : start + step]
            code = np.broadcast_to(leaves << k, (len(block), n_leaves)).copy()
            for j in range(k):
                x = block[:, tree["feature"][:, j]]
                code |= ((x > tree["low"][:, j]) & (x <= tree["high"][:, j])).astype(np.int64) << j
            found, distinct = pd.factorize(code.ravel())
            leaf, inside = distinct >> k, (distinct[:, None] >> bits & 1).astype(float)
            each = leaf_contributions(inside, tree["share"][leaf], tree["value"][leaf])
            by_feature = np.zeros((len(distinct), n_features + 1))
            by_feature[np.arange(len(distinct))[:, None], tree["feature"][leaf]] = each
            out[start : start + step] += by_feature[found, :n_features].reshape(len(block), n_leaves, n_features).sum(axis=1)
    return out


SHAP_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("contribution", T.DoubleType()),
        T.StructField("base_value", T.DoubleType()),
    ]
)


def shapley_contributions(encoded: DataFrame, names: list[str], trees: list[dict], base: float, key: str = "customer_id") -> DataFrame:
    """Long table (key, feature, value, contribution, base_value) for every row of ``encoded``.

    ``encoded`` holds the key and the encoded features named in ``names``.
    """
    names = list(names)

    def explain(batches):
        for rows in batches:
            values = rows[names].to_numpy(dtype=float)
            yield pd.DataFrame(
                {
                    "customer_id": np.repeat(rows[key].to_numpy(), len(names)),
                    "feature": np.tile(np.array(names, dtype=object), len(rows)),
                    "value": values.reshape(-1),
                    "contribution": shap_values(values, trees, len(names)).reshape(-1),
                    "base_value": np.full(values.size, base),
                }
            )

    _ship_by_value()
    return encoded.select(key, *names).mapInPandas(explain, SHAP_SCHEMA)


def ranked_reasons(encoded: DataFrame, source_of: dict[str, str], trees: list[dict], base: float, keep: list[str]) -> DataFrame:
    """For each row, one row per source column: ``feature, contribution, reason, base_value`` besides ``keep``.

    ``encoded`` holds the encoded features that ``source_of`` maps to their
    source columns, in the model's order.  ``reason`` counts from 1, the largest
    contribution first and equal ones by name.
    """
    names, columns = list(source_of), sorted(set(source_of.values()))
    place = np.array([columns.index(source_of[n]) for n in names])

    def explain(batches):
        for rows in batches:
            each = shap_values(rows[names].to_numpy(dtype=float), trees, len(names))
            summed = np.stack([each[:, place == i].sum(axis=1) for i in range(len(columns))], axis=1)
            yield rows[keep].assign(contributions=list(summed))

    _ship_by_value()
    schema = T.StructType([*encoded.select(*keep).schema, T.StructField("contributions", T.ArrayType(T.DoubleType()))])
    told = encoded.select(*keep, *names).mapInPandas(explain, schema)
    reasons = F.array(*[F.struct((-F.col("contributions")[i]).alias("against"), F.lit(c).alias("feature")) for i, c in enumerate(columns)])
    return told.select(*keep, F.posexplode(F.array_sort(reasons)).alias("place", "found")).select(
        *keep, "found.feature", (-F.col("found.against")).alias("contribution"), (F.col("place") + 1).alias("reason"), F.lit(base).alias("base_value")
    )


def _ship_by_value() -> None:
    """Serialise this module's functions by value, so executors need not install the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
