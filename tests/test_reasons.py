"""Reasons for the boosted trees' audience: equal to brute-force Shapley values and adding up to the log-odds."""

from __future__ import annotations

import itertools
import math

import pytest

from sendwise.operators import explain, models
from sendwise.plans import modeling, tables
from sendwise.sources import campaign as cs


@pytest.fixture(scope="module")
def boosted(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("boosted"))
    rows = cs.complete_rows(cs.sent_only(tables.campaign_curated(spark, small_dir))).repartition(1)
    model = modeling.fit_pair(rows, models.boosted_trees(rounds=4, max_depth=4, learning_rate=0.3))
    modeling.save_pipeline(model, f"{out}/models/boosted_trees")
    return out


def _expected(tree, x, known, at=0):
    """The tree's mean output when only the features ``known`` are, weighted by training rows."""
    node = tree[at]
    if node.left < 0:
        return node.value
    sides = [int(node.left), int(node.right)]
    if node.feature in known:
        return _expected(tree, x, known, sides[x[int(node.feature)] > node.thr[0]])
    covers = [tree[s].cover for s in sides]
    return sum(c * _expected(tree, x, known, s) for c, s in zip(covers, sides)) / sum(covers)


def test_reasons_equal_brute_force(spark, small_dir, boosted):
    got = modeling.audience_reasons(spark, small_dir, model_dir=boosted).toPandas()
    customers = cs.complete_rows(tables.campaign_curated(spark, small_dir), cs.NUMERIC_FEATURES)
    scores = models.score(modeling.load_pipeline(spark, f"{boosted}/models/boosted_trees"), customers).toPandas()
    best = scores.sort_values(["score", "customer_id"], ascending=[False, True]).head(math.floor(0.3 * len(scores)))
    assert set(got.customer_id) == set(best.customer_id) and len(got) == 7 * len(best)
    assert got.base_value.nunique() == 1
    for _, member in got.groupby("customer_id"):
        p = member.open_probability.iloc[0]
        assert member.contribution.sum() + member.base_value.iloc[0] == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
        ranked = sorted(zip(-member.contribution, member.feature, member.reason))
        assert [reason for *_, reason in ranked] == list(range(1, 8))

    model, names = modeling._model_and_names(spark, boosted, "boosted_trees")
    nodes = explain.read_forest_nodes(spark, explain.forest_path(model, f"{boosted}/models/boosted_trees"))
    nodes = explain.boosted_leaves(nodes, model.stages[-1].treeWeights)
    trees = [{int(r.id): r for r in part.itertuples(index=False)} for _, part in nodes.groupby("tree")]
    d, source_of = len(names), modeling._source_of(names)
    chosen = model.transform(customers.where(customers.customer_id.isin(best.customer_id.head(2).tolist())))
    for row in chosen.collect():
        x = [float(row[f"_f_{n}"]) for n in names]
        value = {s: sum(_expected(t, x, set(s)) for t in trees) for n in range(d + 1) for s in itertools.combinations(range(d), n)}
        want = dict.fromkeys(cs.FEATURES, 0.0)
        for s, v in value.items():
            for j in set(range(d)) - set(s):
                weight = math.factorial(len(s)) * math.factorial(d - len(s) - 1) / math.factorial(d)
                want[source_of[names[j]]] += weight * (value[tuple(sorted((*s, j)))] - v)
        member = got[got.customer_id == row.customer_id].set_index("feature").contribution
        assert member.to_dict() == pytest.approx(want, abs=1e-9)
