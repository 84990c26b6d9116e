"""Properties of the seeded splits: exact, disjoint, complete and layout-independent."""

from __future__ import annotations

from pyspark.sql import functions as F

from sendwise.operators import splits


def _ids(spark, n=2000):
    return spark.range(1, n + 1).withColumnRenamed("id", "customer_id").withColumn(
        "opened", (F.col("customer_id") % 3 == 0).cast("int")
    )


def test_holdout_exact_and_independent_of_partitioning(spark):
    df = _ids(spark)
    a = {r.customer_id for r in splits.holdout_split(df).filter("side = 'holdout'").collect()}
    b = {r.customer_id for r in splits.holdout_split(df.repartition(13)).filter("side = 'holdout'").collect()}
    assert a == b and len(a) == 400


def test_holdout_depends_on_seed(spark):
    df = _ids(spark)
    a = {r.customer_id for r in splits.holdout_split(df, seed=1).filter("side = 'holdout'").collect()}
    b = {r.customer_id for r in splits.holdout_split(df, seed=2).filter("side = 'holdout'").collect()}
    assert a != b


def test_stratified_quotas(spark):
    df = _ids(spark)
    out = splits.stratified_split(df).groupBy("opened", "side").count().collect()
    counts = {(r.opened, r.side): r["count"] for r in out}
    assert counts[(0, "test")] + counts[(1, "test")] == 400
    assert abs(counts[(1, "test")] - 400 * 666 / 2000) < 1


def test_shuffle_is_permutation(spark):
    df = _ids(spark, 500)
    pos = sorted(r.position for r in splits.shuffle_positions(df.repartition(7)).collect())
    assert pos == list(range(500))


def test_folds_balanced_within_class(spark):
    df = _ids(spark, 1003)
    out = splits.stratified_folds(df).groupBy("opened", "fold").count().collect()
    by_class: dict = {}
    for r in out:
        by_class.setdefault(r.opened, {})[r.fold] = r["count"]
    for folds in by_class.values():
        sizes = [folds.get(k, 0) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)
