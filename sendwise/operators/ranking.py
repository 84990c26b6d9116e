"""Exact global ranks, running totals and seeded selections without a single-task step.

Spark's ``Window.orderBy`` with no partition, and ``limit(k)`` for a k that
grows with the data, both funnel every row through one task.  The operators
here keep the work spread out:

* ``global_rank`` range-partitions on the full sort key, materialises the
  partitions with a reliable checkpoint so they cannot shift, counts each one,
  and adds the preceding partitions' counts to a local row index.  Only one
  number per partition reaches the driver.
* ``grouped_running_totals`` does the same for per-group running sums, for
  tables whose groups are few (for example one group per model).
* ``smallest_k_thresholds`` finds, per stratum, the k-th smallest row of a
  uniform key by counting rows per bucket of ``u``; only the bucket that holds
  the cut-off is ever sorted.  A selection
  is then a plain comparison with the threshold, evaluated where the data is.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwise.session import ensure_checkpoint_dir

_LOCAL_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _stage_ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``order``; tag rows with partition and index; checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    staged = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    return staged.checkpoint(eager=True)


def _prefix_array(counts: dict[int, int]) -> Column:
    offsets, acc = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(acc)
        acc += counts.get(pid, 0)
    if not offsets:
        return F.lit(0).cast("bigint")
    return F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank in the total order ``order`` (which must break all ties).

    The result is materialised (checkpointed), so later filters and
    aggregates over it do not recompute the sort.
    """
    staged = _stage_ranged(df, order, partitions)
    counts = {r["_pid"]: r["count"] for r in staged.groupBy("_pid").count().collect()}
    local = F.col("_rid").bitwiseAND(F.lit(_LOCAL_BITS))
    return staged.withColumn(rank_col, _prefix_array(counts) + local + 1).drop("_pid", "_rid")


def grouped_running_totals(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    value_cols: list[str],
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Per group, the 1-based position and inclusive running sums in ``order``.

    Meant for tables with few groups (one per model): one row per
    (partition, group) reaches the driver.  A group larger than a partition
    is spread over several tasks; none holds more than one partition.
    """
    staged = _stage_ranged(df, [F.col(g).asc_nulls_last() for g in group_cols] + order, partitions)
    agg = [F.count(F.lit(1)).alias("_n")] + [F.sum(v).alias(f"_s_{v}") for v in value_cols]
    totals = staged.groupBy("_pid", *group_cols).agg(*agg).orderBy("_pid").collect()
    running: dict[tuple, list] = {}
    rows = []
    for r in totals:
        g = tuple(r[c] for c in group_cols)
        acc = running.setdefault(g, [0] * (1 + len(value_cols)))
        rows.append((r["_pid"], *g, *acc))
        vals = [r["_n"]] + [r[f"_s_{v}"] or 0 for v in value_cols]
        running[g] = [a + b for a, b in zip(acc, vals)]
    spark = df.sparkSession
    off_schema = ["_pid", *group_cols, "_o_n", *[f"_o_{v}" for v in value_cols]]
    types = {f.name: f.dataType for f in staged.schema.fields}
    from pyspark.sql import types as T

    fields = [T.StructField("_pid", T.IntegerType())]
    fields += [T.StructField(g, types[g]) for g in group_cols]
    fields += [T.StructField("_o_n", T.LongType())]
    fields += [T.StructField(f"_o_{v}", types[v]) for v in value_cols]
    offsets = spark.createDataFrame(rows, T.StructType(fields)).select(*off_schema)
    w = Window.partitionBy("_pid", *group_cols).orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    joined = staged.join(F.broadcast(offsets), ["_pid", *group_cols], "inner")
    out = joined.withColumn(position_col, F.col("_o_n") + F.count(F.lit(1)).over(w))
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.col(f"_o_{v}") + F.sum(v).over(w))
    return out.drop("_pid", "_rid", "_o_n", *[f"_o_{v}" for v in value_cols])


Threshold = tuple[float, object] | str | None  # (u, key) of the last selected row, "all", or None


def smallest_k_thresholds(
    base: DataFrame,
    key: str,
    quotas: dict[Hashable, int] | Callable[[dict[Hashable, int]], dict[Hashable, int]],
    buckets: int = 4096,
) -> tuple[dict[Hashable, Threshold], dict[Hashable, int]]:
    """Per stratum ``_s``, the threshold (u, key) of the k-th smallest row by (``_u``, key).

    ``base`` has columns ``_s`` (stratum), ``_u`` (uniform in [0, 1)) and
    ``key``.  ``quotas`` is either a fixed mapping stratum -> k or a function
    of the per-stratum row counts (counted in the first pass, so a quota that
    depends on n costs no extra job).  Returns (thresholds, counts).

    The first pass counts rows per (stratum, bucket of u); map-side combining
    keeps the shuffle at one row per bucket and partition.  The second orders
    only the bucket with the cut-off, which holds about one row in ``buckets``.
    """
    bucket = F.floor(F.col("_u") * F.lit(float(buckets)))
    sizes: dict[Hashable, dict[int, int]] = {}
    for r in base.groupBy("_s", bucket.alias("_b")).count().collect():
        sizes.setdefault(r["_s"], {})[r["_b"]] = r["count"]
    counts = {s: sum(by_bucket.values()) for s, by_bucket in sizes.items()}
    thresholds: dict[Hashable, Threshold] = {}
    cuts = []
    for s, k in (quotas(counts) if callable(quotas) else quotas).items():
        if k <= 0 or s not in counts:
            thresholds[s] = None
        elif k >= counts[s]:
            thresholds[s] = "all"
        else:
            for b in sorted(sizes[s]):
                if k <= sizes[s][b]:
                    break
                k -= sizes[s][b]
            cuts.append((s, b, k))
    if cuts:
        place = F.row_number().over(Window.partitionBy("_s").orderBy("_u", key))
        wanted = [F.struct(F.lit(s), F.lit(b).cast("bigint")) for s, b, _ in cuts]
        k_of = F.create_map(*[F.lit(x) for s, _, k in cuts for x in (s, k)])
        last = base.where(F.struct("_s", bucket).isin(wanted)).withColumn("_place", place).where(F.col("_place") == k_of[F.col("_s")])
        thresholds |= {r["_s"]: (r["_u"], r[key]) for r in last.select("_s", "_u", key).collect()}
    return thresholds, counts


def selected(u: Column, key: Column, stratum: Column, thresholds: dict[Hashable, Threshold]) -> Column:
    """Boolean column: the row is among its stratum's k smallest by (u, key)."""
    out = F.lit(False)
    for s, t in thresholds.items():
        if t is None:
            continue
        if t == "all":
            hit = F.lit(True)
        else:
            tu, tk = t
            hit = (u < F.lit(tu)) | ((u == F.lit(tu)) & (key <= F.lit(tk)))
        out = F.when(stratum == F.lit(s), hit).otherwise(out)
    return out
