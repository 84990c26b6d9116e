"""Near-duplicate embeddings by an exact similarity join over blocks of coordinates.

For unit vectors a cosine of ``c`` is a squared distance of ``2 - 2c``.  Vectors
are rotated and cut into blocks of coordinates, and every block gets a part of
the squared distance in proportion to its share of the variance.  Two close
vectors keep within that part in at least one block, so a range join in each
block finds every pair; the pairs found are then checked on the whole vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.llm.common import components, saved, smallest_linked
from sendwise.session import table_path

BLOCKS = 4
CELL_ROWS = 2048
BINS_PER_UNIT = 512
SAMPLE_ROWS = 10_000
_SLACK = 1e-6


def _unit(flat: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    vectors = flat.to_numpy().astype(np.float64).reshape(rows, -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _flat(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([c.flatten() for c in column.chunks])


def fit_rotation(vectors: DataFrame, blocks: int = BLOCKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The principal axes of a sample, where the blocks begin, and each block's share of the variance.

    The sample of ``SAMPLE_ROWS`` vectors decides only how fast the join is; any rotation gives the same pairs.
    """
    rows = vectors.select("vec").limit(SAMPLE_ROWS).toArrow().column("vec")
    sample = _unit(_flat(rows), len(rows))
    values, axes = np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1) if len(sample) > 1 else np.eye(sample.shape[1]))
    values, axes = np.maximum(values[::-1], 1e-9), axes[:, ::-1]
    starts = np.unique(np.linspace(0, len(values), min(blocks, len(values)) + 1).astype(int))
    shares = np.add.reduceat(values, starts[:-1])
    return axes, starts, shares / shares.sum()


def _compare(cosine: float, axes: np.ndarray, starts: np.ndarray, budgets: np.ndarray):
    """Compare the two cells of a group: links counted for each vector, and the smallest vector that links reach."""

    def links(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, first, second = (key[i].as_py() for i in (1, 2, 3))
        table = table.sort_by("id")
        ids, cells, copies = (table.column(c).to_numpy() for c in ("id", "cell", "copies"))
        unit = _unit(_flat(table.column("vec")), len(ids))
        turned = unit @ axes
        left, right = np.flatnonzero(cells == first), np.flatnonzero(cells == second)
        x, y = turned[left, starts[block] : starts[block + 1]], turned[right, starts[block] : starts[block + 1]]
        apart = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)
        i, j = np.nonzero(apart <= budgets[block] + _SLACK)
        a, b = left[i], right[j]
        if first == second:
            a, b = a[i < j], b[i < j]
        for at in range(block):  # a pair counts in the first block that finds it
            part = slice(starts[at], starts[at + 1])
            u, v = turned[a, part], turned[b, part]
            new = (u * u).sum(1) + (v * v).sum(1) - 2 * (u * v).sum(1) > budgets[at] + _SLACK
            a, b = a[new], b[new]
        near = np.zeros(len(a), bool)
        for at in range(0, len(a), 1 << 16):
            part = slice(at, at + (1 << 16))
            near[part] = np.einsum("ij,ij->i", unit[a[part]], unit[b[part]]) >= cosine
        a, b = a[near], b[near]
        n = np.zeros(len(ids), np.int64)
        np.add.at(n, a, copies[b])
        np.add.at(n, b, copies[a])
        root = smallest_linked(a, b, len(ids))
        some = n > 0
        return pa.table({"id": ids[some], "n": n[some], "root": ids[root[some]]})

    return links


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.93,
) -> DataFrame:
    """One row per vector with the number of vectors linked to it and its component.

    Vectors are linked when their labels are equal and their cosine is at least
    ``cosine``.  Null or zero vectors, vectors with a null or non-finite part
    and rows without a label link with nothing.  Equal vectors are compared
    once and counted as often as they occur.  All vectors that can link must
    have one length.

    In each block the rows of a label are cut into cells of about ``CELL_ROWS``
    along the block's first axis, and two cells are compared where they lie
    within the block's distance.  A group is two cells whatever the size of a
    label, and it returns a row per vector and not per pair.
    """
    part = F.col(vector_col)
    finite = F.forall(part, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(part, lambda v: v != 0) & F.col(label_col).isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.when(usable, F.transform(part, lambda v: v.cast("double") + 0.0)).alias("vec"),
        F.col(label_col).alias("label"),
    )
    classes = saved(
        rows.where("vec is not null").groupBy("label", "vec").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
        "vectors",
    )
    if classes.isEmpty():
        own = F.col("id")
        return rows.select(own.alias(id_col), F.lit(0).cast("bigint").alias("n_links"), own.alias("component_id"), F.lit(True).alias("kept"))

    axes, starts, shares = fit_rotation(classes)
    budgets = (2 - 2 * cosine) * shares
    leading = axes[:, starts[:-1]]

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                at = _unit(batch.column("vec").flatten(), batch.num_rows) @ leading
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(at))], [*batch.schema.names, "at"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    placed = classes.mapInArrow(place, f"{fields}, at array<double>").select(
        "label", F.col("first").alias("id"), "copies", "vec", F.posexplode("at").alias("block", "at")
    )
    placed = saved(placed.withColumn("bin", F.floor(F.col("at") * BINS_PER_UNIT)), "placed")

    along = Window.partitionBy("label", "block").orderBy("bin")
    bins = placed.groupBy("label", "block", "bin").count()
    bins = saved(bins.withColumn("before", F.sum("count").over(along) - F.col("count")), "bins")
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    celled = saved(
        placed.join(bins, ["label", "block", "bin"]).select(
            "label", "block", "id", "copies", "vec", "at",
            F.floor((F.col("before") + spread * F.col("count")) / CELL_ROWS).alias("cell"),
        ),
        "celled",
    )
    reach = F.element_at(F.array(*[F.lit(float(np.sqrt(b) + _SLACK)) for b in budgets]), F.col("block") + 1)
    cells = saved(celled.groupBy("label", "block", "cell").agg(F.min("at").alias("lo"), F.max("at").alias("hi")), "cells")
    later = cells.select("label", "block", F.col("cell").alias("second"), F.col("lo").alias("lo2"), F.col("hi").alias("hi2"))
    pairs = (
        cells.withColumnRenamed("cell", "first")
        .join(later, ["label", "block"])
        .where((F.col("first") <= F.col("second")) & (F.col("lo2") - F.col("hi") <= reach) & (F.col("lo") - F.col("hi2") <= reach))
        .select("label", "block", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("cell"))
    )
    found = saved(
        celled.join(saved(pairs, "pairs"), ["label", "block", "cell"])
        .select("label", "block", "first", "second", "cell", "id", "copies", "vec")
        .groupBy("label", "block", "first", "second")
        .applyInArrow(_compare(cosine, axes, starts, budgets), "id bigint, n bigint, root bigint"),
        "found",
    )
    reached = saved(components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))), "reached")
    linked = (
        classes.join(found.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("n")), "first", "left")
        .join(reached.withColumnRenamed("id", "first"), "first", "left")
        .select(
            "label", "vec",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    return (
        rows.join(saved(linked, "linked"), ["label", "vec"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings that share a label."""
    return near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
