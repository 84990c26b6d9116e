"""Helpers that the corpus operators share: saved tables, connected components and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sendwise.session import ensure_checkpoint_dir, table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path in the session's checkpoint folder, which every executor can reach."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and return it read back.

    This cuts the lineage, so a lost executor costs a read and not the work before it.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


PART_BYTES = 2 << 20
MAP_BITS = 26
_BLOCK_BITS = 32_768
_BLOCK_VALUES = 1 << 17


def release_memory() -> None:
    """Return freed memory to the system: workers live on after a task, and Arrow and the C library would keep it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve a batch until each part is small or a single row, so that a task holds few results at a time."""
    if batch.num_rows > 1 and batch.nbytes > PART_BYTES:
        half = batch.num_rows // 2
        yield from in_parts(batch.slice(0, half))
        yield from in_parts(batch.slice(half))
    elif batch.num_rows:
        yield batch
        release_memory()


def by_batch(make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> Callable[[Iterator], Iterator]:
    """A ``mapInArrow`` function: ``make`` runs once per task and returns what maps each part of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            yield from map(each, in_parts(batch))

    return run


def bit_map(rows: DataFrame, hashes: Column, map_bits: int = MAP_BITS) -> Broadcast:
    """A bit map of 64-bit hashes by their lowest ``map_bits`` bits, of one size for any number of rows.

    Tasks use it to leave out what cannot match.  It never misses a hash, but may
    have others by chance, more of them the fuller it is.
    """
    # The functions count positions from 1, so that bit 0 of block 0 belongs to position 1.
    place = hashes.bitwiseAND(F.lit((1 << map_bits) - 1)) + 1
    blocks = rows.groupBy((F.bitmap_bucket_number(place) - 1).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((max(1, (1 << map_bits) // _BLOCK_BITS), min(1 << map_bits, _BLOCK_BITS) // 8), np.uint8)
    for row in blocks.toLocalIterator():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)[: out.shape[1]]
    return rows.sparkSession.sparkContext.broadcast(out.ravel())


def in_bit_map(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit values a bit map has."""
    found = np.zeros(len(values), bool)
    # A block at a time, so that the places take no more memory than the values.
    for at in range(0, len(values), _BLOCK_VALUES):
        place = values[at : at + _BLOCK_VALUES] & np.uint64(len(bits) * 8 - 1)
        found[at : at + _BLOCK_VALUES] = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
    return found


def possible_matches(df: DataFrame, hashes: Column, bits: Broadcast) -> DataFrame:
    """The rows whose hash a bit map has; only the hashes go to Python."""

    @F.arrow_udf(BooleanType())
    def known(values: pa.Array) -> pa.Array:
        return pa.array(in_bit_map(bits.value, values.to_numpy().view(np.uint64)))

    return df.where(known(hashes))


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that links a-b reach from each of n indices."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def components(links: DataFrame) -> DataFrame:
    """The connected component of every id that occurs in ``links(a, b)``.

    Returns ``id, component`` with the smallest id that links reach as component.
    Each pass moves every larger neighbour to the smallest known one, and then
    links the smaller neighbours to each other's smallest, until all components
    are stars.  The passes are joins and minimum aggregates on tables that are
    saved each time; their number grows with the logarithm of the longest path.
    """
    stars = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct(), "links"
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return stars.select(F.col("v").alias("id"), F.col("m").alias("component")).union(
                stars.select("m", "m").distinct()
            )
        before = state
        both = stars.union(stars.select("m", "v"))
        least = saved(both.groupBy("v").agg(F.least("v", F.min("m")).alias("low")), "least")
        larger = both.join(least, "v").where("m > v").select(F.col("m").alias("v"), F.col("low").alias("m"))
        larger = saved(larger.distinct(), "larger")
        least = saved(larger.groupBy("v").agg(F.min("m").alias("low")), "least")
        smaller = larger.join(least, "v").where("m > low").select(F.col("m").alias("v"), F.col("low").alias("m"))
        stars = saved(smaller.union(least).distinct(), "links")
