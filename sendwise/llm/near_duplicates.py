"""Near-duplicate documents by DartMinHash signatures of five-word shingles.

A weighted set covers, for each element, the region below its weight.  Darts
thrown from hashes fall on the same points for every document; a coordinate of
the signature keeps the earliest dart that hits the document's regions.  Two
documents agree on a coordinate with the probability of their weighted Jaccard
similarity.  Documents that agree on a whole band of coordinates are compared
on all their shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.llm.common import bit_map, by_batch, components, documents, possible_matches, saved, smallest_linked

BANDS, ROWS = 32, 6
CELL_ROWS = 512
SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _throw(keys, low, width, weight, until, best_rank, best_dart) -> None:
    """Throw the darts of some regions up to a rank, and keep the earliest of each coordinate."""
    k = np.uint64(len(best_rank))
    rank = np.zeros(len(keys))
    draws = int(until * width.max()) + 3
    first = 0
    while len(keys):
        steps = np.arange(first + 1, first + draws + 1, dtype=np.uint64) * _STEP
        darts = mix(keys[:, None] + steps[None, :])
        gaps = -np.log(((darts >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        ranks = rank[:, None] + np.cumsum(gaps, axis=1) / width[:, None]
        place = mix(darts + _STEP)
        height = low[:, None] + width[:, None] * ((place >> np.uint64(40)).astype(np.float64) * 2.0**-24)
        hit = (ranks <= until) & (height < weight[:, None])
        ranks_hit, coordinate, dart = ranks[hit], (place[hit] & np.uint64(0xFFFFFFFF)) % k, darts[hit]
        order = np.argsort(-ranks_hit)
        earliest = np.full(len(best_rank), np.inf)
        names = np.zeros(len(best_rank), np.uint64)
        earliest[coordinate[order]] = ranks_hit[order]
        names[coordinate[order]] = dart[order]
        better = earliest < best_rank
        best_rank[better], best_dart[better] = earliest[better], names[better]
        more = ranks[:, -1] <= until
        keys, low, width, weight, rank = keys[more], low[more], width[more], weight[more], ranks[more, -1]
        first += draws


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The DartMinHash signature of a weighted set.

    ``elements`` are distinct 64-bit hashes and ``weights`` their positive
    weights.  The height of an element is cut at the powers of two, so that its
    darts do not depend on the weight that one document gives it.  Returns
    ``size`` 64-bit dart names; an empty set has none.
    """
    if not len(elements):
        return np.zeros(0, np.uint64)
    levels = np.maximum(np.ceil(np.log2(np.maximum(weights, 1.0))), 0).astype(int) + 1
    which = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, low)
    keys = mix(elements[which] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    until = size * (math.log(size) + 4) / float(weights.sum())
    while True:
        best_rank, best_dart = np.full(size, np.inf), np.zeros(size, np.uint64)
        for at in range(0, len(keys), _BLOCK):
            part = slice(at, at + _BLOCK)
            _throw(keys[part], low[part], width[part], weights[which[part]], until, best_rank, best_dart)
        if np.isfinite(best_rank).all():
            return best_dart
        until *= 2


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` lower-case words, and how often each occurs.

    A shorter text is one shingle; a text without words has none.
    """
    tokens = (text or "").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64), np.zeros(0)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    runs = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(0x100000001B3) + hashes[i : len(tokens) - size + 1 + i])
    found, counts = np.unique(runs, return_counts=True)
    return found, counts.astype(np.float64)


def _sketch_batches(weighted: bool):
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, sizes, bands, kept = [], [], [], []
        for text in batch.column(1).to_pylist():
            found, counts = shingles(text)
            weights = counts if weighted else np.ones(len(found))
            signature = dart_signature(found, weights, BANDS * ROWS)
            rows = signature.reshape(-1, ROWS)
            keys = np.arange(len(rows), dtype=np.uint64)
            for i in range(ROWS if len(rows) else 0):
                keys = mix(keys * np.uint64(0x100000001B3) + rows[:, i])
            digests.append(xxhash.xxh3_128_digest(found.tobytes() + weights.tobytes()))
            sizes.append(len(found))
            bands.append(keys.view(np.int64))
            kept.append((found >> np.uint64(32)).astype(np.uint32).view(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(digests, pa.binary()),
                pa.array(sizes, pa.int32()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(kept, pa.list_(pa.int32())),
            ],
            ["id", "digest", "size", "bands", "shingles"],
        )

    return lambda: each


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose shingle sets have the similarity or more."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("both", both)
        .where(F.col("both") >= similarity * (F.size("of_a") + F.size("of_b") - F.col("both")))
        .select("a", "b")
    )


def _compare(similarity: float):
    """Compare the shingle sets of a group, and link each document to the smallest one that new links reach."""

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        ids, parts, sets = table.column("id").to_numpy(), table.column("part").to_numpy(), table.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, place, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = counts > 1
        owner, place = owner[common[place]], (np.cumsum(common) - 1)[place[common[place]]]
        order = np.argsort(place)
        owner, place = owner[order], place[order]
        both = np.zeros((len(ids), len(ids)))
        for at in range(0, int(common.sum()), 4096):
            part = slice(*np.searchsorted(place, [at, at + 4096]))
            member = np.zeros((len(ids), 4096), np.float32)
            member[owner[part], place[part] - at] = 1
            both += member @ member.T
        alike = both >= similarity * (sizes[:, None] + sizes[None, :] - both)
        a, b = np.nonzero(np.triu(alike & (parts[:, None] != parts[None, :]), 1))
        root = smallest_linked(a, b, len(ids))
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return links


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    weighted: bool = False,
) -> DataFrame:
    """One row per document with the class of near duplicates that it belongs to.

    Documents are linked when the Jaccard similarity of their five-word
    shingles is at least ``similarity``; ``cluster_id`` is the smallest id that
    links reach, and ``kept`` marks that document.  With ``weighted``, darts
    weigh each shingle by how often it occurs when candidates are sought.

    Texts with equal shingles are handled as one.  Every member of a band's
    bucket is first compared with the bucket's smallest id.  Where a bucket
    then still holds several components, its members are compared in cells of
    about ``CELL_ROWS``, which return a row per document and not per pair.  A
    pair just at 0.8 meets in a bucket with a chance of 0.9999.

    Null and empty texts have no shingles and are classes of their own.  Ids
    must be unique and not null; other columns are ignored.
    """
    sketches = saved(
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
            by_batch(_sketch_batches(weighted)),
            "id bigint, digest binary, size int, bands array<bigint>, shingles array<int>",
        ),
        "sketches",
    )
    equal = saved(sketches.where("size > 0").groupBy("digest").agg(F.min("id").alias("first")), "equal")
    firsts = sketches.join(equal.select(F.col("first").alias("id")), "id", "left_semi")
    banded = firsts.select("id", "size", F.explode("bands").alias("band"))
    centres = (
        banded.groupBy("band")
        .agg(F.min(F.struct("id", "size")).alias("c"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", F.col("c.id").alias("centre"), F.col("c.size").alias("centre_size"), "n")
    )
    centres = saved(centres, "centres")
    # Most buckets have one member, so their rows stay out of the join.
    members = saved(possible_matches(banded, F.col("band"), bit_map(centres, F.col("band"))).join(centres, "band"), "members")
    # Most documents share no bucket, so their sets stay out of the joins.
    shared = bit_map(members, F.xxhash64("id"))
    sets = saved(possible_matches(sketches, F.xxhash64("id"), shared).select("id", "shingles"), "sets")
    close = lambda x, y: F.least(x, y) >= similarity * F.greatest(x, y)
    tried = members.where((F.col("id") != F.col("centre")) & close(F.col("size"), F.col("centre_size")))
    links = saved(
        _alike(tried.select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), sets, similarity),
        "links",
    )
    reached = saved(components(links), "reached")

    main = reached.select(F.col("id").alias("centre"), F.col("component").alias("main"))
    labelled = saved(
        members.where("n > 2")
        .join(reached, "id", "left")
        .join(main, "centre", "left")
        .select("band", "id", "n", F.coalesce("component", "id").alias("part"), F.coalesce("main", "centre").alias("main")),
        "labelled",
    )
    split = saved(labelled.where("part <> main").select("band").distinct(), "split")
    cells = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    celled = (
        labelled.join(split, "band", "left_semi")
        .withColumn("cell", F.pmod(F.xxhash64("id"), cells).cast("int"))
        .select("band", "id", "part", "cell", F.explode(F.sequence(F.lit(0), cells - 1)).alias("other"))
        .join(sets, "id")
        .select("band", F.least("cell", "other").alias("first"), F.greatest("cell", "other").alias("second"), "id", "part", "shingles")
    )
    more = saved(celled.groupBy("band", "first", "second").applyInArrow(_compare(similarity), "a bigint, b bigint"), "more")
    if not more.isEmpty():
        reached = saved(components(links.union(more)), "reached")

    return (
        sketches.select("id", "digest")
        .join(equal, "digest", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(reached.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias(id_col), F.coalesce("component", "first").alias("cluster_id"))
        .withColumn("kept", F.col(id_col) == F.col("cluster_id"))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(documents(spark, tables_dir))
