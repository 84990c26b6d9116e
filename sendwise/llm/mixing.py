"""Mixing sources to target weights, as spans of documents.

The words of each source are packed into blocks of one length.  Each time round,
a pseudorandom permutation gives every block of a source its slot in the mix, and
the source fills as many slots as its target asks for.  Another permutation deals
the slots of all sources to the output shards.  A block finds its slots by itself,
so nothing but the table of sources is held in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.llm.common import documents, saved
from sendwise.llm.near_duplicates import mix

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_BLOCKS = 16_384
MAX_REPEATS = 3
_GROUP_ROWS = 2_000


def targets(sizes: dict[str | None, int], weights: list[float], most: float = MAX_REPEATS) -> dict[str | None, float]:
    """Share all words among sources by weight, none above ``most`` times its own size.

    Sources are taken by code point with null last, and weights repeat in that
    order.  What a source cannot take is shared again among the others.
    """
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, free, left = {}, order, float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > most * sizes[s]]
        for s in full or free:
            out[s] = most * float(sizes[s]) if full else left * weight[s] / total
        left -= sum(out[s] for s in full)
        free = [s for s in free if s not in out] if full else []
    return {s: out[s] for s in order}


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, back: bool = False) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1`` for every key, or with ``back`` its inverse.

    Four Feistel rounds permute the next even power of two; an index that lands
    beyond ``size`` goes through them again.
    """
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), np.uint64(1))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        a, b = out[todo] >> half[todo], out[todo] & low[todo]
        if back:
            a, b = b, a
        for turn in reversed(range(4)) if back else range(4):
            a, b = b, a ^ (mix(b + key[todo] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) & low[todo])
        if back:
            a, b = b, a
        out[todo] = (a << half[todo]) | b
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def place_in_sources(docs: DataFrame) -> DataFrame:
    """Add ``first``, the words of a source before each document, to rows ``doc_id, source, size``.

    Rows are dealt into groups by a hash, so a source that owns many rows is
    summed in parts.
    """
    groups = max(1, math.ceil(docs.count() / _GROUP_ROWS))
    docs = docs.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    sums = docs.groupBy("source", "group").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = saved(sums.select("source", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")), "sums")
    within = Window.partitionBy("source", "group").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.withColumn("first", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .alias("d")
        .join(sums.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.group") == F.col("s.group")))
        .select("doc_id", "d.source", "size", (F.col("first") + F.col("before")).alias("first"))
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = BLOCK_WORDS,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that sources have the shares that ``weights`` ask for.

    Returns two tables.  ``sizes`` has a row per document: ``doc_id, size,
    source_size, target`` in words.  ``spans`` has a row for each part of a
    document that the mix takes: ``doc_id, shard, slot, time_round, start,
    n_words``; a part that is taken again has a new ``time_round``.

    A null text has no words and is never taken; a null source is a source.
    Ids must be unique; other columns are ignored.  Equal input gives the equal
    mix.  The table of sources must fit on the driver: it has a row per source.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = saved(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(source_col).cast("string").alias("source"), words.alias("size")), "sizes")
    size_of = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    goal = targets(size_of, weights)
    names = list(goal)
    has = np.array([-(-size_of[s] // block_words) for s in names], np.int64)
    takes = np.array([round(goal[s] * n / size_of[s]) if n else 0 for s, n in zip(names, has, strict=True)], np.int64)
    total, earlier = int(takes.sum()), np.cumsum(takes) - takes
    numbers = spark.createDataFrame(
        [(s, i, size_of[s], goal[s], int(has[i]), int(takes[i]), int(earlier[i])) for i, s in enumerate(names)],
        "source string, number int, source_size bigint, target double, blocks bigint, takes bigint, earlier bigint",
    )

    @F.pandas_udf("bigint")
    def slot_of(number: pd.Series, time_round: pd.Series, block: pd.Series, blocks: pd.Series) -> pd.Series:
        keys = mix(number.to_numpy().astype(np.uint64) * np.uint64(1 << 20) + time_round.to_numpy().astype(np.uint64) + np.uint64(seed))
        return time_round * blocks + permuted(block.to_numpy(), blocks.to_numpy(), keys, back=True)

    @F.pandas_udf("int")
    def shard_of(slot: pd.Series) -> pd.Series:
        place = permuted(slot.to_numpy(), np.full(len(slot), total), np.full(len(slot), seed, np.uint64))
        return pd.Series(place // SHARD_BLOCKS)

    known = F.broadcast(numbers)
    placed = place_in_sources(sized.where("size > 0"))
    placed = placed.join(known.where("takes > 0"), placed["source"].eqNullSafe(known["source"]))
    placed = placed.select("doc_id", "number", "size", "first", "blocks", "takes", "earlier")
    last = F.floor((F.col("first") + F.col("size") - 1) / block_words)
    parts = (
        placed.select("*", F.explode(F.sequence(F.floor(F.col("first") / block_words), last)).alias("block"))
        .withColumn("start", F.greatest(F.col("block") * block_words - F.col("first"), F.lit(0)))
        .withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("first"), F.col("size")) - F.col("start"))
    )
    spans = (
        parts.withColumn("time_round", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("takes") - 1) / F.col("blocks")))))
        .withColumn("slot", slot_of("number", "time_round", "block", "blocks"))
        .where("slot < takes")
        .withColumn("shard", shard_of(F.col("earlier") + F.col("slot")))
        .select("doc_id", "shard", "slot", "time_round", "start", "n_words")
    )
    sizes = sized.join(known, sized["source"].eqNullSafe(known["source"])).select("doc_id", "size", "source_size", "target")
    return sizes, spans


def mixed_texts(docs: DataFrame, weights: list[float], id_col: str = "doc_id") -> DataFrame:
    """The texts of the mix: each unbroken passage that it takes from a document, once for every time round.

    Passages that were apart stay apart, as rows of their own.  Columns stay as
    they are, with ``n_chars`` counted anew.  Documents from which nothing is
    taken are left out; words keep the white space after them.  ``id_col`` must
    be unique and not null.
    """
    spans = mix_sources(docs, weights, id_col)[1]
    earlier = Window.partitionBy("doc_id", "time_round").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    left_out = F.col("start") - F.coalesce(F.sum("n_words").over(earlier), F.lit(0))
    passages = spans.withColumn("left_out", left_out).groupBy("doc_id", "time_round", "left_out")
    passages = passages.agg(F.min("start").alias("start"), F.sum("n_words").alias("n_words"))
    taken = passages.groupBy(F.col("doc_id").alias(id_col)).agg(F.collect_list(F.struct("start", "n_words")).alias("passages"))
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    cut = lambda words: F.transform(
        "passages", lambda p: F.array_join(F.slice(words, (p["start"] + 1).cast("int"), p["n_words"].cast("int")), "")
    )
    texts = docs.join(taken, id_col).withColumn("text", F.explode(F.transform(F.array(pieces), cut)[0]))
    return texts.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes, with repeats."""
    sizes, spans = mix_sources(documents(spark, tables_dir), [1, 2, 3])
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("bigint"))
