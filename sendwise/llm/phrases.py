"""Collocations: phrases whose words stand together far more often than by chance.

The corpus is cut into shards.  A phrase that is frequent overall is frequent in
at least one shard by that shard's share of the words, so each shard is mined
completely at this lowered support.  Elsewhere a phrase stays below the support
of the shard, which bounds how often it can occur in all; what the shards find and
this bound admits is then counted exactly, length by length, in all of them.

Between the passes the sets of candidates and of frequent phrases travel as bit
maps of a fixed size.  A wrong hit there costs a count more, never a result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.llm.common import MAP_BITS, bit_map, documents, in_bit_map, release_memory, saved
from sendwise.llm.near_duplicates import mix

MIN_COUNT = 100
MAX_WORDS = 5
SHARD_WORDS = 1_500_000
UNKNOWN_LANGUAGE = "und"
_BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
_STEP = 1 << 17


def phrase_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A to Z in lower case; ``.`` stands for the punctuation and line breaks between them."""
    return text.lower().translate(_BREAKS).replace(_BREAK, b" . ").split()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each language and join its documents to shards of about ``SHARD_WORDS`` words."""

    def new() -> tuple[defaultdict, list, list]:
        numbers = defaultdict(count().__next__)
        numbers[_BREAK]
        return numbers, [np.zeros(1, np.uint32)], [0]

    def record(lang: str, numbers: dict, parts: list, size: list) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        hashes = np.array([xxhash.xxh3_64_intdigest(w, seed=xxhash.xxh32_intdigest(lang)) for w in numbers], np.uint64)
        names = pa.array([list(numbers)], pa.list_(pa.binary()))
        columns = [pa.array([lang]), pa.array([int((ids != 0).sum())]), pa.array([ids.tobytes()]), pa.array([hashes.tobytes()]), names]
        return pa.RecordBatch.from_arrays(columns, ["lang", "n_words", "ids", "hashes", "names"])

    open_shards = defaultdict(new)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            numbers, parts, size = open_shards[lang]
            words = phrase_words(text.as_py())
            parts += [np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)), np.zeros(1, np.uint32)]
            size[0] += len(words)
            if size[0] >= SHARD_WORDS:
                yield record(lang, *open_shards.pop(lang))
    for lang, shard in open_shards.items():
        yield record(lang, *shard)


def _runs(ids: np.ndarray, hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length the hashes of all runs of so many words; runs over a break are not told apart here."""
    words = hashes[ids]
    run = words.copy()
    yield 1, run
    for size in range(2, longest + 1):
        run = run[:-1]
        for at in range(0, len(run), _STEP):
            part = slice(at, at + _STEP)
            run[part] = mix(run[part] * np.uint64(0x100000001B3) + words[size - 1 :][part])
        yield size, run


def _inside(ids: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words contain no break."""
    after = np.cumsum(ids == 0, dtype=np.int32)
    return (after[size - 1 :] == after[: len(ids) - size + 1]) & (ids[: len(ids) - size + 1] != 0)


def _each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        for i in range(batch.num_rows):
            ids, hashes = (np.frombuffer(columns[c][i].as_buffer(), t) for c, t in (("ids", np.uint32), ("hashes", np.uint64)))
            yield {k: c[i] for k, c in columns.items()}, ids, hashes
            release_memory()


def _mined(longest: int):
    """The words and phrases that reach a shard's own support, and by how much of what is missing overall they do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, hashes in _each_shard(batches):
            support, missing, alive = row["support"].as_py(), row["missing"].as_py(), ids != 0
            for size, run in _runs(ids, hashes, longest):
                if size > 1:
                    alive = alive[:-1] & alive[1:]
                # An eighth of the hashes at a time takes an eighth of the memory.
                for part in range(8):
                    at = np.flatnonzero(alive & (run >> np.uint64(61) == part))
                    names, which, counts = np.unique(run[at], return_inverse=True, return_counts=True)
                    alive[at] = counts[which] >= support
                    reached = counts >= support
                    over = (counts[reached] - support + 1) / missing
                    yield pa.RecordBatch.from_arrays([pa.array(names[reached].view(np.int64)), pa.array(over)], ["hash", "over"])

    return run


def _counted_words(candidates: Broadcast):
    """How often each shard has the candidates among its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, hashes in _each_shard(batches):
            counts = np.bincount(ids, minlength=len(hashes))
            known = np.flatnonzero(in_bit_map(candidates.value, hashes))
            known = known[known > 0]
            words = row["names"].values.take(pa.array(known)).to_pylist()
            said = pa.array([w.decode("utf-8", "replace") for w in words], pa.string())
            lang = pa.array([row["lang"].as_py()] * len(known), pa.string())
            columns = [pa.array(hashes[known].view(np.int64)), pa.array(counts[known]), lang, said]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "n", "lang", "phrase"])

    return run


def _counted(size: int, candidates: Broadcast, shorter: Broadcast):
    """How often each shard has the candidates of one length whose shorter parts are frequent.

    Each comes with the hashes of its ``head``, all words but the last, and of its ``last`` word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, hashes in _each_shard(batches):
            if len(ids) <= size:
                continue
            at = _inside(ids, size)
            for length, run in _runs(ids, hashes, size):
                if length == size - 1:
                    known = in_bit_map(shorter.value, run)
                    at = np.flatnonzero(at & known[:-1] & known[1:])
                    heads = run[at]
            kept = in_bit_map(candidates.value, run[at])
            at, heads = at[kept], heads[kept]
            names, first, counts = np.unique(run[at], return_index=True, return_counts=True)
            columns = [names, heads[first], hashes[ids[at[first] + size - 1]]]
            arrays = [pa.array(c.view(np.int64)) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts)], ["hash", "head", "last", "n"])

    return run


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    longest: int = MAX_WORDS,
    text_col: str = "text",
    lang_col: str = "lang",
    map_bits: int = MAP_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Count the words and phrases that occur ``min_count`` times or more in a language.

    Returns ``phrases`` with ``lang, size, phrase, n`` for phrases of 1 to
    ``longest`` words, and ``languages`` with ``lang, n``, all word occurrences.
    Phrases don't reach over punctuation or line breaks; overlapping
    occurrences all count.  A null text is empty and a null language ``und``;
    repeated rows count as often as they occur, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    schema = "lang string, n_words bigint, ids binary, hashes binary, names array<binary>"
    shards = saved(texts.mapInArrow(_shards, schema), "shards")
    languages = saved(shards.groupBy("lang").agg(F.sum("n_words").alias("n")), "languages")
    share = F.greatest(F.ceil(F.lit(min_count) * F.col("n_words") / F.greatest("n", F.lit(1))).cast("bigint"), F.lit(1))
    # A phrase that no shard finds occurs at most one time less in each than its support there.
    missing = shards.select("lang", "n_words").join(languages, "lang").groupBy("lang").agg((min_count - F.sum(share - 1)).alias("missing"))
    # As a saved table it is known to be small, so the shards stay where they are.
    bounds = saved(languages.join(missing, "lang"), "bounds")
    supported = shards.join(bounds, "lang").select("ids", "hashes", share.alias("support"), "missing")
    reached = supported.mapInArrow(_mined(longest), "hash bigint, over double").groupBy("hash").agg(F.sum("over").alias("over"))
    candidates = bit_map(reached.where("over > 0.999999"), F.col("hash"), map_bits)
    words = shards.select("lang", "ids", "hashes", "names").mapInArrow(_counted_words(candidates), "hash bigint, n bigint, lang string, phrase string")
    words = words.groupBy("hash").agg(F.sum("n").alias("n"), F.any_value("lang").alias("lang"), F.any_value("phrase").alias("phrase"))
    words = saved(words.where(F.col("n") >= min_count).select("hash", "n", "lang", F.lit(1).alias("size"), "phrase"), "frequent")
    levels, ids = [words], shards.select("ids", "hashes")
    last = words.select(F.col("hash").alias("last"), F.col("phrase").alias("last_word"))
    for size in range(2, longest + 1):
        shorter = bit_map(levels[-1], F.col("hash"), map_bits)
        counts = ids.mapInArrow(_counted(size, candidates, shorter), "hash bigint, head bigint, last bigint, n bigint")
        found = counts.groupBy("hash").agg(F.sum("n").alias("n"), F.any_value("head").alias("head"), F.any_value("last").alias("last"))
        heads = levels[-1].select(F.col("hash").alias("head"), "lang", F.col("phrase").alias("first_words"))
        spelled = found.where(F.col("n") >= min_count).join(heads, "head").join(last, "last")
        phrase = F.concat_ws(" ", "first_words", "last_word").alias("phrase")
        levels.append(saved(spelled.select("hash", "n", "lang", F.lit(size).alias("size"), phrase), "frequent"))
        shorter.unpersist()
    candidates.unpersist()
    return reduce(DataFrame.union, levels).select("lang", "size", "phrase", "n"), languages


def collocations(phrases: DataFrame, languages: DataFrame) -> DataFrame:
    """Score phrases by how much more often their parts stand together than chance has it.

    A phrase of ``a`` occurrences that is cut into parts with ``l`` and ``r``
    occurrences scores ``floor(1000 * a * n / (l * r))``; its lowest cut counts,
    of equal ones the first.  Phrases that a longer one contains just as often
    are left out.  Returns ``lang, phrase, a, l, r, n, score``.
    """
    long = phrases.where("size > 1").withColumn("words", F.split("phrase", " ", -1))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    inner = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    covered = long.where("size > 2").select("lang", inner.alias("phrase"), F.col("n").alias("a")).groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    cuts = (
        long.join(covered, ["lang", "phrase"], "left")
        .where("most is null or most < n")
        .select("lang", "phrase", "size", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
        .withColumn("left", part(F.lit(1), F.col("cut")))
        .withColumn("right", part(F.col("cut") + 1, F.col("size") - F.col("cut")))
    )
    counts = phrases.select("lang", "phrase", "n")
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(15,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(languages, "lang")
        .withColumn("score", score.cast("bigint"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
        .select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    )


def document_phrases(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    found = collocations(*count_phrases(documents(spark, tables_dir)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
