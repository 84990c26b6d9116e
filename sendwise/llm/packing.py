"""Packing tokenised documents into sequences of one length, shortest pack first.

Only the histogram of piece lengths is packed.  Lengths are placed from the
longest to the shortest, each into the packs with most room, and packs of equal
content are kept as one pattern with a count.  Pieces then find their place in
a pattern by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.llm.common import documents, in_parts, saved
from sendwise.llm.tokens import byte_level_encoder, tokenizer_file

SEQUENCE_TOKENS = 1024
END_ID = 0


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns ``(count, lengths)`` that hold ``counts[length]`` pieces of every length.

    No pattern is longer than ``size``.  The number of patterns is bounded by
    the number of lengths, whatever the counts are.
    """
    open_packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, packs in open_packs.items() if packs), default=0)
            if room < length:
                each = size // length
                if left >= each:
                    open_packs[size - each * length].append((left // each, [length] * each))
                if left % each:
                    open_packs[size - left % each * length].append((1, [length] * (left % each)))
                break
            n, pack = open_packs[room].pop()
            used = min(n, left)
            if n > used:
                open_packs[room].append((n - used, pack))
            open_packs[room - length].append((used, [*pack, length]))
            left -= used
    return [pack for packs in open_packs.values() for pack in packs]


def _places(patterns: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length, the rows ``first rank, first sequence, offset``, by rank."""
    rows, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows[length].append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: np.array(places, np.int64) for length, places in rows.items()}


def cut_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, size: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, add ``end_id``, and cut them into pieces of at most ``size`` ids.

    Returns ``doc_id, start, length, doc_tokens, ids``, with ids as little-endian
    32-bit integers, and the rank of each piece among those of its length in its ``part``.
    """

    def run(batches):
        encode, ranks, part = byte_level_encoder(tokenizer), defaultdict(int), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        for batch in chain.from_iterable(map(in_parts, batches)):
            keys, texts = (c.to_pylist() for c in batch.columns)
            rows = []
            for key, ids in zip(keys, encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, size):
                    length = min(size, total - start)
                    rows.append((key, start, length, total, ids[4 * start : 4 * (start + length)], part, ranks[length]))
                    ranks[length] += 1
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "length", "doc_tokens", "ids", "part", "rank"])

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, part bigint, rank bigint"
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids, ids_crc32,
    doc_tokens, sequence_id, offset``, with ids as little-endian 32-bit integers.  Pieces of a sequence follow each other without
    gaps from offset 0.  Every document ends with ``end_id``, so null and empty
    texts are one token.  Repeated ids are packed as often as they occur; other
    columns are ignored.
    """
    pieces = saved(cut_pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), id_col, text_col, size, end_id), "pieces")
    parts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(parts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "parts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(pack_histogram(counts, size))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for length in np.unique(lengths):
            rows, table = (lengths == length).to_numpy(), places[length]
            found = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1]
            out[rows] = np.stack([found[:, 1] + ranks[rows] - found[:, 0], found[:, 2]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .join(parts.select("length", "part", "before"), ["length", "part"])
        .withColumn("at", place("length", F.col("rank") + F.col("before")))
        .select("doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_documents(documents(spark, tables_dir)).drop("ids")
