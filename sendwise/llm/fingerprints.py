"""I-Match fingerprints: hashes of the telling terms of a text under random lexicon subsets.

Only terms within a band of inverse document frequency count, since very
common terms say little and very rare ones change with every edit.  Several
random subsets of that lexicon each give one hash of a text's distinct terms, so
an edit changes only the hashes of the subsets that hold its terms.  Subsets of
several fixed densities suit short and long texts alike.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.llm.common import documents
from sendwise.llm.near_duplicates import mix

SUBSETS = 64
# A subset of density k has each term of the lexicon with a chance of 2**-k.
DENSITIES = (0, 2, 4, 6, 8, 10)
IDF_BAND = (math.log(20), math.log(2000))
_HELD_TERMS = 300_000
_SALTS = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def terms(text: str | None) -> set[str]:
    """The distinct lower-case words of a text."""
    return set((text or "").lower().split())


def hashed(words: set[str]) -> np.ndarray:
    """The sorted 64-bit hashes of terms."""
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))


def document_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """In how many documents each term occurs: ``term, n``, with terms as 64-bit hashes."""

    def counted(found: Counter[str]) -> pa.RecordBatch:
        terms = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(found.values(), pa.int64())], ["term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(terms(text))
                if len(found) > _HELD_TERMS:
                    yield counted(found)
                    found.clear()
        if found:
            yield counted(found)

    return docs.select(text_col).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def fit_lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """The terms whose inverse document frequency over all documents lies in ``band``, as sorted hashes.

    A term of the band is in at least ``exp(-band[1])`` of the documents, so
    the lexicon has at most ``exp(band[1])`` times as many terms as a document
    has on average, however large the corpus is.
    """
    total = docs.count()
    low, high = total * math.exp(-band[1]), total * math.exp(-band[0])
    found = document_frequencies(docs, text_col).where((F.col("n") >= low) & (F.col("n") <= high))
    return np.sort(found.select("term").toArrow().column("term").to_numpy().view(np.uint64))


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """The fingerprint of one text.

    It holds an 8-bit hash for each subset of each density; zero stands for no
    term.  A text without a term of the lexicon gets one hash of all its terms.
    """
    words = hashed(terms(text))
    telling = words[lexicon[np.minimum(np.searchsorted(lexicon, words), len(lexicon) - 1)] == words] if len(lexicon) else words[:0]
    if not len(telling):
        return "all:" + xxhash.xxh3_64_hexdigest(words.tobytes())
    drawn = mix(telling[:, None] + _SALTS[None, :]).ravel()
    at, parts = np.arange(len(drawn)), []
    for density in DENSITIES:
        at = at[drawn[at] & np.uint64((1 << density) - 1) == 0]
        # Sums of 32-bit values are exact in doubles.
        total = np.bincount(at % SUBSETS, (drawn[at] >> np.uint64(32)).astype(float), SUBSETS)
        parts.append(np.where(np.bincount(at % SUBSETS, minlength=SUBSETS) > 0, total % 255 + 1, 0).astype(np.uint8))
    return np.concatenate(parts).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of equal hashes among the subsets in which either text has terms, from 0 to 1.

    Of the densities at which half of the subsets have terms of both texts, the lowest counts.
    """
    if a == b:
        return 1.0
    if a.startswith("all:") or b.startswith("all:"):
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(f), np.uint8).reshape(len(DENSITIES), SUBSETS) for f in (a, b))
    filled = ((x != 0) & (y != 0)).sum(axis=1) * 2 >= SUBSETS
    u, v = x[np.flatnonzero(filled)[-1]], y[np.flatnonzero(filled)[-1]]
    some = (u != 0) | (v != 0)
    return float(((u == v) & some).sum() / some.sum())


def with_next(docs: DataFrame, id_col: str, parts: int) -> DataFrame:
    """Deal rows into ranges of ids, each followed by the row that comes next in descending order.

    Returns ``bucket, guest, id`` and the other columns, sorted within
    partitions so that the next document of a row is the following one; a
    guest is a copy that only serves as such.  After the smallest id comes the
    largest.  Only the bounds of the ranges reach the driver.
    """
    ids = docs.select(F.col(id_col).cast("double").alias("id"))
    bounds = np.unique(ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)) if parts > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def bucket(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy().astype(float), "right"))

    tops = sorted(tuple(r) for r in docs.groupBy(bucket(id_col).alias("b")).agg(F.max(id_col)).collect())
    guests = {top: [after] for (_, top), (after, _) in zip(tops, tops[1:] + tops[:1], strict=True)}

    @F.pandas_udf("array<int>")
    def buckets(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, keys.to_numpy().astype(float), "right")
        return pd.Series([[int(o), *guests.get(k, [])] for o, k in zip(own, keys, strict=True)])

    return (
        docs.select("*", F.posexplode(buckets(id_col)).alias("guest", "bucket"))
        .repartition(max(parts // 8, 1), "bucket")
        .sortWithinPartitions("bucket", "guest", F.desc(id_col))
    )


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and measure how the fingerprint holds against an edit.

    The edited text has the last third of its characters replaced by as many
    from the start of the next document in descending order of ids (or all of
    it where that is shorter).  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.  Null counts as
    an empty text.  Ids must be unique.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    lexicon = docs.sparkSession.sparkContext.broadcast(fit_lexicon(docs, "text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for key, text, guest, bucket in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                mark = fingerprint(text, lexicon.value)
                if last and last[0] == bucket:
                    _, before, whole, own = last
                    cut = len(whole) // 3
                    changed = whole[: len(whole) - cut] + text[:cut]
                    other = fingerprint(changed, lexicon.value)
                    digest = hashlib.sha256(changed.encode()).hexdigest()
                    out.append((before, len(whole), digest, own, other, likeness(own, other), likeness(own, mark)))
                last = None if guest else (bucket, key, text, mark)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_next(docs, "doc_id", parts).select("doc_id", "text", "guest", "bucket")
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(documents(spark, tables_dir))
