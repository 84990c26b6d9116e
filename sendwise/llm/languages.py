"""Language identification: the language family first, then the language within it.

Texts become counts of hashed byte sequences.  A linear support vector machine
for each pair of families chooses the family, and one for each pair of its
languages separates those that are closely related.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.llm.common import by_batch, documents, free_name, saved

FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1000
_BITS = 11
_SEED = np.uint32(0x9E3779B1)


def text_features(text: str) -> np.ndarray:
    """Root counts of the text's two- to four-byte sequences, hashed to ``2 ** 11`` places, at length one."""
    data = np.frombuffer(" ".join(["", *text.lower().split(), ""]).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(1 << _BITS)
    run = data
    for size in (2, 3, 4):
        run = run[:-1] * np.uint32(257) + data[size - 1 :]
        places = ((run + np.uint32(size)) * _SEED) >> np.uint32(32 - _BITS)
        counts += np.bincount(places, minlength=1 << _BITS)
    counts = np.sqrt(counts)
    return counts / max(np.linalg.norm(counts), 1e-9)


def _feature_batches():
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [text_features(t) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.list_(pa.float64()))], ["lang", "features"])

    return each


def _family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _machines(rows: DataFrame, classes: list[str]) -> list[tuple[str, str, np.ndarray, float]]:
    """A linear support vector machine for each pair of classes; a positive margin means the second."""
    out = []
    for a, b in itertools.combinations(classes, 2):
        pair = rows.where(F.col("class").isin(a, b)).select("features", (F.col("class") == b).cast("double").alias("label"))
        fitted = LinearSVC(regParam=1e-4, maxIter=25, standardization=False).fit(pair)
        out.append((a, b, fitted.coefficients.toArray(), fitted.intercept))
    return out


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> dict:
    """Fit the machines on rows ``doc_id, text, lang``.

    At most about ``rows_per_language`` rows of each language are used, chosen
    by a hash of their id; rows without text or language are left out.
    Returns the languages of each family and the machines between families and
    within each.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    families: dict[str, list[str]] = {}
    for language in sorted(counts):
        families.setdefault(_family(language), []).append(language)
    model = {"families": families, "between": [], "within": {}}
    if len(counts) < 2:
        return model
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, rows_per_language / n)]), F.col("lang"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    rows = saved(labelled.where(chosen).select("text", "lang").mapInArrow(by_batch(_feature_batches), "lang string, features array<double>"), "languages")
    rows = rows.coalesce(4).select("lang", array_to_vector("features").alias("features")).persist()
    names = F.create_map(*[F.lit(x) for k in counts for x in (k, _family(k))])
    model["between"] = _machines(rows.withColumn("class", F.element_at(names, F.col("lang"))), list(families))
    for family, languages in families.items():
        model["within"][family] = _machines(rows.withColumn("class", F.col("lang")), languages)
    rows.unpersist()
    return model


def _choose(classes: list[str], machines: list, features: np.ndarray) -> tuple[str, float]:
    """The class with most won pairs, ties by margin, and how sure its weakest win is (0 to 1)."""
    if len(classes) == 1:
        return classes[0], 1.0
    won = {c: [0, 0.0] for c in classes}
    sure = {c: 1.0 for c in classes}
    for a, b, weights, intercept in machines:
        margin = float(features @ weights + intercept)
        chance = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
        winner = b if margin > 0 else a
        won[winner][0] += 1
        won[a][1] -= margin
        won[b][1] += margin
        sure[a], sure[b] = min(sure[a], 1 - chance), min(sure[b], chance)
    best = max(classes, key=lambda c: won[c])
    return best, sure[best]


def predict_language(model: dict, text: str | None) -> tuple[str, float]:
    """The language of one text and a score from 0 to 1; ``und`` and 0 without a letter or a model."""
    if not text or not model["families"] or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    features = text_features(text)
    family, first = _choose(list(model["families"]), model["between"], features)
    language, second = _choose(model["families"][family], model["within"].get(family, []), features)
    return language, float(first * second)


def identify_languages(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row, from its whole text alone.

    A text that is null or has no letter gets ``und`` and 0.  Existing columns
    of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    found = F.struct(F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"))
    schema = docs.select(found.alias("found")).schema["found"].dataType

    # Only the texts go to Python; the other columns wait in the JVM.
    @F.arrow_udf(schema)
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = [predict_language(model, t.as_py()) for t in batch]
            names, scores = pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())
            yield pa.StructArray.from_arrays([names, scores], ["lang_pred", "lang_score"])

    name = free_name(docs, "found")
    return docs.select("*", identify(text_col).alias(name)).select(*docs.columns, f"{name}.*")


def with_folds(docs: DataFrame) -> DataFrame:
    """Mark a quarter of the documents, by the checksum of their id, as held out from learning."""
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; held-out documents never teach the model."""
    docs = with_folds(documents(spark, tables_dir).select("doc_id", "text", "lang"))
    model = fit_languages(docs.where("not held_out"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
