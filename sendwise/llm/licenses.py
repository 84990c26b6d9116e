"""Licence texts and notices in documents, by the Dice coefficient of word bigrams with licence templates."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.llm.common import documents, saved

# Usual short notices, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}
# A folder for each SPDX identifier, with the full text and the usual file headers.
TEXT_FOLDER = Path(__file__).parent / "license_texts"
MIN_DICE = 0.8
_SCALE = 1_000_000


def known_templates() -> list[tuple[str, str]]:
    """All templates as ``(license, text)``: short notices, file headers and full texts."""
    return [*NOTICES.items(), *((p.parent.name, p.read_text(encoding="utf-8")) for p in sorted(TEXT_FOLDER.glob("*/*.txt")))]


def bigrams(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words in order, in lower case and without punctuation."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def pairs(w: Column) -> Column:
        both = F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.xxhash64(a, b))
        return F.slice(both, 1, F.greatest(F.size(w) - 1, F.lit(0)))

    return F.transform(F.array(words), pairs)[0]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """The licences that each text holds or mentions: ``doc_id, license, dice, word, n_words``.

    A licence may stand anywhere: in a long line, or wrapped over several.  The
    result is the closest of all passages, of any start and length.  Where
    passages of several licences share a quarter of the longer one or more, the
    closest licence counts, then the later name.  ``word`` (from 0) and
    ``n_words`` tell where the best match of a licence lies; ties go to the first.

    Null and empty texts and texts without a licence have no row.  Rows that
    share an id count as one document; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = [(i, *t) for i, t in enumerate(known_templates() if templates is None else templates)]
    known = spark.createDataFrame(rows, "template int, license string, text string").coalesce(1)
    known = known.select("template", "license", F.array_distinct(bigrams(F.col("text"))).alias("of")).where(F.size("of") > 0)
    known = saved(known.withColumn("low", F.ceil(F.size("of") * min_dice / (2 - min_dice) - 1e-9).cast("int")), "templates")
    places = _passages(_runs(_candidates(docs, known), known, min_dice), known, min_dice)

    beaten = lambda p, q: (
        (q["license"] != p["license"])
        & (F.struct(q["dice"], q["license"]) > F.struct(p["dice"], p["license"]))
        & (4 * (F.least(p["end"], q["end"]) - F.greatest(p["word"], q["word"])) >= F.greatest(p["end"] - p["word"], q["end"] - q["word"]))
    )
    places = places.groupBy("doc_id", "version").agg(F.collect_list(F.struct("license", "dice", "word", "end")).alias("all"))
    places = places.select("doc_id", F.inline(F.filter("all", lambda p: ~F.exists("all", lambda q: beaten(p, q)))))
    best = places.groupBy("doc_id", "license").agg(F.min(F.struct(-F.col("dice"), "word", -F.col("end"))).alias("b"))
    return best.select("doc_id", "license", (-F.col("b.col1")).alias("dice"), "b.word", (1 - F.col("b.col3") - F.col("b.word")).alias("n_words"))


def _candidates(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents with the templates that they may hold, one row for each bigram.

    A text that lacks more than ``n - low`` of a template's ``n`` bigrams can't
    reach the coefficient.  So it has ``some`` of any ``n - low + some`` of them,
    and only those that the fewest templates use are looked up.
    """
    of = known.select("template", "low", F.size("of").alias("n"), F.ceil(F.col("low") / 4).alias("some"), F.explode("of").alias("pair"))
    of = of.withColumn("uses", F.count("*").over(Window.partitionBy("pair")))
    rank = F.row_number().over(Window.partitionBy("template").orderBy("uses", "pair"))
    rare = of.withColumn("rank", rank).where("rank <= n - low + some").select("template", "low", "some", "pair")

    version = F.xxhash64("text").alias("version")
    has = docs.select("doc_id", version, F.explode(F.array_distinct(bigrams(F.col("text")))).alias("pair")).join(F.broadcast(rare), "pair")
    enough = has.groupBy("doc_id", "version", "template", "low", "some").count().where("count >= some")
    texts = docs.select(F.col("doc_id").alias("id"), version.alias("v"), "text")
    found = texts.join(enough, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("v") == F.col("version")))
    found = found.dropDuplicates(["doc_id", "version", "template"])
    return found.select("doc_id", "version", "template", "low", F.posexplode(bigrams(F.col("text"))).alias("word", "pair"))


def _runs(words: DataFrame, known: DataFrame, min_dice: float) -> DataFrame:
    """Cut the texts into runs of bigrams that a template has or lacks, in islands that no good passage leaves.

    A part at either end of the best passage never has so few bigrams of the
    template that the passage is closer without it.  So sums that count these
    bigrams for it, and those that occur once and are not in the template
    against it, stay at zero or above from both ends of the passage.
    """
    text = ["doc_id", "version", "template"]
    of = known.select("template", F.explode("of").alias("pair"), F.lit(True).alias("hit"))
    same, along = Window.partitionBy(*text, "pair").orderBy("word"), Window.partitionBy(*text).orderBy("word")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    from_end = Window.partitionBy(*text).orderBy(F.desc("word")).rowsBetween(Window.unboundedPreceding, 0)
    words = words.join(F.broadcast(of), ["template", "pair"], "left").withColumn("hit", F.col("hit").isNotNull())
    words = words.withColumn("earlier", F.lag("word", 1, -1).over(same)).withColumn("later", F.lead("word", 1, 2**31 - 1).over(same))
    once = (F.col("earlier") < 0) & (F.col("later") == 2**31 - 1)
    gain = F.when(F.col("hit"), math.ceil((2 - min_dice) * _SCALE)).when(once, -math.floor(min_dice * _SCALE)).otherwise(0).cast("bigint")
    words = words.withColumn("gain", gain).withColumn("sum", F.sum("gain").over(so_far)).withColumn("before", F.col("sum") - F.col("gain"))
    inside = (F.col("sum") >= F.min("before").over(so_far)) & (F.max("sum").over(from_end) >= F.col("before"))
    words = words.withColumn("inside", inside).withColumn("island", F.sum((~F.col("inside")).cast("int")).over(so_far))
    words = words.withColumn("turn", (F.col("hit") != F.lag("hit", 1, False).over(along)).cast("int")).withColumn("run", F.sum("turn").over(so_far))
    return words.where("inside").groupBy(*text, "low", "island", "run", "hit").agg(
        F.min("word").alias("first"),
        F.max("word").alias("last"),
        F.min("earlier").alias("earlier"),
        F.max("later").alias("later"),
        F.sort_array(F.collect_list(F.struct("word", "pair")))["pair"].alias("pairs"),
    )


def _passages(runs: DataFrame, known: DataFrame, min_dice: float) -> DataFrame:
    """The closest passage from every start that reaches the coefficient: ``doc_id, version, license, dice, word, end``.

    The best passage begins and ends with whole runs of the template's bigrams,
    as each of them brings it closer, and both runs hold one that the rest lacks.
    """
    island = ["doc_id", "version", "template", "low", "island"]
    run = F.struct("first", "last", "hit", "earlier", "later", "pairs")
    islands = runs.groupBy(*island).agg(F.sort_array(F.collect_list(run)).alias("runs"), F.sum(F.when(F.col("hit"), F.size("pairs"))).alias("hits"))
    ends = F.transform(F.filter("runs", lambda r: r["hit"]), lambda r: r.dropFields("pairs", "hit"))
    islands = islands.where("hits >= low").select(
        *island[:4], F.flatten("runs.pairs").alias("pairs"), F.col("runs")[0]["first"].alias("at"), ends.alias("ends")
    )
    both = islands.join(F.broadcast(known.select("template", "license", "of")), "template").withColumn("a", F.explode("ends"))
    both = both.withColumn("b", F.explode(F.filter("ends", lambda b: (
        (b["last"] - F.col("a.first") + 1 >= F.col("low")) & (b["earlier"] < F.col("a.first")) & (F.col("a.later") > b["last"])
    ))))
    own = F.slice("pairs", F.col("a.first") - F.col("at") + 1, F.col("b.last") - F.col("a.first") + 1)
    dice = 2 * F.size(F.array_intersect(own, "of")) / (F.size(F.array_distinct(own)) + F.size("of"))
    near = both.select("doc_id", "version", "template", "license", F.col("a.first").alias("word"), (F.col("b.last") + 1).alias("end"), dice.alias("dice"))
    near = near.where(F.col("dice") >= min_dice).groupBy("doc_id", "version", "template", "license", "word")
    return near.agg(F.max(F.struct("dice", "end")).alias("m")).select("doc_id", "version", "license", "m.dice", "word", "m.end")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences in all documents."""
    return find_licenses(documents(spark, tables_dir))
