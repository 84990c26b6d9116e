"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and saves its own
result, so a lost executor repeats one stage at most.  The first one gives every
row a key, by which the others tell rows apart whose ``doc_id`` is null or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.llm.common import documents, saved
from sendwise.llm.languages import UNDETERMINED, fit_languages, identify_languages
from sendwise.llm.mixing import mixed_texts
from sendwise.llm.near_duplicates import near_duplicates
from sendwise.llm.packing import pack_documents
from sendwise.llm.secrets import without_secrets

SOURCE_WEIGHTS = [1, 2, 3]
ROW_KEY = "row_key"


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the predicted one and add the row key; documents without any text to read go."""
    docs = docs.withColumn(ROW_KEY, F.monotonically_increasing_id())
    found = identify_languages(docs, fit_languages(docs.select("doc_id", "text", "lang")))
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs, ROW_KEY).where("kept").select(ROW_KEY), ROW_KEY, "left_semi").select(docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return without_secrets(docs, ROW_KEY)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from every source by its weight, some documents in part and some more than once."""
    return mixed_texts(docs, SOURCE_WEIGHTS, ROW_KEY)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("languages", languages),
    ("near duplicates", deduplication),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each result is saved before the next stage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
