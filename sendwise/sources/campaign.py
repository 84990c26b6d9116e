"""The campaign table: one row per customer with features, send flag and label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwise.functions.text import normalise_category
from sendwise.sources.files import csv_header, read_csv

KEY = "customer_id"
NUMERIC_FEATURES = ("age", "income", "tenure", "last_purchase_days", "avg_order_value")
CATEGORICAL_FEATURES = ("campaign_channel", "campaign_type")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "opened"
SENT = "sent"

# Columns a training table must carry, in the order they are checked.
REQUIRED_COLUMNS = (
    "age",
    "income",
    "tenure",
    "last_purchase_days",
    "avg_order_value",
    "campaign_channel",
    "campaign_type",
    "opened",
    "sent",
)

CAMPAIGN_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("income", T.LongType()),
        T.StructField("tenure", T.LongType()),
        T.StructField("last_purchase_days", T.LongType()),
        T.StructField("avg_order_value", T.LongType()),
        T.StructField("campaign_channel", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("sent", T.IntegerType()),
        T.StructField("opened", T.IntegerType()),
    ]
)
CAMPAIGN_COLUMNS = tuple(f.name for f in CAMPAIGN_SCHEMA.fields)

# What a usable row may hold: an inclusive range (None: any number) or a list of words.
ALLOWED_VALUES = {
    "age": (18, 69),
    "income": None,
    "tenure": (1, 119),
    "last_purchase_days": (1, 364),
    "avg_order_value": (20, 300),
    "campaign_channel": ["email", "social", "push"],
    "campaign_type": ["promotional", "informational", "loyalty"],
    "sent": (0, 1),
    "opened": (0, 1),
}


def require_columns(columns, required=REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` naming the first required column that is absent."""
    present = set(columns)
    for name in required:
        if name not in present:
            raise ValueError(f"missing required column: {name}")


def require_all_columns(columns, required) -> None:
    """Raise ``ValueError`` naming every required column that is absent."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")


def read_campaign(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a campaign table with the declared schema (no type inference).

    The file's own column names are checked first, from metadata only, so a
    table lacking a required column fails before any data is read.
    """
    if fmt == "csv":
        require_columns(csv_header(spark, path))
        return read_csv(spark, path, CAMPAIGN_SCHEMA)
    require_columns(spark.read.format(fmt).load(path).columns)
    return spark.read.format(fmt).schema(CAMPAIGN_SCHEMA).load(path)


def distinct_customers(df: DataFrame) -> DataFrame:
    """Collapse re-delivered rows: a repeated customer_id is an exact copy.

    Because copies are exact, grouping on every column gives one row per
    customer; unlike ``dropDuplicates`` on the key (which keeps ``first`` of
    each string column and falls back to a sort-based aggregate), this is a
    hash aggregate that combines map-side.
    """
    return df.distinct()


def normalise_categories(df: DataFrame) -> DataFrame:
    """Trim and lower-case the two category columns; empty text becomes null."""
    return df.withColumns({c: normalise_category(c) for c in CATEGORICAL_FEATURES if c in df.columns})


def curate_campaign(df: DataFrame) -> DataFrame:
    """One clean row per customer: copies collapsed, category text normalised."""
    return normalise_categories(distinct_customers(df)).select(*CAMPAIGN_COLUMNS)


def ingest_campaign(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read, validate and curate the raw campaign table; overwrite ``target``.

    Returns the curated table as read back from ``target``.
    """
    curated = curate_campaign(read_campaign(spark, source, fmt))
    curated.write.mode("overwrite").parquet(target)
    return spark.read.schema(CAMPAIGN_SCHEMA).parquet(target)


def feature_projection(df: DataFrame) -> DataFrame:
    """Key, five numeric features, two normalised categories, then the label."""
    return normalise_categories(df).select(KEY, *FEATURES, LABEL)


def sent_only(df: DataFrame) -> DataFrame:
    """Customers who were actually contacted (sent = 1)."""
    return df.filter(F.col(SENT) == 1)


def complete_rows(df: DataFrame, columns=FEATURES + (LABEL,)) -> DataFrame:
    """Rows with no null among ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond &= F.col(c).isNotNull()
    return df.filter(cond)


def require_schema(schema: T.StructType) -> None:
    """Raise ``ValueError`` naming every campaign column that is absent or of another type."""
    types = {f.name: f.dataType for f in schema.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in CAMPAIGN_SCHEMA.fields if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"columns absent or of another type: {', '.join(wrong)}")


def with_problems(df: DataFrame) -> DataFrame:
    """Add ``problems``: column name, 'missing' or 'invalid', and stored value of each value that is not allowed."""
    found = []
    for name, allowed in ALLOWED_VALUES.items():
        value = normalise_category(name) if name in CATEGORICAL_FEATURES else F.col(name)
        fine = value.isin(allowed) if isinstance(allowed, list) else value.between(*allowed) if allowed else F.lit(True)
        problem = F.when(value.isNull(), "missing").when(~fine, "invalid")
        found.append(F.struct(F.lit(name).alias("column_name"), problem.alias("problem"), F.col(name).cast("string").alias("value")))
    return df.withColumn("problems", F.filter(F.array(*found), lambda p: p["problem"].isNotNull()))
