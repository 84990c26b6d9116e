"""Loading the input tables of a directory, with shared preparation steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.session import table_path
from sendwise.sources.campaign import CAMPAIGN_SCHEMA, curate_campaign, distinct_customers
from sendwise.sources.messages import with_opened
from sendwise.sources.requests import read_requests
from sendwise.sources.scores import current_model_scores, latest_scores, read_scores
from sendwise.sources.transactions import distinct_transactions, read_transactions


def campaign_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CAMPAIGN_SCHEMA).parquet(table_path(tables_dir, "campaign_customers"))


def campaign(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct customers, categories as stored.

    Copies of a customer are exact, so projecting to ``columns`` before
    collapsing them gives the same rows and lets the scan read only those
    columns.
    """
    raw = campaign_raw(spark, tables_dir)
    return distinct_customers(raw.select(*columns) if columns else raw)


def campaign_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers, categories trimmed and lower-cased."""
    return curate_campaign(campaign_raw(spark, tables_dir))


def transactions_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(tables_dir, "card_transactions"))


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct tx_id."""
    return distinct_transactions(transactions_raw(spark, tables_dir))


def scores_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_scores(spark, table_path(tables_dir, "propensity_scores"))


def current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_scores(scores_raw(spark, tables_dir))


def requests_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, table_path(tables_dir, "score_requests"))


def labelled_contacted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_name, customer_id, score, opened) for contacted, labelled customers with a current score."""
    cust = (
        campaign(spark, tables_dir, ("customer_id", "sent", "opened"))
        .filter((F.col("sent") == 1) & F.col("opened").isNotNull())
        .select("customer_id", "opened")
    )
    cur = current_scores(spark, tables_dir).filter(F.col("score").isNotNull())
    return cur.join(cust, "customer_id").select("model_name", "customer_id", "score", "opened")


def scored_population(
    spark: SparkSession, tables_dir: str, model: str = "forest_v3", labelled_only: bool = False
) -> DataFrame:
    """(customer_id, score, opened): customers with a non-null current score of ``model``."""
    cust = campaign(spark, tables_dir, ("customer_id", "opened"))
    if labelled_only:
        cust = cust.filter(F.col("opened").isNotNull())
    cur = current_model_scores(scores_raw(spark, tables_dir), model).filter(F.col("score").isNotNull())
    return cur.join(cust, "customer_id")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign messages with ``opened``, 1 when an open that counts was reported."""
    read = lambda name: spark.read.parquet(table_path(tables_dir, name))
    return with_opened(read("campaign_sends"), read("campaign_opens").select("send_id", "opened_at"))
