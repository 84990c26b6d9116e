"""Reports over scoring requests: validated, typed feature records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendwise.plans import tables
from sendwise.sources.requests import validate_requests


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed record per request position, or a reject reason."""
    return validate_requests(tables.requests_raw(spark, tables_dir))
