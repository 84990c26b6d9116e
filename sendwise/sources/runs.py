"""Training-run history: an append-only table partitioned by experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwise.session import path_exists

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("model_uri", T.StringType()),
    ]
)
RUN_LOG_COLUMNS = tuple(f.name for f in RUN_LOG_SCHEMA.fields)


def run_records(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Runs with the name of their experiment (null when it has no row)."""
    names = experiments.select("experiment_id", F.col("name").alias("experiment"))
    return runs.join(names, "experiment_id", "left").select(*RUN_LOG_COLUMNS)


def append_runs(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    """Append run records to ``target``, partitioned by experiment, each run_id once.

    Runs already present are skipped, so repeating an append (or resuming one
    that stopped) adds nothing.  Only the run_id column of the existing table is
    read for the check.
    """
    incoming = records.select(*RUN_LOG_COLUMNS).dropDuplicates(["run_id"])
    if path_exists(spark, target):
        seen = spark.read.schema(RUN_LOG_SCHEMA).parquet(target).select("run_id")
        incoming = incoming.join(seen, "run_id", "left_anti").select(*RUN_LOG_COLUMNS)
    incoming.write.mode("append").partitionBy("experiment").parquet(target)
    return read_run_log(spark, target)


def read_run_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(target).select(*RUN_LOG_COLUMNS)


def make_run_record(
    spark: SparkSession,
    experiment: str,
    run_id: str,
    run_name: str,
    model_type: str,
    params_json: str,
    roc_auc: float | None,
    model_uri: str | None,
    status: str = "FINISHED",
) -> DataFrame:
    """A one-row run record for a run made by this library's jobs."""
    import datetime

    row = (experiment, run_id, run_name, datetime.datetime.now(), status, model_type, params_json, roc_auc, model_uri)
    return spark.createDataFrame([row], RUN_LOG_SCHEMA)
