"""Reports over training-run history: the run log and one experiment's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.operators.ranking import global_rank
from sendwise.session import lasting_work_dir, table_path
from sendwise.sources import runs


def _inputs(spark: SparkSession, tables_dir: str):
    model_runs = spark.read.parquet(table_path(tables_dir, "model_runs"))
    experiments = spark.read.parquet(table_path(tables_dir, "experiments"))
    return model_runs, experiments


def run_log_append(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append all runs to the experiment-partitioned run log, each run_id once.

    The log is shared with the training jobs, so the result is the logged rows
    of the appended runs, as read back from the table.
    """
    model_runs, experiments = _inputs(spark, tables_dir)
    target = target or f"{lasting_work_dir(spark, tables_dir)}/run_log"
    records = runs.run_records(model_runs, experiments)
    logged = runs.append_runs(spark, records, target)
    return logged.join(records.select("run_id"), "run_id", "left_semi").select(*runs.RUN_LOG_COLUMNS)


def history(model_runs: DataFrame, experiments: DataFrame, experiment: str) -> DataFrame:
    """Runs of one experiment (name matched exactly) in start order with their AUC."""
    exp = experiments.filter(F.col("name") == experiment).select("experiment_id")
    chosen = model_runs.join(exp, "experiment_id", "left_semi").select("run_id", "start_time", "run_name", "roc_auc")
    ranked = global_rank(chosen, [F.col("start_time").asc(), F.col("run_id").asc()], rank_col="_pos")
    return ranked.select(
        F.col("_pos").cast("int").alias("position"),
        "run_id",
        F.col("start_time").alias("date"),
        F.coalesce(F.col("run_name"), F.lit("unknown")).alias("run_name"),
        "roc_auc",
    )


def performance_history(spark: SparkSession, tables_dir: str, experiment: str = "audience_targeting") -> DataFrame:
    """Training runs of one experiment in start order, for charting quality over time."""
    model_runs, experiments = _inputs(spark, tables_dir)
    return history(model_runs, experiments, experiment)


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names; the tests compare the Spark results with them.

RUN_LOG_APPEND_SQL = """
SELECT e.name AS experiment, r.run_id, r.run_name, r.start_time, r.status, r.model_type, r.params, r.roc_auc,
       r.model_uri
FROM model_runs r LEFT JOIN experiments e USING (experiment_id)"""

PERFORMANCE_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY r.start_time, r.run_id) AS INTEGER) AS position, r.run_id,
       r.start_time AS date, coalesce(r.run_name, 'unknown') AS run_name, r.roc_auc
FROM model_runs r WHERE r.experiment_id IN (SELECT experiment_id FROM experiments WHERE name = 'audience_targeting')"""
