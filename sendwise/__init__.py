"""sendwise: campaign targeting and measurement on Spark.

The library decides whom a marketing campaign should contact and measures what
that choice is worth.  Every step is a function from Spark DataFrames to Spark
DataFrames (or a Spark ML stage where there is fitted state):

* ``sources``   - typed readers, validation and curation of the raw tables
* ``functions`` - column expressions shared by the operators
* ``operators`` - splits, ranking, features, preprocessing, models, metrics,
  targeting and explanations
* ``streaming`` - Structured Streaming ingestion, upserts and scoring
* ``plans``     - end-to-end jobs (train, evaluate, score) and the per-table
  reports that read a directory of Parquet tables
"""

__version__ = "0.1.0"
