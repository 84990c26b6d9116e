"""Headed CSV files: reading with a declared or inferred schema, and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker written for nulls, so that empty text ("") and null read back apart.
NULL_MARKER = "\\N"


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a headed CSV, from its first line."""
    return spark.read.option("header", True).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV; with no schema the column types are inferred from the data.

    Inference reads the file an extra time, so production jobs pass the
    declared schema.  Its columns are found by the file's header, in any order;
    ``ValueError`` names those that are missing, and further columns are left
    out.  ``\\N`` reads as null and a quoted empty field as empty text,
    matching ``write_csv``.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        header, declared = csv_header(spark, path), {f.name: f.dataType for f in schema.fields}
        missing = [name for name in declared if name not in header]
        if missing:
            raise ValueError(f"missing columns: {', '.join(missing)}")
        stored = T.StructType([T.StructField(name, declared.get(name, T.StringType())) for name in header])
        # Every file of a folder must have the same header; Spark checks it unless the schema is enforced.
        return reader.schema(stored).option("enforceSchema", False).csv(path).select(*declared)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV without an index column, replacing ``path``.

    Null is written as ``\\N`` and empty text as a quoted empty field, so the
    two stay apart;
    surrounding spaces are kept (Spark trims them on write by default).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
