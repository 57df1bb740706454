"""Scans and sinks: raw CSV, Parquet snapshots, partitioned tables and CSV exports.

Any path Spark can reach works (local, ``hdfs://``, object stores).  Writers
replace earlier output whole; readers take a declared schema so that types
never depend on inference or on partition-directory names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options that make an exported CSV read back exactly: doubled quotes inside
# quotes, spaces kept, NULL as an unquoted empty field and an empty string as "".
EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

IMPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    # A mark no text holds: a quoted empty field is then an empty text, an absent one NULL.
    "nullValue": "\u0001",
}


def read_raw_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A UTF-8 CSV with a header line, every column read as text and empty fields as NULL.

    Quotes inside a field are doubled; fields may hold line breaks.
    """
    options = {**IMPORT_OPTIONS, "encoding": "UTF-8", "inferSchema": "false", "nullValue": "", "emptyValue": ""}
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing any earlier output."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str = "district") -> None:
    """Writes one directory per value of ``by``, replacing the whole earlier dataset.

    Rows are rebalanced on the key first, so each task writes few files, and
    adaptive execution splits a key that holds a large share of the rows over
    several tasks instead of one.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .parquet(path)
    )


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads flat or partitioned Parquet; with ``schema``, columns come in its order and types."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def read_partitioned(spark: SparkSession, path: str, schema: StructType, by: str) -> DataFrame:
    """Reads a table partitioned by a text column that is never NULL.

    Folder names cannot hold an empty text, so Spark reads it back as NULL; here it is empty again.
    """
    return read_snapshot(spark, path, schema).withColumn(by, F.coalesce(by, F.lit("")))


def export_csv(df: DataFrame, path: str) -> None:
    """Writes a result table as CSV part files with a header line, replacing earlier output."""
    df.write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Loads an exported table back with its declared types."""
    return spark.read.schema(schema).options(**IMPORT_OPTIONS).csv(path)
