"""Readers. Every reader returns the raw rows the jobs start from:

* page-view lines as ``file_name STRING, line STRING``;
* dump listings as ``file_name, hour_start, arrived_at, size_bytes``;
* follow-export lines as ``line STRING, src_file STRING``.

Text readers take a directory (or glob) of dump files, plain or compressed;
the file a line came from is taken from Spark's hidden ``_metadata`` column,
so no per-file Python code runs. Table readers take Parquet paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pageview_files(spark: SparkSession, path: str) -> DataFrame:
    """Hourly dump files (``pageviews-yyyyMMdd-HHmmss[.gz]``), one row per line."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_pageview_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw page-view lines with columns file_name and line."""
    return spark.read.parquet(path).select("file_name", "line")


def read_hourly_files(spark: SparkSession, path: str) -> DataFrame:
    """The listing of the dump folder: one row per delivered file."""
    return spark.read.parquet(path).select("file_name", "hour_start", "arrived_at", "size_bytes")


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Follow-export text files (``follower<TAB>followee``), one row per line."""
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("src_file")
    )


def read_edge_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw follow-export lines with columns line and src_file."""
    return spark.read.parquet(path).select("line", "src_file")


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
