"""The hourly view archive: one partition per hour, filled by the newest delivery of that hour.

An hour of the dumps can be delivered again. Each partition of the archive
remembers the file that filled it, in a row without domain and title, so
deliveries can be merged in any order and more than once: an hour is replaced,
as a whole, only by a newer file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_ascii_digits
from ..session import path_exists, scratch_tables
from .pageviews import field, tokenize_lines

PARTITION = "hour_unix"


def newest_deliveries(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """``hour_start, delivery (arrived_at, file_name)``: the last file per hour that holds a line.

    Of files that arrived together, the larger name counts. A file listed more
    than once arrived when it was last listed.
    """
    listed = listing.where("hour_start is not null").groupBy("file_name", "hour_start").agg(F.max("arrived_at").alias("arrived_at"))
    filled = listed.join(lines.select("file_name").distinct(), "file_name")
    return filled.groupBy("hour_start").agg(F.max(F.struct("arrived_at", "file_name")).alias("delivery"))


def hourly_views(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``hour_start, domain, title, views`` of the usable lines in the files of ``deliveries``.

    Usable lines have four fields and views that are a whole number; no title rule applies.
    """
    chosen = deliveries.select("hour_start", F.col("delivery.file_name").alias("file_name"))
    views = field(2).try_cast("bigint")
    usable = tokenize_lines(lines.join(chosen, "file_name")).where((F.size("fields") == 4) & is_ascii_digits(field(2)) & views.isNotNull())
    return usable.groupBy("hour_start", field(0).alias("domain"), field(1).alias("title")).agg(F.sum(views).alias("views"))


def merge_deliveries(lines: DataFrame, listing: DataFrame, path: str) -> None:
    """Write the hours of ``lines`` to the archive at ``path``, but for those it holds from a newer file."""
    spark = lines.sparkSession
    newest = newest_deliveries(lines, listing)
    if path_exists(spark, path):
        held = spark.read.parquet(path).where("title is null").select("hour_start", F.struct("arrived_at", "file_name").alias("held"))
        newest = newest.join(held, "hour_start", "left").where("held is null or delivery > held").drop("held")
    with scratch_tables() as scratch:
        newest = scratch.table(newest, "deliveries")
        if newest.isEmpty():
            return
        marks = newest.select("hour_start", F.lit(None).cast("string").alias("domain"), F.lit(None).cast("string").alias("title"), F.lit(None).cast("bigint").alias("views"))
        rows = hourly_views(lines, newest).unionByName(marks).join(newest, "hour_start")
        hours = rows.select("hour_start", "domain", "title", "views", "delivery.*", F.unix_seconds("hour_start").alias(PARTITION))
        hours.repartition(PARTITION).write.partitionBy(PARTITION).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``hour_start, domain, title, views`` of every hour in the archive."""
    return spark.read.parquet(path).where("title is not null").select("hour_start", "domain", "title", "views")
