"""Structured Streaming versions of the follower counts, the graph size and
the per-title page-view series.

Sources are folders (or globs) of Parquet files with the raw columns, read as
they land. State lives in the query's checkpoint folder, so a stopped query
resumes where it left off. The sink writes each micro-batch's updated rows
into its own ``batch_id=N`` folder, replacing that folder if a batch is
replayed after a failure, so every batch lands exactly once; the current
table is the latest row per key across batches (``read_latest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pageviews as pv
from ..session import path_exists
from ..operators.edges import parse_edges

EDGE_SCHEMA = "line string, src_file string"
PAGEVIEW_SCHEMA = "file_name string, line string"


def read_stream(
    spark: SparkSession, path: str, schema: str, base_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over Parquet files at ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def follower_counts_stream(lines: DataFrame) -> DataFrame:
    """Running edge-line count per followee (``followee, count``)."""
    return parse_edges(lines).groupBy("followee").agg(F.count(F.lit(1)).alias("count"))


def graph_size_stream(lines: DataFrame) -> DataFrame:
    """Running distinct users (``kind = 'v'``) and relations (``'e'``): ``kind, n``.

    Every edge line yields its two users and its pair as keys; the stream
    keeps each key once (exact distinct counting keeps all seen keys in
    state), and counts new keys per kind.
    """
    edges = parse_edges(lines)
    keys = edges.select(
        F.explode(
            F.array(
                F.struct(F.lit("v").alias("kind"), F.col("follower").alias("a"), F.lit("").alias("b")),
                F.struct(F.lit("v").alias("kind"), F.col("followee").alias("a"), F.lit("").alias("b")),
                F.struct(F.lit("e").alias("kind"), F.col("follower").alias("a"), F.col("followee").alias("b")),
            )
        ).alias("k")
    ).select("k.*")
    return keys.dropDuplicates(["kind", "a", "b"]).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))


def pageview_series_stream(lines: DataFrame) -> DataFrame:
    """Running dense 30-day series per clean title: ``title, total_views, daily_views``.

    Lines of any date in the window count whenever they arrive.
    """
    return pv.daily_view_series(pv.clean_records(lines))


def hourly_views_stream(lines: DataFrame, on_time: DataFrame) -> DataFrame:
    """Running views per hour and clean title: ``hour_start, title, views``.

    ``on_time`` lists the files whose lines count, with their hours
    (``on_time_files``), so the sums depend neither on the size of the batches
    nor on their order.
    """
    records = pv.clean_records(lines).join(on_time, "file_name")
    return records.groupBy("hour_start", "title").agg(F.sum("views").alias("views"))


def run_to_table(stream: DataFrame, output_path: str, checkpoint_path: str, query_name: str | None = None):
    """Run an aggregating stream over everything available now, writing
    updated rows per micro-batch under ``output_path/batch_id=N``.

    Returns when the available input is processed. Calling it again with the
    same checkpoint continues with input that arrived since.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_latest(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame:
    """The current table: for each key, its row from the latest batch."""
    batches = spark.read.parquet(output_path)
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def hour_from_file_name(path):
    """The hour a dump file covers, from its name (``...-yyyyMMdd-HHmmss``, in UTC)."""
    date = F.substring_index(F.substring_index(path, "-", -2), "-", 1)
    hms = F.substring(F.substring_index(path, "-", -1), 1, 6)
    return F.try_to_timestamp(F.concat(date, hms, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))


def run_hourly_title_views(
    lines: DataFrame, output_path: str, checkpoint_path: str, watermark_hours: int = 6
) -> None:
    """Sum clean views per (hour, title) from a stream of dump files, dropping
    every file that arrives behind a ``watermark_hours`` watermark.

    Feed it one file per micro-batch in arrival order (``maxFilesPerTrigger``
    of 1 over a landing folder, which the file source reads oldest first).
    A file is dropped when an earlier batch held a file whose hour is more
    than ``watermark_hours`` newer than its own. The newest hour per batch is
    kept in ``output_path/hours``; each batch's sums go to
    ``output_path/views/batch_id=N``. Both are rewritten if a batch is
    replayed, so a restart neither loses nor double counts a file. Spark's
    own event-time watermark only promises to keep data inside the delay, so
    the rule is applied explicitly here.
    """
    limit = F.make_dt_interval(hours=F.lit(int(watermark_hours)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hours = batch.select(hour_from_file_name(F.col("file_name")).alias("hour_start")).where(
            F.col("hour_start").isNotNull()
        )
        newest = hours.agg(F.max("hour_start")).first()[0]
        prior = None
        if path_exists(spark, f"{output_path}/hours"):
            earlier = spark.read.parquet(f"{output_path}/hours").where(F.col("batch_id") < batch_id)
            prior = earlier.agg(F.max("newest")).first()[0]
        recs = pv.clean_records(batch).withColumn("hour_start", hour_from_file_name(F.col("file_name")))
        if prior is not None:
            recs = recs.where(F.col("hour_start") + limit >= F.lit(prior))
        sums = recs.groupBy("hour_start", "title").agg(F.sum("views").alias("views"))
        sums.write.mode("overwrite").parquet(f"{output_path}/views/batch_id={batch_id}")
        spark.createDataFrame([(newest,)], "newest timestamp").write.mode("overwrite").parquet(
            f"{output_path}/hours/batch_id={batch_id}"
        )

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly_title_views(spark: SparkSession, output_path: str) -> DataFrame:
    """``hour_start, title, views`` summed over all batches written so far."""
    return (
        spark.read.parquet(f"{output_path}/views")
        .groupBy("hour_start", "title")
        .agg(F.sum("views").alias("views"))
    )
