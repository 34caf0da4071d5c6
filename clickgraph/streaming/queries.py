"""Streaming and incremental queries over a folder of raw tables.

Each call runs its stream (or incremental merge) from the beginning in a new
working folder under the session's checkpoint folder, processes everything
available, and returns the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.arrivals import on_time_files
from ..session import checkpoint_dir, cut_lineage
from ..sources.readers import read_edge_table, read_hourly_files, read_pageview_table, table_path
from . import continuous as C
from . import incremental as I
from .crossings import popular_titles_stream


def _work_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/clickgraph-{name}-{uuid.uuid4().hex}"


def _table_stream(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    # A file stream source watches a folder or glob; a one-character class
    # turns the table's own path into a glob that matches just that table.
    path = table_path(folder, name)
    return C.read_stream(spark, path[:-1] + "[" + path[-1] + "]", schema, base_path=folder)


def streaming_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = _work_dir(spark, "follower-counts")
    lines = _table_stream(spark, folder, "follow_edges", C.EDGE_SCHEMA)
    C.run_to_table(C.follower_counts_stream(lines), f"{work}/out", f"{work}/state")
    return C.read_latest(spark, f"{work}/out", ["followee"])


def streaming_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    work = _work_dir(spark, "graph-size")
    lines = _table_stream(spark, folder, "follow_edges", C.EDGE_SCHEMA)
    C.run_to_table(C.graph_size_stream(lines), f"{work}/out", f"{work}/state")
    return graph_size_row(C.read_latest(spark, f"{work}/out", ["kind"]))


def graph_size_row(counts: DataFrame) -> DataFrame:
    """One row ``num_vertices, num_edges`` from per-kind counts."""
    return counts.agg(
        F.coalesce(F.max(F.when(F.col("kind") == "v", F.col("n"))), F.lit(0)).cast("bigint").alias("num_vertices"),
        F.coalesce(F.max(F.when(F.col("kind") == "e", F.col("n"))), F.lit(0)).cast("bigint").alias("num_edges"),
    )


def streaming_pageview_series(spark: SparkSession, folder: str) -> DataFrame:
    work = _work_dir(spark, "pageview-series")
    lines = _table_stream(spark, folder, "pageview_lines", C.PAGEVIEW_SCHEMA)
    C.run_to_table(C.pageview_series_stream(lines), f"{work}/out", f"{work}/state")
    return C.read_latest(spark, f"{work}/out", ["title"])


def streaming_pageview_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report's titles, from a stream in which each appears once it has over 100,000 views."""
    work = _work_dir(spark, "popular-titles")
    files = read_hourly_files(spark, table_path(folder, "hourly_files"))
    lines = _table_stream(spark, folder, "pageview_lines", C.PAGEVIEW_SCHEMA)
    C.run_to_table(popular_titles_stream(lines, files), f"{work}/out", f"{work}/state")
    return C.read_latest(spark, f"{work}/out", ["title"])


def incremental_edge_table(spark: SparkSession, folder: str, batch_files: int = 1) -> DataFrame:
    """Merge the follow export part file by part file into a stored edge table."""
    lines = read_edge_table(spark, table_path(folder, "follow_edges"))
    # One name per export part file: the list is as long as the export has parts.
    files = [r["src_file"] for r in lines.select("src_file").distinct().orderBy("src_file").collect()]
    table = I.edge_table(spark, _work_dir(spark, "edge-table"))
    return table.run(lines, files, "src_file", batch_files)


def incremental_pageview_series(spark: SparkSession, folder: str, batch_files: int = 120) -> DataFrame:
    """Merge hourly dump files, in arrival order, into a stored series table."""
    lines = read_pageview_table(spark, table_path(folder, "pageview_lines"))
    listing = read_hourly_files(spark, table_path(folder, "hourly_files"))
    # One name per delivered file (about 24 a day). Files that the listing lacks come last.
    arrived = lines.select("file_name").distinct().join(listing, "file_name", "left")
    files = [r["file_name"] for r in arrived.orderBy(F.asc_nulls_last("arrived_at"), "file_name").select("file_name").collect()]
    table = I.pageview_series_table(spark, _work_dir(spark, "pageview-series"))
    return table.run(lines, files, "file_name", batch_files)
