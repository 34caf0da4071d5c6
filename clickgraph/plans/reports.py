"""The writing jobs over the tables of a folder.

Each function runs its job with new output paths on the session's shared
storage and returns what was written, read back. The outputs are deleted when
the session's JVM ends; call ``jobs`` to keep them.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ..operators.pageviews import rejected_lines
from ..session import delete_at_exit, new_path
from ..sources.readers import read_pageview_table, table_path
from . import jobs


def pageview_records(spark: SparkSession, folder: str) -> DataFrame:
    """The table of clean English article views; rejected lines are quarantined beside it."""
    return _clean(spark, folder)[0]


def pageview_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: every rejected page-view line with the first rule it fails."""
    return _clean(spark, folder)[1]


def _clean(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    records, rejects = new_path(spark, "records"), new_path(spark, "rejects")
    clean = jobs.build_pageview_records(spark, table_path(folder, "pageview_lines"), records, rejects, "parquet")
    delete_at_exit(spark, records)
    delete_at_exit(spark, rejects)
    return clean, spark.read.parquet(rejects)


def pageview_report(spark: SparkSession, folder: str) -> DataFrame:
    """The text report of titles with over 100,000 views in the window, with their daily series."""
    path = new_path(spark, "pageview-report")
    report = jobs.pageview_report_job(spark, table_path(folder, "pageview_lines"), path, "parquet")
    delete_at_exit(spark, path)
    return report


def german_fortnight_report(spark: SparkSession, folder: str) -> DataFrame:
    """The text report of German titles with over 1,000 views in the 14 days from 2018-03-19."""
    path = new_path(spark, "period-report")
    period = {"start": "2018-03-19", "days": 14, "threshold": 1000, "domains": ("de", "de.m")}
    report = jobs.pageview_report_job(spark, table_path(folder, "pageview_lines"), path, "parquet", **period)
    delete_at_exit(spark, path)
    return report


def strict_pageview_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row about a strict run of the report: ``status, bad_lines, titles``.

    The run fails, and writes nothing, if a line that passes every other rule
    has views that are not an integer; ``bad_lines`` counts those lines.
    """
    source, path = table_path(folder, "pageview_lines"), new_path(spark, "strict-report")
    bad = rejected_lines(read_pageview_table(spark, source)).where("reason = 'views'").count()
    try:
        titles = jobs.pageview_report_job(spark, source, path, "parquet", strict=True).count()
    except PySparkException:
        # Any other failure than that of a bad line is one of the run itself.
        if not bad:
            raise
        return spark.createDataFrame([("failed", bad, 0)], "status string, bad_lines long, titles long")
    delete_at_exit(spark, path)
    return spark.createDataFrame([("written", bad, titles)], "status string, bad_lines long, titles long")


def view_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly views of every project, domain and title; of an hour delivered again, those of the last file."""
    path = new_path(spark, "view-archive")
    archive = jobs.merge_view_archive(spark, table_path(folder, "pageview_lines"), table_path(folder, "hourly_files"), path, "parquet")
    delete_at_exit(spark, path)
    return archive


def title_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-viewed articles for everything a reader may have typed into a search box."""
    path = new_path(spark, "title-lookup")
    lookup = jobs.build_title_lookup(spark, table_path(folder, "pageview_lines"), path, "parquet")
    delete_at_exit(spark, path)
    return lookup


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of every user; flawed lines and the graph's size are written beside it."""
    paths = [new_path(spark, name) for name in ("profiles", "graph-size", "edge-rejects")]
    profiles = jobs.build_user_profiles(spark, table_path(folder, "follow_edges"), *paths, "parquet")
    for path in paths:
        delete_at_exit(spark, path)
    return profiles


def edge_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table of distinct relations with their line counts; malformed lines are quarantined beside it."""
    return _edges(spark, folder)[0]


def edge_flaws(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: export lines that are not exactly two nonempty ids."""
    return _edges(spark, folder)[1]


def _edges(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    table, rejects = new_path(spark, "edges"), new_path(spark, "edge-rejects")
    edges = jobs.build_edge_table(spark, table_path(folder, "follow_edges"), table, rejects, "parquet")
    delete_at_exit(spark, table)
    delete_at_exit(spark, rejects)
    return edges, spark.read.parquet(rejects)


def top_followed_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text report of the 100 most-followed users."""
    path = new_path(spark, "top-followed-text")
    top = jobs.top_followed_job(spark, table_path(folder, "follow_edges"), text_path=path, input_format="parquet")
    delete_at_exit(spark, path)
    return top


def top_followed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet table of the 100 most-followed users."""
    path = new_path(spark, "top-followed-table")
    top = jobs.top_followed_job(spark, table_path(folder, "follow_edges"), parquet_path=path, input_format="parquet")
    delete_at_exit(spark, path)
    return top


def pagerank_report(spark: SparkSession, folder: str) -> DataFrame:
    """The text report of ten rounds of PageRank; users who receive nothing drop out."""
    path = new_path(spark, "pagerank-report")
    ranks = jobs.pagerank_report_job(spark, table_path(folder, "follow_edges"), path, "parquet")
    delete_at_exit(spark, path)
    return ranks
