"""Whole jobs: read raw dumps, compute, and write the outputs.

Every job takes input and output paths. Inputs are raw text dumps (the hourly
page-view files or the tab-separated follow export) or Parquet tables with
the same raw columns; outputs are written once and never overwrite an
existing path. Each job returns the DataFrame it wrote, read back from the
written files, so callers can check or reuse what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import pageviews as pv
from ..operators import pagerank as PR
from ..functions.rules import ENGLISH_DOMAINS, WINDOW_DAYS, WINDOW_START
from ..operators.archive import merge_deliveries, read_archive
from ..operators.edges import edge_line_flaws, parse_edges
from ..operators.title_search import title_completions
from ..session import scratch_tables
from ..sources.readers import read_edge_files, read_edge_table, read_hourly_files, read_pageview_files, read_pageview_table
from ..sources.sinks import published, write_parquet, write_text_lines


def _pageview_input(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "text":
        return read_pageview_files(spark, path)
    if fmt == "parquet":
        return read_pageview_table(spark, path)
    raise ValueError("input format must be 'text' or 'parquet'")


def _edge_input(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "text":
        return read_edge_files(spark, path)
    if fmt == "parquet":
        return read_edge_table(spark, path)
    raise ValueError("input format must be 'text' or 'parquet'")


def build_pageview_records(
    spark: SparkSession,
    input_path: str,
    records_path: str,
    rejects_path: str | None = None,
    input_format: str = "text",
    start: str = WINDOW_START,
    days: int = WINDOW_DAYS,
    domains=ENGLISH_DOMAINS,
) -> DataFrame:
    """Clean raw hourly lines into a Parquet table of article views of ``domains``.

    Rejected lines, with the first rule each fails, go to ``rejects_path``
    (the quarantine table) when it is given. Both come from one pass that
    reads and decodes every line once.
    """
    lines = _pageview_input(spark, input_path, input_format)
    rules = {"start": start, "days": days, "domains": domains}
    if rejects_path:
        with scratch_tables() as scratch:
            judged = scratch.table(pv.judged_lines(lines, **rules), "judged-lines")
            clean = judged.where("reason is null").select("file_name", "log_date", "domain", "title", "views")
            write_parquet(clean, records_path)
            write_parquet(judged.where("reason is not null").select("file_name", "line", "reason"), rejects_path)
    else:
        write_parquet(pv.clean_records(lines, **rules), records_path)
    return spark.read.parquet(records_path)


def pageview_report_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "text",
    strict: bool = False,
    start: str = WINDOW_START,
    days: int = WINDOW_DAYS,
    threshold: int = pv.POPULAR_THRESHOLD,
    domains=ENGLISH_DOMAINS,
) -> DataFrame:
    """The whole log job: clean, build the series of ``days`` days from
    ``start``, keep titles with more than ``threshold`` views, and write
    ``total<TAB>title<TAB>views of each day`` text lines.

    With ``strict`` the job fails on a kept line whose views are not an
    integer, rather than leaving that line out. The output appears when it is
    whole: a run that fails leaves no folder behind.
    """
    lines = _pageview_input(spark, input_path, input_format)
    records = pv.clean_records(lines, strict=strict, start=start, days=days, domains=domains)
    report = pv.popular_series(pv.daily_view_series(records, start, days), threshold)
    with published(spark, output_path) as path:
        write_text_lines(pv.format_pageview_report(report), path)
    return pv.parse_pageview_report(spark.read.text(output_path, lineSep="\n")).select("total_views", "title", "daily_views")


def merge_view_archive(spark: SparkSession, input_path: str, listing_path: str, archive_path: str, input_format: str = "text") -> DataFrame:
    """Merge dump files into the hourly view archive of all projects.

    The archive is made if there is none. Unlike other outputs it may exist:
    an hour that was delivered again replaces that hour and no other. The
    listing names files as the input does: text input by their full paths.
    """
    merge_deliveries(_pageview_input(spark, input_path, input_format), read_hourly_files(spark, listing_path), archive_path)
    return read_archive(spark, archive_path)


def build_title_lookup(spark: SparkSession, input_path: str, lookup_path: str, input_format: str = "text", k: int = 10) -> DataFrame:
    """Write the search box's table: for every prefix, the ``k`` most-viewed articles that start with it."""
    totals = pv.clean_records(_pageview_input(spark, input_path, input_format)).groupBy("title").agg(F.sum("views").alias("total_views"))
    write_parquet(title_completions(totals, k), lookup_path)
    return spark.read.parquet(lookup_path)


def build_edge_table(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    rejects_path: str | None = None,
    input_format: str = "text",
) -> DataFrame:
    """Parse the follow export into a Parquet table of distinct relations with
    their line counts; malformed lines go to ``rejects_path``."""
    lines = _edge_input(spark, input_path, input_format)
    write_parquet(G.edge_table(parse_edges(lines)), table_path)
    if rejects_path:
        write_parquet(edge_line_flaws(lines), rejects_path)
    return spark.read.parquet(table_path)


def top_followed_job(
    spark: SparkSession,
    input_path: str,
    text_path: str | None = None,
    parquet_path: str | None = None,
    k: int = 100,
    input_format: str = "text",
) -> DataFrame:
    """The ``k`` most-followed users, as ``user<TAB>count`` text and/or a Parquet
    table with columns followee and count."""
    top = G.top_followed(G.follower_counts(parse_edges(_edge_input(spark, input_path, input_format))), k)
    if parquet_path:
        write_parquet(top, parquet_path)
        top = spark.read.parquet(parquet_path)
    if text_path:
        write_text_lines(G.format_follower_report(top), text_path)
        parts = F.split(F.col("value"), "\t", -1)
        top = spark.read.text(text_path, lineSep="\n").select(
            F.get(parts, 0).alias("followee"), F.get(parts, 1).cast("bigint").alias("count")
        )
    return top


def pagerank_report_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "text",
    rounds: int = PR.ITERATIONS,
    damping: float = PR.DAMPING,
) -> DataFrame:
    """``rounds`` rounds of the job's PageRank, written as ``user<TAB>rank`` text lines."""
    ranks = PR.pagerank(parse_edges(_edge_input(spark, input_path, input_format)), rounds, damping, mode="report")
    write_text_lines(PR.format_rank_report(ranks), output_path)
    return PR.parse_rank_report(spark.read.text(output_path, lineSep="\n"))


def graph_size_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "text") -> DataFrame:
    """The numbers of users and of distinct relations, written as one line ``users<TAB>relations``."""
    size = G.graph_size(parse_edges(_edge_input(spark, input_path, input_format)))
    write_text_lines(size.select(F.concat_ws("\t", "num_vertices", "num_edges").alias("value")), output_path)
    parts = F.split("value", "\t")
    return spark.read.text(output_path).select(parts[0].cast("bigint").alias("num_vertices"), parts[1].cast("bigint").alias("num_edges"))


def build_user_profiles(
    spark: SparkSession,
    input_path: str,
    profiles_path: str,
    size_path: str,
    rejects_path: str,
    input_format: str = "text",
    rounds: int = PR.ITERATIONS,
    damping: float = PR.DAMPING,
) -> DataFrame:
    """Refresh all tables of the follow graph from its export in one run.

    Writes a profile per user (``user_id, followers, following, mutuals,
    rank``), the graph's size (``num_vertices, num_edges``) and the flawed
    lines. The lines are shuffled once, into the distinct relations that all
    measures and the ranking start from.
    """
    lines = _edge_input(spark, input_path, input_format)
    write_parquet(edge_line_flaws(lines), rejects_path)
    with scratch_tables() as scratch:
        relations = scratch.table(G.edge_table(parse_edges(lines)), "relations")
        repeated = relations.select("follower", "followee", F.explode(F.sequence(F.lit(1), "lines")).alias("line"))
        ranks = PR.pagerank(repeated.select("follower", "followee"), rounds, damping, mode="report")
        write_parquet(G.user_profiles(relations).join(ranks, "user_id", "left"), profiles_path)
        profiles = spark.read.parquet(profiles_path)
        size = profiles.agg(F.count("*").alias("num_vertices")).crossJoin(relations.agg(F.count("*").alias("num_edges")))
        write_parquet(size, size_path)
    return profiles
