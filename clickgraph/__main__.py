"""Command line: ``python -m clickgraph JOB INPUT OUTPUT [options]``.

Jobs:

  pageview-report   INPUT hourly dump files, OUTPUT folder of text lines
  pageview-records  INPUT hourly dump files, OUTPUT Parquet table (--rejects PATH)
  edge-table        INPUT follow export files, OUTPUT Parquet table (--rejects PATH)
  top-followed      INPUT follow export files, OUTPUT folder of text lines (--parquet PATH)
  pagerank          INPUT follow export files, OUTPUT folder of text lines
  graph-size        INPUT follow export files, OUTPUT folder with one text line

Run it with ``spark-submit -m clickgraph ...`` or any Python that can start a
Spark session; the session's own settings (master, checkpoint folder) apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .functions.rules import ENGLISH_DOMAINS, WINDOW_DAYS, WINDOW_START
from .operators.pagerank import DAMPING, ITERATIONS
from .operators.pageviews import POPULAR_THRESHOLD
from .plans import jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickgraph")
    parser.add_argument(
        "job", choices=["pageview-report", "pageview-records", "edge-table", "top-followed", "pagerank", "graph-size"]
    )
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["text", "parquet"], default="text", help="input format")
    parser.add_argument("--rejects", help="quarantine table for rejected lines")
    parser.add_argument("--parquet", help="also write the top-followed table as Parquet here")
    parser.add_argument(
        "--strict", action="store_true", help="pageview-report: fail on non-integer views of a kept line"
    )
    parser.add_argument("--start", default=WINDOW_START, help="page views: first day, yyyy-mm-dd")
    parser.add_argument("--days", type=int, default=WINDOW_DAYS, help="page views: number of days")
    parser.add_argument("--domains", nargs="+", default=ENGLISH_DOMAINS, help="page views: domain codes to keep")
    parser.add_argument("--threshold", type=int, default=POPULAR_THRESHOLD, help="pageview-report: views a title must exceed")
    parser.add_argument("--top", type=int, default=100, help="top-followed: number of users")
    parser.add_argument("--rounds", type=int, default=ITERATIONS, help="pagerank: number of rounds")
    parser.add_argument("--damping", type=float, default=DAMPING, help="pagerank: share of rank handed on")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clickgraph-{args.job}").getOrCreate()
    window = {"start": args.start, "days": args.days, "domains": args.domains}
    if args.job == "pageview-report":
        jobs.pageview_report_job(spark, args.input, args.output, args.format, args.strict, threshold=args.threshold, **window)
    elif args.job == "pageview-records":
        jobs.build_pageview_records(spark, args.input, args.output, args.rejects, args.format, **window)
    elif args.job == "edge-table":
        jobs.build_edge_table(spark, args.input, args.output, args.rejects, args.format)
    elif args.job == "top-followed":
        jobs.top_followed_job(spark, args.input, args.output, args.parquet, args.top, args.format)
    elif args.job == "pagerank":
        jobs.pagerank_report_job(spark, args.input, args.output, args.format, args.rounds, args.damping)
    else:
        jobs.graph_size_job(spark, args.input, args.output, args.format)


if __name__ == "__main__":
    main()
