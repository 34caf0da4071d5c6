"""Whole jobs over real dump files: the raw tables are written out as hourly
text files (some gzip-compressed) and export part files, the jobs read those,
and what they write must equal the table-based queries."""

import gzip
import os
import tempfile
from collections import defaultdict

import duckdb
import pytest

from clickgraph.plans import graph_queries as gq
from clickgraph.plans import jobs
from clickgraph.plans import pageview_queries as pq

from .compare import assert_same_rows


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    if path.endswith(".gz"):
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


@pytest.fixture(scope="module")
def dumps(tables):
    folder = tables["sf0.001"]
    root = tempfile.mkdtemp(prefix="clickgraph-jobs-")
    by_file = defaultdict(list)
    for name, line in duckdb.sql(f"SELECT file_name, line FROM read_parquet('{folder}/pageview_lines.parquet')").fetchall():
        assert "\n" not in line and "\r" not in line
        by_file[name].append(line)
    for name, lines in by_file.items():
        _write_lines(os.path.join(root, "logs", name), lines)
    by_part = defaultdict(list)
    for line, src in duckdb.sql(f"SELECT line, src_file FROM read_parquet('{folder}/follow_edges.parquet')").fetchall():
        by_part[src].append(line)
    for name, lines in by_part.items():
        _write_lines(os.path.join(root, "export", name), lines)
    return {"root": root, "folder": folder, "logs": f"{root}/logs", "export": f"{root}/export"}


def test_pageview_report_job(spark, dumps):
    out = f"{dumps['root']}/report"
    written = jobs.pageview_report_job(spark, f"{dumps['logs']}/dumps/pageviews/*/*", out)
    expected = pq.pageview_report(spark, dumps["folder"]).collect()
    assert_same_rows(written.collect(), expected, label="pageview report")
    with pytest.raises(Exception):
        jobs.pageview_report_job(spark, f"{dumps['logs']}/dumps/pageviews/*/*", out)


def test_pageview_records_job(spark, dumps):
    rec, rej = f"{dumps['root']}/records", f"{dumps['root']}/rejects"
    jobs.build_pageview_records(spark, f"{dumps['logs']}/dumps/pageviews/*/*", rec, rej)
    records = spark.read.parquet(rec).drop("file_name").collect()
    expected = pq.pageview_records(spark, dumps["folder"]).drop("file_name").collect()
    assert_same_rows(records, expected, label="records")
    rejects = spark.read.parquet(rej).select("line", "reason").collect()
    assert_same_rows(rejects, pq.pageview_rejects(spark, dumps["folder"]).select("line", "reason").collect())


def test_edge_jobs(spark, dumps):
    root = dumps["root"]
    table = jobs.build_edge_table(spark, dumps["export"] + "/graph", f"{root}/edges", f"{root}/edge_rejects")
    assert_same_rows(table.collect(), gq.edge_table_build(spark, dumps["folder"]).collect())
    # The text reader names a line's source by its file name alone.
    rejects = spark.read.parquet(f"{root}/edge_rejects").select("line", "reason").collect()
    assert_same_rows(rejects, gq.edge_line_validation(spark, dumps["folder"]).select("line", "reason").collect())

    top = jobs.top_followed_job(spark, dumps["export"] + "/graph", f"{root}/top_text", f"{root}/top_parquet")
    expected = gq.top_followed(spark, dumps["folder"]).collect()
    assert_same_rows(top.collect(), expected)
    assert spark.read.parquet(f"{root}/top_parquet").columns == ["followee", "count"]
    assert_same_rows(spark.read.parquet(f"{root}/top_parquet").collect(), expected)

    ranks = jobs.pagerank_report_job(spark, dumps["export"] + "/graph", f"{root}/ranks")
    assert_same_rows(ranks.collect(), gq.pagerank_report(spark, dumps["folder"]).collect(), rel=1e-12)
