"""Streaming and incremental tables end equal to the batch queries, across
several micro-batches and after a stop and restart."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from clickgraph.plans import graph_queries as gq
from clickgraph.plans import pageview_queries as pq
from clickgraph.sources.readers import read_edge_table, read_pageview_table
from clickgraph.streaming import continuous as C
from clickgraph.streaming import incremental as I
from clickgraph.streaming import queries as sq

from .compare import assert_same_rows


def test_registered_streams_equal_batch(spark, tables):
    folder = tables["sf0.001"]
    assert_same_rows(sq.streaming_follower_counts(spark, folder).collect(), gq.follower_counts(spark, folder).collect())
    assert_same_rows(sq.streaming_graph_size(spark, folder).collect(), gq.graph_size(spark, folder).collect())
    assert_same_rows(
        sq.streaming_pageview_series(spark, folder).collect(), pq.daily_view_series(spark, folder).collect()
    )


def _split(spark, df, parts, out):
    """Write ``df`` as ``parts`` Parquet files (one folder each) in table order."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    n = indexed.count()
    paths = []
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        piece = indexed.orderBy("_i").limit(hi).orderBy(F.desc("_i")).limit(hi - lo).drop("_i")
        path = f"{out}/part-{p}"
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_resumes_without_recounting(spark, tables):
    folder = tables["sf0.001"]
    root = tempfile.mkdtemp(prefix="clickgraph-stream-")
    lines = read_edge_table(spark, f"{folder}/follow_edges.parquet")
    staged = _split(spark, lines, 4, f"{root}/staged")
    source = f"{root}/source"
    # First run sees two of the four files.
    for i, path in enumerate(staged[:2]):
        spark.read.parquet(path).coalesce(1).write.parquet(f"{source}/f{i}")
    counts = C.follower_counts_stream(C.read_stream(spark, f"{source}/*", C.EDGE_SCHEMA, max_files_per_trigger=1))
    sizes = C.graph_size_stream(C.read_stream(spark, f"{source}/*", C.EDGE_SCHEMA, max_files_per_trigger=1))
    C.run_to_table(counts, f"{root}/counts", f"{root}/counts_state")
    C.run_to_table(sizes, f"{root}/sizes", f"{root}/sizes_state")
    # The rest lands later; the restarted queries pick up only the new files.
    for i, path in enumerate(staged[2:], start=2):
        spark.read.parquet(path).coalesce(1).write.parquet(f"{source}/f{i}")
    counts = C.follower_counts_stream(C.read_stream(spark, f"{source}/*", C.EDGE_SCHEMA, max_files_per_trigger=1))
    sizes = C.graph_size_stream(C.read_stream(spark, f"{source}/*", C.EDGE_SCHEMA, max_files_per_trigger=1))
    C.run_to_table(counts, f"{root}/counts", f"{root}/counts_state")
    C.run_to_table(sizes, f"{root}/sizes", f"{root}/sizes_state")
    assert spark.read.parquet(f"{root}/counts").select("batch_id").distinct().count() >= 4
    assert_same_rows(
        C.read_latest(spark, f"{root}/counts", ["followee"]).collect(), gq.follower_counts(spark, folder).collect()
    )
    assert_same_rows(
        sq.graph_size_row(C.read_latest(spark, f"{root}/sizes", ["kind"])).collect(),
        gq.graph_size(spark, folder).collect(),
    )


def test_incremental_edge_table_resumes(spark, tables, monkeypatch):
    monkeypatch.setattr(I, "MERGE_EVERY", 3)
    folder = tables["sf0.01"]
    lines = read_edge_table(spark, f"{folder}/follow_edges.parquet")
    # Made-up export parts: split the lines over five part files by hash.
    parts = lines.withColumn("src_file", F.concat(F.lit("graph/part-"), (F.abs(F.hash("line")) % 5).cast("string")))
    files = [f"graph/part-{i}" for i in range(5)]
    root = tempfile.mkdtemp(prefix="clickgraph-merge-")
    first = I.edge_table(spark, root)
    first.run(parts, files[:2], "src_file", 1)
    assert first.version() == 2
    # A stop after writing a merged table but before recording its files: the
    # half-done batch is ignored and redone.
    I.edge_table_merge(first.table()).write.parquet(f"{root}/merged/v=3")
    again = I.edge_table(spark, root)
    result = again.run(parts, files, "src_file", 2)
    assert again.version() == 4
    assert_same_rows(result.collect(), gq.edge_table_build(spark, folder).collect())
    # Running again merges nothing new.
    assert again.run(parts, files, "src_file", 2).count() == result.count() and again.version() == 4


def test_merged_batches_are_removed(spark, monkeypatch):
    monkeypatch.setattr(I, "MERGE_EVERY", 2)
    lines = spark.createDataFrame([(f"{i}\t{i % 2}", f"part-{i}") for i in range(5)], "line string, src_file string")
    root = tempfile.mkdtemp(prefix="clickgraph-merge-")
    result = I.edge_table(spark, root).run(lines, [f"part-{i}" for i in range(5)], "src_file", 1)
    assert sorted((r.follower, r.followee, r.lines) for r in result.collect()) == [(str(i), str(i % 2), 1) for i in range(5)]
    assert [sorted(p.name for p in Path(root, kind).iterdir()) for kind in ("batches", "merged")] == [["v=5"], ["v=4"]]


def test_merged_tables_are_not_rewritten_by_every_merge(spark, monkeypatch):
    monkeypatch.setattr(I, "MERGE_EVERY", 2)
    lines = spark.createDataFrame([("a\tb", f"part-{i}") for i in range(6)], "line string, src_file string")
    root = tempfile.mkdtemp(prefix="clickgraph-spans-")
    result = I.edge_table(spark, root).run(lines, [f"part-{i}" for i in range(6)], "src_file", 1)
    assert [tuple(r) for r in result.collect()] == [("a", "b", 6)]
    # The sixth merge joins the fifth batch only.
    assert [spark.read.parquet(f"{root}/{piece}").first().lines for piece in ("merged/v=4", "spans/v=6")] == [4, 2]


def test_incremental_series_equals_full_recompute(spark, tables):
    folder = tables["sf0.001"]
    result = sq.incremental_pageview_series(spark, folder, batch_files=200)
    assert_same_rows(result.collect(), pq.daily_view_series(spark, folder).collect())
