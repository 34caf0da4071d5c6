"""Incremental tables: merge input files into a stored table one batch at a
time, and resume after a stop without merging any file twice.

The stored table lives under one folder:

* ``batches/v=N``: the aggregate of batch N alone (Parquet);
* ``spans/v=N``: in place of every ``MERGE_EVERY``-th batch, that batch and all
  since the last such table; every ``MERGE_EVERY``-th of these joins the spans
  before it in the same way, and so on, so a row is rewritten once per level
  and not with every merge. One that goes back to batch 1 is ``merged/v=N``;
* ``done/v=N``: the names of the files of batch N (Parquet).

A run first puts the lines of each batch together, so a batch reads only its
own files. It writes its aggregate first and its file
list second. The newest version with both parts is the committed one; an
aggregate without its file list (a stop in between) is ignored and rewritten
on restart. Reading the table adds up its few pieces in one aggregation. Files are taken in the order given (for dump files,
arrival order) and only files not yet listed in ``done`` are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import pageviews as pv
from ..operators.edges import parse_edges
from ..session import delete_at_exit, delete_path, new_path

MERGE_EVERY = 16


def _committed_version(spark: SparkSession, root: str) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    done = jvm.org.apache.hadoop.fs.Path(f"{root}/done")
    fs = done.getFileSystem(conf)
    if not fs.exists(done):
        return 0
    best = 0
    for status in fs.listStatus(done):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            best = max(best, int(name[2:]))
    return best


class IncrementalTable:
    """A keyed table built by merging batches of input files."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        aggregate: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
        schema: str,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.aggregate = aggregate
        self.merge = merge
        self.schema = schema
        self._written: set[str] = set()

    def version(self) -> int:
        return _committed_version(self.spark, self.root)

    @staticmethod
    def _span(version: int) -> int:
        """How many batches, up to its own, the piece written with ``version`` holds."""
        span = 1
        while version % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        return span

    def _path(self, version: int) -> str:
        span = self._span(version)
        return f"{self.root}/{'batches' if span == 1 else 'merged' if span == version else 'spans'}/v={version}"

    def _pieces(self, version: int, since: int = 0) -> list[str]:
        """The folders that together hold the batches after ``since`` up to ``version``."""
        pieces = []
        while version > since:
            pieces.append(self._path(version))
            version -= self._span(version)
        return pieces

    def _read(self, pieces: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*pieces)

    def table(self) -> DataFrame:
        """The committed table; read it before merging further batches, which may replace its files."""
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        pieces = self._pieces(v)
        rows = self._read(pieces)
        return self.merge(rows) if len(pieces) > 1 else rows

    def done_files(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], "file string")
        return self.spark.read.parquet(*[f"{self.root}/done/v={i}" for i in range(1, v + 1)])

    def merge_batch(self, lines: DataFrame, files: list[str], file_column: str) -> None:
        """Merge the lines of ``files`` (skipping any already merged) as one batch."""
        done = {r["file"] for r in self.done_files().collect()} if self.version() else set()
        todo = [f for f in files if f not in done]
        if todo:
            self._merge(self.version() + 1, lines.where(F.col(file_column).isin(todo)), todo)

    def _merge(self, v: int, lines: DataFrame, files: list[str]) -> None:
        """Write batch ``v``, the ``lines`` of ``files``."""
        rows = self.aggregate(lines)
        joined = self._pieces(v - 1, since=v - self._span(v))
        if joined:
            rows = self.merge(self._read(joined).unionByName(rows))
        rows.write.mode("overwrite").parquet(self._path(v))
        self._written.add(self._path(v))
        names = self.spark.createDataFrame([(f,) for f in files], "file string")
        names.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/done/v={v}")
        # Pieces that an earlier run wrote stay.
        for path in self._written.intersection(joined):
            delete_path(self.spark, path)
            self._written.remove(path)

    def run(self, lines: DataFrame, ordered_files: list[str], file_column: str, batch_files: int) -> DataFrame:
        """Merge all ``ordered_files`` in batches of ``batch_files``; returns the table."""
        done = {r["file"] for r in self.done_files().collect()} if self.version() else set()
        pending = [f for f in dict.fromkeys(ordered_files) if f not in done]
        batches = [pending[i : i + batch_files] for i in range(0, len(pending), batch_files)]
        if not batches:
            return self.table()
        first = self.version() + 1
        staged = new_path(self.spark, "batch-lines")
        numbers = self.spark.createDataFrame([(f, v) for v, files in enumerate(batches, first) for f in files], f"{file_column} string, batch int")
        # One row per file to merge. Rebalancing splits the lines of a large batch over several tasks.
        numbered = lines.join(F.broadcast(numbers), file_column).hint("rebalance", F.col("batch"))
        numbered.write.partitionBy("batch").parquet(staged)
        delete_at_exit(self.spark, staged)
        by_batch = self.spark.read.schema(numbered.schema).parquet(staged)
        for v, files in enumerate(batches, first):
            self._merge(v, by_batch.where(F.col("batch") == v).select(*lines.columns), files)
        delete_path(self.spark, staged)
        return self.table()


# ------------------------------------------------------------ the two tables


def edge_table_aggregate(lines: DataFrame) -> DataFrame:
    return G.edge_table(parse_edges(lines))


def edge_table_merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("follower", "followee").agg(F.sum("lines").alias("lines"))


def edge_table(spark: SparkSession, root: str) -> IncrementalTable:
    """The distinct-relation table with line counts, merged by export part file."""
    return IncrementalTable(
        spark, root, edge_table_aggregate, edge_table_merge, "follower string, followee string, lines bigint"
    )


def series_aggregate(lines: DataFrame) -> DataFrame:
    return pv.daily_view_series(pv.clean_records(lines))


def series_merge(rows: DataFrame, days: int = 30) -> DataFrame:
    """Add series of the same title element by element."""
    return rows.groupBy("title").agg(
        F.sum("total_views").alias("total_views"),
        F.array(*[F.sum(F.col("daily_views")[i]) for i in range(days)]).alias("daily_views"),
    )


def pageview_series_table(spark: SparkSession, root: str) -> IncrementalTable:
    """The per-title 30-day series table, merged by hourly dump file."""
    return IncrementalTable(
        spark, root, series_aggregate, series_merge, "title string, total_views bigint, daily_views array<bigint>"
    )
