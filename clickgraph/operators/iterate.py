"""Driver loop support for iterative graph jobs.

Iterative jobs keep one DataFrame per round. ``Rounds`` writes each round's
frame as a Parquet table under the session's checkpoint folder and continues
from a scan of that table. So:

* the logical plan never grows with the round count (a round that reads the
  previous frame twice would otherwise double it every round);
* a lost executor never replays earlier rounds: the table is on the shared
  checkpoint storage, not in executor memory;
* aggregates observed while the table is written give the driver the
  per-round scalars (counts, sums) and nothing else, without a second job.

Each table is removed once the round after next no longer needs it; the last
one stays, since the result reads it.

``PlacedEdges`` keeps the edges where the per-user values meet them, so that a
round moves the values only.
"""

from __future__ import annotations

import functools
import math
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import Scratch, checkpoint_dir, cut_lineage
from .numbering import numbered_graph

# Target size of one shuffle partition of edges.
PARTITION_BYTES = 128 * 1024 * 1024
# Rough size of an edge row, of two numbers, while it is sorted or hashed.
ROW_BYTES = 64


def _remove(spark, path: str) -> None:
    """Delete a folder this run wrote, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


class Rounds:
    def __init__(self):
        self.count = 0
        self.written: list[tuple[object, str]] = []
        self.prefix = None

    def _path(self, spark) -> str:
        if self.prefix is None:
            self.prefix = f"{checkpoint_dir(spark).rstrip('/')}/clickgraph-rounds-{uuid.uuid4().hex}"
        return f"{self.prefix}/round-{self.count:05d}"

    def materialize(self, df: DataFrame, summary: list[Column]):
        """Write ``df``, return a scan of it and the row of ``summary`` aggregates."""
        spark = df.sparkSession
        self.count += 1
        path = self._path(spark)
        # The summary is observed while the table is written: one job, not two.
        observation = Observation(f"round-{uuid.uuid4().hex}")
        df.observe(observation, *summary).write.mode("errorifexists").parquet(path)
        row = observation.get
        table = spark.read.parquet(path)
        self.written.append((spark, path))
        # The frame of two rounds ago is no longer read by anything.
        while len(self.written) > 2:
            old_spark, old_path = self.written.pop(0)
            _remove(old_spark, old_path)
        return table, row

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the final result so that it no longer depends on round tables."""
        spark = df.sparkSession
        self.count += 1
        path = self._path(spark)
        df.write.mode("errorifexists").parquet(path)
        self.clear()
        return spark.read.parquet(path)

    def clear(self) -> None:
        """Remove the tables of all rounds; nothing may read them any more."""
        for old_spark, old_path in self.written:
            _remove(old_spark, old_path)
        self.written = []


@contextmanager
def shuffle_partitions(spark, n: int):
    """Run the enclosed jobs with ``n`` shuffle partitions, then restore the setting."""
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def partitions_for(spark, rows: int, bytes_per_row: int) -> int:
    """Enough partitions for ``rows`` rows of ``bytes_per_row`` to stay near
    ``PARTITION_BYTES`` each, and at least one per core."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores, math.ceil(rows * bytes_per_row / PARTITION_BYTES))


class PlacedEdges:
    """Edges that stay where the values of their users in column ``at`` meet them.

    The edges are dealt out by ``at`` once and cached, so a round moves only
    the per-user values. A user with more edges than a quarter of an even
    partition is split over several places by the ``other`` column, and its
    value goes to each; at most four such users exist per partition.
    """

    def __init__(self, edges: DataFrame, at: str, other: str):
        self.at, self.other, self.scratch = at, other, Scratch()
        parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        table = self.scratch.table(edges, "edges")
        most = table.count() // (4 * parts) + 1
        counts = table.groupBy(F.col(at).alias("_user")).agg(F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") > most)
        self.split = self.scratch.table(counts.select("_user", F.ceil(F.col("_lines") / most).cast("int").alias("_places")), "split-users")
        place = F.pmod(F.xxhash64(other), F.coalesce("_places", F.lit(1))).cast("int")
        placed = table.join(self.split, table[at] == F.col("_user"), "left").select(*table.columns, place.alias("_place"))
        # Kept in the order of the join, so that no round sorts the edges again.
        self.edges = placed.repartition(parts, at, "_place").sortWithinPartitions(at, "_place").persist(StorageLevel.MEMORY_AND_DISK)

    def meet(self, values: DataFrame) -> DataFrame:
        """The edges joined with ``values`` on the column ``at``."""
        places = F.sequence(F.lit(0), F.coalesce("_places", F.lit(1)) - 1)
        spread = values.join(self.split, values[self.at] == F.col("_user"), "left").select(*values.columns, F.explode(places).alias("_place"))
        return self.edges.join(spread, [self.at, "_place"]).drop("_place")

    def release(self) -> None:
        """Drop the cached edges and the tables behind them."""
        self.edges.unpersist()
        self.scratch.clear()


def on_numbers(*named: str):
    """Run an iterative graph job on numbered users, with shuffles sized by its edges.

    The decorated function gets its first argument, the edges ``follower,
    followee``, as numbers, and the distinct users as ``users``. The columns
    ``named`` of its result hold numbers of users and get the ids back. Edges
    that are numbers already are passed on as they are, so one job can run
    another on its own numbered graph.

    The largest table such a job moves holds its edges, so their number sets
    the number of shuffle partitions, not a session-wide default tuned for
    other work.
    """

    def decorate(fn):
        @functools.wraps(fn)
        def wrapper(edges: DataFrame, *args, **kwargs):
            if edges.schema["follower"].dataType != StringType():
                return fn(edges, *args, **kwargs)
            with numbered_graph(edges) as graph, sized_by_edges(graph.edges):
                result = fn(graph.edges, *args, users=graph.users.select("user_id"), **kwargs)
                return cut_lineage(graph.named(result, *named), "named") if named else result

        return wrapper

    return decorate


def sized_by_edges(numbered: DataFrame):
    """Shuffle partitions for jobs over these edges, whose users are numbers."""
    spark = numbered.sparkSession
    return shuffle_partitions(spark, partitions_for(spark, numbered.count(), ROW_BYTES))
