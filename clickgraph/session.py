"""Session helpers: scratch tables on the cluster's shared storage."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    That is the checkpoint folder the session already has, else the one named
    by ``spark.checkpoint.dir``, else a folder in the session's warehouse,
    which every executor can reach as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(folder)
        current = sc.getCheckpointDir()
    return current


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it wants it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def new_path(spark: SparkSession, name: str) -> str:
    """A path on the shared storage that does not exist yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/clickgraph-{name}-{uuid.uuid4().hex}"


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete ``path``, which this run wrote, when the session's JVM ends."""
    fs, hadoop_path = _file_system(spark, path)
    fs.deleteOnExit(hadoop_path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete ``path``, which this run wrote, now."""
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)


def rename_path(spark: SparkSession, path: str, new: str) -> None:
    """Give ``path``, which this run wrote, the name ``new``, which must be free."""
    fs, hadoop_path = _file_system(spark, path)
    if fs.exists(_file_system(spark, new)[1]) or not fs.rename(hadoop_path, _file_system(spark, new)[1]):
        raise FileExistsError(f"{path} cannot take the name {new}")


def _write_scratch(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path), path


def cut_lineage(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and return a scan of it.

    The written table lives on the cluster's shared checkpoint storage, so it
    survives the loss of the executors that computed it, and the returned
    frame has no lineage: later plans start from a plain scan. One write job
    computes it (a ``checkpoint()`` of an uncached frame computes it twice).
    The table is deleted when the session's JVM ends.
    """
    return _write_scratch(df, name)[0]


class Scratch:
    """Writes intermediate tables; see ``scratch_tables``."""

    def __init__(self):
        self.paths: list[tuple[SparkSession, str]] = []

    def table(self, df: DataFrame, name: str = "step") -> DataFrame:
        table, path = _write_scratch(df, name)
        self.paths.append((df.sparkSession, path))
        return table

    def clear(self) -> None:
        for spark, path in self.paths:
            delete_path(spark, path)
        self.paths = []


@contextmanager
def scratch_tables():
    """Intermediate tables that are deleted when the block ends.

    Results that outlive the block must be written first (``cut_lineage``).
    """
    scratch = Scratch()
    try:
        yield scratch
    finally:
        scratch.clear()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)
