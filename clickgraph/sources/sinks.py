"""Writers for job outputs. Both refuse to overwrite an existing path, so a
rerun never silently replaces a finished report."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import delete_path, path_exists, rename_path


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """A path beside ``path`` to write to, which becomes ``path`` if the block succeeds.

    If the block fails, what it wrote is deleted, so ``path`` holds a whole
    output or does not exist.
    """
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    folder, _, name = path.rstrip("/").rpartition("/")
    aside = f"{folder}/_{name}-{uuid.uuid4().hex}" if folder else f"_{name}-{uuid.uuid4().hex}"
    try:
        yield aside
    except BaseException:
        delete_path(spark, aside)
        raise
    rename_path(spark, aside, path)


def write_text_lines(df: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as plain text part files.

    The text writer is used rather than CSV so that titles holding quotes or
    tabs are written exactly, with no quoting or escaping.
    """
    if len(df.columns) != 1:
        raise ValueError("write_text_lines expects exactly one string column")
    df.write.mode("errorifexists").text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table as Parquet; fails if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
