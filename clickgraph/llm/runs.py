"""Compare the members of groups with each other, without a group ever having to fit one task.

A group key is followed by a tile pair: members are dealt to tiles of a
bounded size, and each pair of tiles is one unit of work that holds the
members of both. A group below the tile size is a single unit. Units are made
by one join with the group sizes and one shuffle, and reach Python as runs of
equal keys in a sorted stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["_group", "_left", "_right"]


def tiled_groups(rows: DataFrame, group: str, member: str, tile: int) -> DataFrame:
    """``rows`` of groups with two or more members, each in every unit that needs it.

    Added columns: ``_group``, ``_left``, ``_right`` (the unit) and ``_tile``
    (the member's own tile). Two members meet in exactly one unit: compare
    them there if they are of different tiles, or if ``_left = _right``.
    """
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_size")).where("_size > 1")
    tiles = F.ceil(F.col("_size") / F.lit(tile)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_tiles")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    return (
        rows.join(sizes.select("_group", tiles.alias("_tiles")), rows[group] == F.col("_group"))
        .withColumn("_tile", own)
        .select("*", others.alias("_other"))
        .withColumn("_left", F.least("_tile", "_other"))
        .withColumn("_right", F.greatest("_tile", "_other"))
        .drop("_tiles", "_other")
    )


def each_unit(rows: DataFrame, compare: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """``compare`` applied to all rows of each unit of ``tiled_groups``."""
    return each_run(rows, UNIT, compare, schema)


def each_run(rows: DataFrame, keys: list[str], compare: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """``compare`` applied to the rows of each combination of the integer columns ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, keys):
            result = compare(table)
            if result is not None and result.num_rows:
                yield from result.combine_chunks().to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal keys, from a stream sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [pc.fill_null(batch.column(k), -1).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows, dtype=bool)
        for v in values:
            changes[1:] |= v[1:] != v[:-1]
        first = tuple(v[0] for v in values)
        changes[0] = last is not None and first != last
        begin = 0
        for end in np.flatnonzero(changes):
            if end > begin:
                held.append(batch.slice(begin, end - begin))
            if held:
                yield pa.Table.from_batches(held)
            held, begin = [], int(end)
        held.append(batch.slice(begin))
        last = tuple(v[-1] for v in values)
    if held:
        yield pa.Table.from_batches(held)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a[i]-b[i]`` among ``n`` nodes, reduced to one per node: the node and the smallest it can reach."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    nodes = np.flatnonzero(label != np.arange(n))
    return nodes, label[nodes]
