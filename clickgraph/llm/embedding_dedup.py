"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction together with all vectors whose cosine with it
exceeds a bound. Similar vectors fall under the same filters far more often
than others, so vectors are joined on their filters and every meeting is
verified by its exact cosine.

Directions are structured: the vector is rotated at random and cut into two
blocks, each with its own small code of random directions, and every
combination of one direction per block is a filter. A vector is decoded to the
list of all filters it exceeds by looking at the codes alone. Several rotated
codes are used, so an unlucky one does not decide.

``plan_filters`` chooses the bound and the codes from the number of vectors,
the dimension and the wanted similarity: filters hold about ``members``
unrelated vectors each, and two vectors exactly at the threshold share
``meetings`` filters on average. With few unrelated members, most filters hold
a single vector and end there; only vectors that meet another one travel.
"""

from __future__ import annotations

from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import cut_lineage, scratch_tables
from .runs import each_unit, forest, tiled_groups

CODES = 64
TILE = 4096


class Filters(NamedTuple):
    """The least cosine with a filter's direction, and the size of each block's code."""

    bound: float
    code: int


def _beyond(cosine: np.ndarray, dimension: int) -> np.ndarray:
    """Share of the unit sphere whose cosine with a fixed direction exceeds each value."""
    grid = np.linspace(-1, 1, 20001)
    density = np.maximum(1 - grid**2, 1e-12) ** (max(dimension - 3, 0) / 2)
    above = np.cumsum(density[::-1])[::-1]
    return np.interp(cosine, grid, above / above[0])


def plan_filters(vectors: int, dimension: int, similarity: float, members: float = 0.5, meetings: float = 10) -> Filters:
    """The highest bound that still holds ``members`` vectors a filter and lets
    a similar vector follow in one of eight cases, and the codes for it."""
    cosine = np.linspace(0, 0.999, 1000)
    share = _beyond(cosine, dimension)
    # Once a vector is just beyond a bound, how often a vector at the threshold is too.
    side = np.sqrt((1 - similarity**2) * (1 - cosine**2)) + 1e-12
    follows = _beyond(np.clip((1 - similarity) * cosine / side, -1, 1), dimension - 1)
    fits = (share >= members / max(vectors, 1)) & (follows >= 0.125)
    best = int(np.flatnonzero(fits | (cosine == 0))[-1])
    filters = meetings / follows[best] / share[best]
    return Filters(float(cosine[best]), max(2, ceil(sqrt(filters / CODES))))


def code_book(dimension: int, size: int, number: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions for both blocks, rotated back, so a product with a vector decodes it."""
    rng = np.random.default_rng([seed, number])
    rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
    half = max(1, dimension // 2)
    blocks = []
    for part in (rotation[:half], rotation[half:] if dimension > 1 else rotation):
        code = rng.standard_normal((size, len(part)))
        code /= np.linalg.norm(code, axis=1, keepdims=True)
        blocks.append((code @ part / sqrt(2)).astype(np.float32))
    return blocks[0], blocks[1]


def decode(units: np.ndarray, books: list[tuple[np.ndarray, np.ndarray]], bound: float) -> tuple[np.ndarray, np.ndarray]:
    """All (vector, filter) pairs where the vector exceeds the filter."""
    rows, filters = [], []
    for number, (left, right) in enumerate(books):
        size = len(left)
        a, b = units @ left.T, units @ right.T
        need = np.float32(bound)
        row, i = np.nonzero(a >= need - b.max(axis=1, keepdims=True))
        for begin in range(0, len(row), 1 << 14):
            r, c = row[begin : begin + (1 << 14)], i[begin : begin + (1 << 14)]
            hit, j = np.nonzero(b[r] >= (need - a[r, c])[:, None])
            rows.append(r[hit])
            filters.append((number * size + c[hit]).astype(np.int64) * size + j)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(filters)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _compare(similarity: float):
    """Count the links of a unit that no earlier filter of both vectors has shown already."""

    def compare(unit: pa.Table) -> pa.Table | None:
        key = unit.column("filter")[0].as_py()
        ids = unit.column("vec_id").to_numpy()
        copies = unit.column("copies").to_numpy()
        tile = unit.column("_tile").to_numpy()
        across = unit.column("_left")[0].as_py() != unit.column("_right")[0].as_py()
        x = _matrix(unit.column("embedding")).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        # Filters below this one that two or more members share, as bits.
        lists = unit.column("filters").combine_chunks()
        values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        owner, values = owner[values < key], values[values < key]
        _, column, count = np.unique(values, return_inverse=True, return_counts=True)
        shared = count[column] > 1
        dense = np.cumsum(count > 1) - 1
        width = max(1, -(-int((count > 1).sum()) // 64))
        bits = np.zeros((len(ids), width), dtype=np.uint64)
        where = dense[column[shared]]
        np.bitwise_or.at(bits, (owner[shared], where >> 6), np.uint64(1) << (where & 63).astype(np.uint64))
        links = np.zeros(len(ids), dtype=np.int64)
        ends: list[np.ndarray] = []
        for begin in range(0, len(ids), 512):
            i, j = np.nonzero(x[begin : begin + 512] @ x.T >= similarity)
            i += begin
            keep = (i < j) & (tile[i] != tile[j]) if across else i < j
            i, j = i[keep], j[keep]
            new = np.ones(len(i), dtype=bool)
            for w in range(width):
                new &= (bits[i, w] & bits[j, w]) == 0
            i, j = i[new], j[new]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            ends.append(np.stack([i, j]))
        node, least = forest(len(ids), *np.concatenate(ends, axis=1))
        peer = ids.copy()
        peer[node] = ids[least]
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "peer": peer[some]})

    return compare


def link_embeddings(vectors: DataFrame, similarity: float = 0.9, seed: int = 0) -> DataFrame:
    """One row per row of ``vectors (vec_id, embedding)``: ``vec_id, n_links, component_id, kept``.

    Vectors whose cosine is at least ``similarity`` are linked; ``n_links``
    counts the linked vectors, ``component_id`` is the smallest id reachable
    and ``kept`` marks it. Vectors that are null, zero, or hold null or
    non-finite components link with nothing. Equal vectors are compared as
    one and counted as many. Rows that repeat an id are vectors of their own
    in the counts. Vectors of different lengths do not link.
    """
    spark = vectors.sparkSession
    value = F.col("embedding")
    sound = (
        value.isNotNull()
        & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        & F.exists(value, lambda v: v != 0)
    )
    with scratch_tables() as scratch:
        named = scratch.table(vectors.select("vec_id", value, F.when(F.coalesce(sound, F.lit(False)), value).alias("_sound")), "vectors")
        groups = scratch.table(
            named.where("_sound is not null").groupBy("_sound").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "groups"
        )
        counted = groups.groupBy(F.size("_sound").alias("d")).agg(F.count("*").alias("n")).collect()
        ends = None
        for r in counted:
            found = scratch.table(_links(groups.where(F.size("_sound") == r.d), r.d, r.n, similarity, seed, scratch), "links")
            ends = found if ends is None else ends.unionByName(found)
        if ends is None:
            ends = spark.createDataFrame([], "vec_id long, links long, peer long")
        parts = connected_components(ends.select("vec_id", "peer"))
        links = ends.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
        known = groups.join(links, "first", "left").join(parts.withColumnRenamed("node", "first"), "first", "left")
        result = named.join(known, "_sound", "left").select(
            "vec_id",
            F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "first", "vec_id").alias("component_id"),
        )
        return cut_lineage(result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))), "vector-links")


def _links(groups: DataFrame, dimension: int, count: int, similarity: float, seed: int, scratch) -> DataFrame:
    """Links counted per vector and unit, and a linked vector with a smaller id or itself."""
    bound, size = plan_filters(count, dimension, similarity)

    def filters(batches):
        books = [code_book(dimension, size, number, seed) for number in range(CODES)]
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = pa.Table.from_batches([batch.slice(begin, 1024)])
                x = _matrix(part.column("embedding")).astype(np.float64)
                x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
                row, key = decode(x, books, bound)
                yield pa.RecordBatch.from_arrays([part.column("vec_id").combine_chunks().take(pa.array(row)), pa.array(key)], ["vec_id", "filter"])

    vectors = groups.select(F.col("first").alias("vec_id"), "copies", F.col("_sound").alias("embedding"))
    exceeded = scratch.table(vectors.mapInArrow(filters, "vec_id long, filter long"), "filters")
    met = exceeded.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1").select("filter")
    lists = exceeded.join(met, "filter").groupBy("vec_id").agg(F.collect_list("filter").alias("filters"))
    rows = vectors.join(lists, "vec_id").select("*", F.explode("filters").alias("filter"))
    return each_unit(tiled_groups(rows, "filter", "vec_id", TILE), _compare(similarity), "vec_id long, links long, peer long")
