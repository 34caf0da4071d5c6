"""Nearest vectors by inner product, with a vantage-point tree per shard.

Vectors are dealt to shards of a bounded size, and every shard builds a tree:
a node splits its vectors by their distance to a vantage point, so the triangle
inequality tells which side of the split can still hold a nearer vector.
Queries stream through each shard in batches and keep their best of every
shard; the best of those are the answer.

Inner products become distances by one more coordinate: with ``m`` the largest
norm of a shard, ``|q|^2 + m^2 - 2 q.x`` is the squared distance of
``(q, 0)`` and ``(x, sqrt(m^2 - |x|^2))``.

``relax`` scales the distance that a split must be clear of: at 1 the search is
exact, below it prunes more and may miss neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .runs import runs

SHARD = 16384
LEAF = 1024
QUERIES = 2048


class VantageTree:
    """The vectors of a shard, in double precision, with their ids in ascending order per leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.reach = float(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        self.ids, self.vectors = ids, vectors
        self.root = self._split(np.argsort(ids, kind="stable"))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = self.points[rows[len(rows) // 2]]
        far = np.linalg.norm(self.points[rows] - point, axis=1)
        middle = float(np.median(far))
        inner = far <= middle
        if inner.all():
            return rows
        return point, middle, self._split(rows[inner]), self._split(rows[~inner])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, vector row and score of the ``k`` best vectors of each query but its own."""
        best = np.full((len(queries), k), -np.inf)
        found: list[np.ndarray] = []
        squares = (queries**2).sum(axis=1) + self.reach

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                scores = queries[active] @ self.vectors[node].T
                scores[own[active][:, None] == self.ids[node]] = -np.inf
                merged = np.concatenate([best[active], scores], axis=1)
                best[active] = np.partition(merged, -k, axis=1)[:, -k:]
                # A little below the bound, as products of equal vectors may differ in the last digits.
                q, v = np.nonzero((scores >= best[active].min(axis=1, keepdims=True) - 1e-12 * self.reach) & (scores > -np.inf))
                found.append(np.stack([active[q], node[v]]))
                return
            point, middle, inner, outer = node
            away = np.sqrt(np.maximum(squares[active] - self.reach + (point**2).sum() - 2 * queries[active] @ point[:-1], 0))
            near = away <= middle
            visit(inner, active[near])
            visit(outer, active[~near])
            # The distance of the k-th best so far; a split farther away cannot matter.
            limit = relax * np.sqrt(np.maximum(squares[active] - 2 * best[active].min(axis=1), 0))
            open_side = np.abs(away - middle) <= limit
            visit(outer, active[near & open_side])
            visit(inner, active[~near & open_side])

        visit(self.root, np.arange(len(queries)))
        q, v = np.concatenate(found, axis=1)
        score = (queries[q] * self.vectors[v]).sum(axis=1)
        order = np.lexsort((self.ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.searchsorted(q, np.arange(len(queries)))
        top = np.arange(len(q)) - first[q] < k
        return q[top], v[top], score[top]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distinct(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without those that have ``most`` equal vectors with smaller ids: they are never among the best."""
    order = np.argsort(ids, kind="stable")
    _, same = np.unique(vectors[order], axis=0, return_inverse=True)
    by_vector = np.argsort(same.ravel(), kind="stable")
    grouped = same.ravel()[by_vector]
    place = np.arange(len(grouped)) - np.searchsorted(grouped, grouped)
    return order[np.sort(by_vector[place < most])]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding``; a query does not find its own id.
    Ties go to the smaller id, and all candidates come back where there are
    fewer than ``k``. Vectors that are null, empty, zero, or hold null or non-finite
    components take no part, and only vectors of one length are compared.
    Queries that repeat an id with another vector each get their own ranks.
    """
    value = F.col("embedding")
    sound = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(value, lambda v: v != 0)
    base = vectors.where(sound).select("vec_id", value, F.size(value).alias("size"))
    shards = base.count() // SHARD + 1
    placed = base.select("size", F.pmod(F.xxhash64("vec_id", value), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("turn"), "vec_id", "embedding")
    asked = queries.where(sound).select("vec_id", value).distinct()
    spread = asked.select(
        F.size(value).alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.lit(1).alias("turn"), "vec_id", "embedding",
    )

    def search(batches):
        tree = place = None
        for table in runs(_bounded(batches), ["size", "shard", "turn", "batch"]):
            ids, x = table.column("vec_id").to_numpy(), _matrix(table.column("embedding"))
            here = (table.column("size")[0].as_py(), table.column("shard")[0].as_py())
            if table.column("turn")[0].as_py() == 0:
                keep = _distinct(ids, x, k + 1)
                tree, place = VantageTree(ids[keep], x[keep]), here
            elif place == here:
                q, v, score = tree.search(ids, x, k, relax)
                form = table.column("form").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[q], form[q], tree.ids[v], score)], ["query_id", "form", "vec_id", "score"])

    keys = ["size", "shard", "turn"]
    found = (
        placed.unionByName(spread).withColumn("form", F.xxhash64("embedding"))
        .repartition("size", "shard").sortWithinPartitions(*keys)
        .mapInArrow(search, "query_id long, form long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id", "form").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _bounded(batches):
    """Number the batches of queries, so that they are searched a batch at a time; the vectors of a shard stay together."""
    number = 0
    for batch in batches:
        for begin in range(0, batch.num_rows, QUERIES):
            part, number = batch.slice(begin, QUERIES), number + 1
            turn = part.column("turn").to_numpy()
            yield part.append_column("batch", pa.array(np.where(turn == 1, number, 0)))
