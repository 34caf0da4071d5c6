"""Whitening of embeddings by principal components taken from an exact characteristic polynomial.

Entries become whole numbers (``floor(64 * c)``), so the scatter matrix is
exact however the sums are dealt over tasks. With ``n`` vectors ``y`` and their
sums ``S`` it is ``n * sum(y y') - S S'``, which is n^2 times the covariance.

* Its characteristic polynomial is computed modulo many primes, one Spark row
  per prime, by reduction to Hessenberg form, and put together by the Chinese
  remainder theorem.
* All its roots are real, so the sign changes of the shifted polynomial count
  the roots above any point exactly. Halving parts the largest roots and then
  narrows each to ``GRID_BITS`` bits.
* The component of a root spans the null space of ``scatter - root * identity``,
  found by inverse iteration in whole-number arithmetic, one Spark row per root.

Only figures whose number depends on the length of the vectors reach the
driver: sums, products, residues and components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
# Whole numbers beyond this are held at it, so that sums of products fit DECIMAL(38, 0).
LARGEST = 1 << 40
# Roots are found to this many bits below the sum of all roots.
GRID_BITS = 192
# Roots closer together than this many units of the last bit count as one root that repeats.
SAME_BITS = 64
# Bits behind the point while a null space is computed.
FRACTION_BITS = 320


class Moments(NamedTuple):
    """Number of vectors, the sum of each dimension, and the scatter matrix as rows of whole numbers."""

    n: int
    sums: list[int]
    scatter: list[list[int]]


class Component(NamedTuple):
    """A principal component: its root of the scatter's polynomial, and a unit vector."""

    root: float
    direction: list[float]


class Whitener(NamedTuple):
    """``components`` of vectors with ``moments``; ``explained`` is each one's share of the variance."""

    moments: Moments
    components: list[Component]
    explained: list[float]


# ------------------------------------------------------------------- moments


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has finite entries only and the length that most such vectors have (of ties, the longest)."""
    entry = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))
    finite = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, entry))
    lengths = finite.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(vector) == (usual["length"] if usual else 0))


def whole_entries(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers without rounding, as Python's integers where doubles could round."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), dtype=np.int64)
    if int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(object) @ b.astype(object)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total, products = 0, None, None
    for batch in batches:
        if batch.num_rows:
            y = whole_entries(batch.column(0))
            ones = np.ones((1, len(y)), dtype=np.int64)
            n += len(y)
            total = exact_product(ones, y)[0].astype(object) + (0 if total is None else total)
            products = exact_product(y.T, y).astype(object) + (0 if products is None else products)
    if n:
        d = len(total)
        i, j = np.triu_indices(d)
        # Row -1 has the sums, and place (-1, -1) the count.
        values = [n, *total, *products[i, j]]
        places = [np.concatenate([[-1], np.full(d, -1), i]), np.concatenate([[-1], np.arange(d), j])]
        numbers = pa.array([int(v) for v in values], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([*(pa.array(p.astype(np.int32)) for p in places), numbers], ["i", "j", "value"])


def vector_moments(vectors: DataFrame, vector: str = "embedding") -> Moments:
    """The exact moments of ``usable_vectors``; every task sends one partial sum per pair of dimensions."""
    parts = vectors.select(vector).mapInArrow(_partial_moments, "i int, j int, value decimal(38,0)")
    rows = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    cells = {(r["i"], r["j"]): int(r["value"]) for r in rows}
    n = cells.pop((-1, -1), 0)
    sums = [cells[-1, j] for j in range(sum(i == -1 for i, _ in cells))]
    d = range(len(sums))
    return Moments(n, sums, [[n * cells[min(i, j), max(i, j)] - sums[i] * sums[j] for j in d] for i in d])


# ---------------------------------------------------------------- polynomial


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` (at most 2^31) whose product is over ``product``."""

    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases decide the test of Miller and Rabin for all numbers below 4.7e9.
        for base in (2, 7, 61):
            x = pow(base, odd, n)
            if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, reached, candidate = [], 1, limit - 1 - limit % 2
    while reached <= product:
        if is_prime(candidate):
            found.append(candidate)
            reached *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo the prime ``p``, constant term first.

    Similar row and column steps clear the matrix below its first subdiagonal;
    the polynomials of the leading blocks of that form follow from each other.
    """
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        pivot = k + filled[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    blocks = np.zeros((d + 1, d + 1), dtype=np.int64)
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        blocks[k, 1:] = blocks[k - 1, :-1]
        weights, below = np.zeros(k, dtype=np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        blocks[k] = (blocks[k] - (weights[:, None] * blocks[:k] % p).sum(axis=0)) % p
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, scatter: list[list[int]]) -> list[int]:
    """Exact coefficients of the polynomial whose roots are those of a scatter matrix, constant term first.

    The roots are not negative, so the sizes of all coefficients have at most
    the sum of ``(1 + mean root)^d``, and their signs alternate.
    """
    d = len(scatter)
    matrix = np.array(scatter, dtype=object).reshape(d, d)
    primes = primes_below(1 << 31, (2 + int(matrix.trace()) // d) ** d)

    def residues(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [polynomial_modulo(matrix, int(p)).tolist() for p in frame["prime"]]
            yield pd.DataFrame({"prime": frame["prime"], "residues": found})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    parts = rows.mapInPandas(residues, "prime long, residues array<long>").collect()
    modulus = prod(primes)
    sizes = [0] * (d + 1)
    for r in parts:
        rest = modulus // r["prime"]
        unit = rest * pow(rest, -1, r["prime"])
        for k, c in enumerate(r["residues"]):
            sizes[k] += (c if (d - k) % 2 == 0 else -c) * unit
    return [(c % modulus) * (1 if (d - k) % 2 == 0 else -1) for k, c in enumerate(sizes)]


# --------------------------------------------------------------------- roots


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are larger than ``point``, for a polynomial with real roots only (the rule of Descartes is exact then)."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_at(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return value


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """The largest positive roots, falling, as ``(root, times)``; ``times`` add up to ``most`` or more, or to all.

    ``polynomial`` has whole coefficients and real roots only. A root is
    rounded up to a whole number; roots within ``2^SAME_BITS`` of each other
    are given once.
    """
    top = 1 + sum(abs(c) for c in polynomial[-2:-1])
    found: list[tuple[int, int]] = []
    open_parts = [(0, top, roots_above(polynomial, 0), 0)]
    while open_parts:
        # The part with the largest roots is at the end. Counts are of the roots above its two ends.
        low, high, above_low, above_high = open_parts.pop()
        if above_low == above_high or above_high >= most:
            continue
        if above_low - above_high == 1:
            positive = above_high % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                value = value_at(polynomial, middle)
                if value == 0 or (value > 0) == positive:
                    high = middle
                else:
                    low = middle
            found.append((high, 1))
        elif high - low <= 1 << SAME_BITS:
            found.append((high, above_low - above_high))
        else:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            open_parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


# ---------------------------------------------------------------- components


def null_space(scatter: list[list[int]], root: int, shift: int, times: int) -> list[list[float]]:
    """``times`` orthogonal unit vectors that the scatter stretches by ``root / 2^shift``.

    Inverse iteration from fixed starting vectors. All numbers are integers
    with ``FRACTION_BITS`` bits behind the point, so that a root known to
    ``GRID_BITS`` bits still leaves double precision for the vectors.
    """
    d, bits = len(scatter), FRACTION_BITS
    size = max(1, sum(scatter[i][i] for i in range(d))) << shift
    a = np.array([[(((scatter[i][j] << shift) - (root if i == j else 0)) << bits) // size for j in range(d)] for i in range(d)], dtype=object)
    a = a.reshape(d, d)
    order, factors = np.arange(d), np.zeros((d, d), dtype=object)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        for rows in (a, order, factors):
            rows[[k, pivot]] = rows[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors[k + 1 :, k] = (a[k + 1 :, k] << bits) // a[k, k]
        a[k + 1 :, k:] -= (factors[k + 1 :, k][:, None] * a[k, k:][None, :]) >> bits

    def solve(x: np.ndarray) -> np.ndarray:
        x = x[order]
        for k in range(d):
            x[k + 1 :] -= (factors[k + 1 :, k] * x[k]) >> bits
        for k in range(d - 1, -1, -1):
            x[k] = (x[k] << bits) // a[k, k]
            x[:k] -= (a[:k, k] * x[k]) >> bits
        return x

    def unit(x: np.ndarray) -> np.ndarray:
        return (x << bits) // max(1, isqrt(int((x * x).sum())))

    start = np.random.default_rng(1).integers(1, 1 << 30, (times, d)).astype(object) << (bits - 30)
    vectors = [unit(x) for x in start]
    for _ in range(3):
        done: list[np.ndarray] = []
        for x in vectors:
            x = unit(solve(x))
            for _ in range(2):
                for y in done:
                    x = x - ((int((x * y).sum()) >> bits) * y >> bits)
                x = unit(x)
            done.append(x)
        vectors = done
    return [[int(c) / (1 << bits) for c in x] for x in vectors]


def principal_components(spark: SparkSession, scatter: list[list[int]], most: int) -> list[Component]:
    """Up to ``most`` components with a variance above zero, by falling variance."""
    total = sum(scatter[i][i] for i in range(len(scatter)))
    if not total:
        return []
    shift = max(0, GRID_BITS - total.bit_length())
    d = len(scatter)
    polynomial = [c << shift * (d - k) for k, c in enumerate(characteristic_polynomial(spark, scatter))]
    roots = largest_roots(polynomial, most)

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [null_space(scatter, int(r), shift, int(t)) for r, t in zip(frame["root"], frame["times"])]
            yield pd.DataFrame({"place": frame["place"], "vectors": found})

    rows = spark.createDataFrame([(i, str(r), t) for i, (r, t) in enumerate(roots)], "place int, root string, times int")
    spread = rows.repartition(len(roots))
    found = spread.mapInPandas(vectors, "place int, vectors array<array<double>>").orderBy("place").collect()
    return [Component(roots[r["place"]][0] / (1 << shift), list(v)) for r in found for v in r["vectors"]][:most]


def fit_whitener(vectors: DataFrame, vector: str = "embedding", most: int = 32) -> Whitener:
    """The mean and up to ``most`` components of ``usable_vectors``."""
    moments = vector_moments(vectors, vector)
    components = principal_components(vectors.sparkSession, moments.scatter, most)
    total = sum(moments.scatter[i][i] for i in range(len(moments.sums)))
    return Whitener(moments, components, [c.root / total for c in components])


# ------------------------------------------------------------------ whitening


def _project(y: np.ndarray, model: Whitener) -> np.ndarray:
    """Whitened coordinates of whole vectors: (y - S / n), along each component, over its deviation."""
    n, sums, _ = model.moments
    whole = [s // n for s in sums]
    rest = np.array([(s - w * n) / n for s, w in zip(sums, whole)])
    centred = (y - np.array(whole, dtype=np.int64)).astype(np.float64) - rest
    directions = np.array([c.direction for c in model.components]).reshape(-1, len(sums))
    return centred @ directions.T * np.array([n / c.root**0.5 for c in model.components])


def whiten(vectors: DataFrame, model: Whitener, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` of every row of ``usable_vectors``.

    ``deviation`` is the exact sum of ``(n * y - S)^2`` over all dimensions,
    null if it has over 38 digits. ``whitened`` has a coordinate per
    component: together they have mean 0, variance 1 and no correlation.
    """
    n, sums, _ = model.moments
    id_type = dict(vectors.dtypes)[id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.array(sums, dtype=object).reshape(-1, 1)
        column = column.astype(np.int64) if not sums or max(map(abs, sums)) < 1 << 62 else column
        square = sum(s * s for s in sums)
        for batch in batches:
            if not batch.num_rows:
                continue
            y = whole_entries(batch.column(1))
            cross = exact_product(y, column)[:, 0]
            squares = (y * y).sum(axis=1) if np.abs(y).max() < 1 << 24 else (y.astype(object) ** 2).sum(axis=1)
            exact = [n * n * int(q) - 2 * n * int(c) + square for q, c in zip(squares, cross)]
            deviation = pa.array([v if v < 10**38 else None for v in exact], pa.decimal128(38, 0))
            found = _project(y, model)
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, whitened], [id, "deviation", "whitened"])

    return vectors.select(id, vector).mapInArrow(run, f"`{id}` {id_type}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitener, vector: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    k = len(model.components)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                found = np.column_stack([np.ones(batch.num_rows), _project(whole_entries(batch.column(0)), model)])
                total += found.T @ found
        i, j = np.triu_indices(k + 1)
        places = [pa.array(x.astype(np.int32)) for x in (i, j)]
        yield pa.RecordBatch.from_arrays([*places, pa.array(total[i, j])], ["i", "j", "value"])

    if not k:
        return 0.0
    parts = vectors.select(vector).mapInArrow(partial, "i int, j int, value double")
    cells = {(r["i"], r["j"]): r["value"] / model.moments.n for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    covariance = lambda i, j: cells[i, j] - cells[0, i] * cells[0, j]
    return max(abs(covariance(i, j) - (i == j)) for i in range(1, k + 1) for j in range(i, k + 1))


def whitened_coordinates(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", most: int = 32) -> DataFrame:
    """One row per vector and component, fitted on the same vectors.

    Columns: ``id``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.
    Vectors that are null, hold a null or non-finite entry or have an unusual
    length give no row; nor do components without variance, so a table of
    equal vectors and an empty one give none at all. Rows with one id or
    without an id count each on their own. Other columns are not read.
    """
    used = usable_vectors(vectors.select(id, vector), vector)
    model = fit_whitener(used, vector, most)
    error = identity_error(used, model, vector)
    shares = F.array(*[F.lit(x) for x in model.explained]) if model.explained else F.array().cast("array<double>")
    rows = whiten(used, model, id, vector).select(id, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        id,
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.moments.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
