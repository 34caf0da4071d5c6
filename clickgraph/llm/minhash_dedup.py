"""Near-duplicate documents by similarity sketches, banding and exact verification.

A document is the set of its runs of five words. Documents whose sets have a
Jaccard similarity of at least the threshold are linked, and linked documents
form groups. The steps:

1. Every text becomes a sketch of ``BINS`` values. Round after round, each
   element is thrown into a bin with a value that grows with the round, and a
   bin keeps its least value. In the first ``BINS`` rounds the bin is random, in
   the next ones round ``i`` fills bin ``i``, so every bin fills for any set, and
   the share of equal bins of two sketches concentrates around the similarity.
2. Equal sets are one class. Classes that agree on all bins of some band are
   candidates; those whose whole sketches are similar enough connect to
   candidate groups.
3. The texts of a candidate group meet, and their full sets are compared
   exactly. Common elements are counted over bits, so a group of thousands of
   near copies costs little, and only one link per document leaves the task.

Groups of any size are compared in tiles (``runs.tiled_groups``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import cut_lineage, scratch_tables
from .runs import each_unit, forest, tiled_groups
from .words import mix, run_hashes, slices, split_words, word_hashes

SHINGLE = 5
BINS = 80
TILE = 2048
# How often, at most, sets at the threshold may share no band.
MISSED = 5e-5
VALUE_BITS = np.uint64(50)  # the rest of 64 bits numbers the rows of a slice


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, as sorted hashes, and the offsets that part them.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = word_hashes(words)
    n = len(texts)
    count = np.diff(words.first)
    row = np.repeat(np.arange(n), count)
    runs = run_hashes(hashes, SHINGLE)
    inside = np.arange(len(runs)) + SHINGLE <= words.first[row[: len(runs)] + 1]
    rows, values = [row[: len(runs)][inside]], [runs[inside]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(count == length)
        total = np.zeros(len(short), dtype=np.uint64)
        for i in range(length):
            total = mix(total + hashes[words.first[short] + i])
        rows.append(short)
        values.append(total)
    # Row and value share 64 bits, which sorts several times faster than two keys.
    both = np.sort((np.concatenate(rows).astype(np.uint64) << VALUE_BITS) | (np.concatenate(values) >> (np.uint64(64) - VALUE_BITS)))
    new = np.ones(len(both), dtype=bool)
    new[1:] = both[1:] != both[:-1]
    both = both[new]
    offsets = np.searchsorted(both, np.arange(n + 1, dtype=np.uint64) << VALUE_BITS)
    return both & ((np.uint64(1) << VALUE_BITS) - np.uint64(1)), offsets


def sketches(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` 16-bit values per set; those of empty sets are 0."""
    n = len(offsets) - 1
    filled = np.full((n, BINS), np.iinfo(np.uint64).max, dtype=np.uint64)
    open_sets = np.flatnonzero(np.diff(offsets))
    low = np.uint64((1 << 32) - 1)
    for turn in range(2 * BINS):
        if not len(open_sets):
            break
        size = offsets[open_sets + 1] - offsets[open_sets]
        start = np.concatenate([[0], np.cumsum(size)[:-1]])
        item = np.arange(size.sum()) - np.repeat(start - offsets[open_sets], size)
        owner = np.repeat(open_sets, size)
        thrown = mix(values[item] + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        value = (np.uint64(turn) << np.uint64(56)) | (thrown & low)
        if turn < BINS:
            bins = ((thrown >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
            np.minimum.at(filled.reshape(-1), owner * BINS + bins.astype(np.int64), value)
        else:
            least = np.minimum.reduceat(value, start)
            filled[open_sets, turn - BINS] = np.minimum(filled[open_sets, turn - BINS], least)
        open_sets = open_sets[(filled[open_sets] == np.iinfo(np.uint64).max).any(axis=1)]
    short = (mix(filled) >> np.uint64(48)).astype(np.uint16)
    short[np.diff(offsets) == 0] = 0
    return short


def _set_keys(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums that name a set."""
    some = np.flatnonzero(np.diff(offsets))
    keys = np.zeros((2, len(offsets) - 1), dtype=np.uint64)
    if len(some):
        keys[0, some] = np.add.reduceat(mix(values), offsets[some])
        keys[1, some] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), offsets[some])
    return keys[0].view(np.int64), keys[1].view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_1, set_2, sketch`` for each row of ``docs (doc_id, text)``."""

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            for begin, end in slices(texts):
                values, offsets = shingle_sets(texts.slice(begin, end - begin))
                first, second = _set_keys(values, offsets)
                rows = sketches(values, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(begin, end - begin),
                        pa.array(np.diff(offsets)),
                        pa.array(first),
                        pa.array(second),
                        pa.array([r.tobytes() for r in rows], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_1", "set_2", "sketch"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_1 long, set_2 long, sketch binary")


def _similar_sketches(least: float):
    def compare(unit: pa.Table) -> pa.Table:
        ids = unit.column("doc_id").to_numpy()
        rows = np.frombuffer(b"".join(unit.column("sketch").to_pylist()), np.uint16).reshape(len(ids), BINS)
        ends = []
        for begin in range(0, len(ids), 128):
            same = np.zeros((len(rows[begin : begin + 128]), len(ids)), dtype=np.uint8)
            for k in range(BINS):
                same += rows[begin : begin + 128, k, None] == rows[None, :, k]
            i, j = np.nonzero(same >= least * BINS)
            ends.append(np.stack([i + begin, j]))
        node, root = forest(len(ids), *np.concatenate(ends, axis=1))
        return pa.table({"a": ids[node], "b": ids[root]})

    return compare


def _similar_sets(percent: int):
    """Exact links between the texts of a unit, one per document at most."""

    def compare(unit: pa.Table) -> pa.Table:
        ids = unit.column("doc_id").to_numpy()
        texts = unit.column("text").combine_chunks()
        parts = [(begin, *shingle_sets(texts.slice(begin, end - begin))) for begin, end in slices(texts)]
        value = np.concatenate([v for _, v, _ in parts])
        owner = np.concatenate([begin + np.repeat(np.arange(len(o) - 1), np.diff(o)) for begin, _, o in parts])
        size = np.bincount(owner, minlength=len(ids))
        _, column, count = np.unique(value, return_inverse=True, return_counts=True)
        shared = count[column] > 1
        owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        # Documents in order of size: a set can only be similar to those up to 100 / percent times larger.
        by_size = np.argsort(size, kind="stable")
        place = np.empty(len(ids), dtype=np.int64)
        place[by_size] = np.arange(len(ids))
        ordered = size[by_size]
        ends = [np.zeros((2, 0), dtype=np.int64)]
        bits = _bit_rows(place[owner], column, len(ids))
        for i in range(len(ids)):
            last = int(np.searchsorted(ordered, ordered[i] * 100 // percent, side="right"))
            if last <= i + 1:
                continue
            both = np.bitwise_count(bits[i + 1 : last] & bits[i]).sum(axis=1, dtype=np.int64)
            j = np.flatnonzero(100 * both >= percent * (ordered[i] + ordered[i + 1 : last] - both))
            ends.append(np.stack([np.full(len(j), i), i + 1 + j]))
        a, b = np.concatenate(ends, axis=1)
        node, root = forest(len(ids), by_size[a], by_size[b])
        return pa.table({"a": ids[node], "b": ids[root]})

    return compare


def _bit_rows(row: np.ndarray, column: np.ndarray, n: int) -> np.ndarray:
    bits = np.zeros((n, max(1, -(-(int(column.max()) + 1 if len(column) else 0) // 64))), dtype=np.uint64)
    np.bitwise_or.at(bits, (row, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    return bits


def band_width(similarity: float) -> int:
    """The most bins a band can have so that sets of this similarity nearly always share a whole band.

    Wider bands let fewer unlike sets meet. Below a similarity of 0.12 even single bins miss more than ``MISSED``.
    """
    fits = [w for w in range(1, BINS + 1) if BINS % w == 0 and (1 - similarity**w) ** (BINS // w) <= MISSED]
    return max(fits, default=1)


def sketch_bound(similarity: float) -> float:
    """The share of equal bins that sketches of sets of this similarity fall below less than once in 100,000 pairs."""
    return similarity - max(0.18, 4.3 * (similarity * (1 - similarity) / BINS) ** 0.5)


def _bands(bins: int) -> Column:
    """A key for each band: the band's number and its bins."""
    width = 2 * bins
    band = lambda k: F.xxhash64(F.substr("sketch", k * width + 1, F.lit(width)), k)
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // bins - 1)), band)


def link_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    Documents whose sets of five-word runs (A-Z in lower case) share at least
    ``percent`` percent of their union are linked. ``component_id`` is the
    smallest integer id reachable over links, and ``kept`` marks it. Texts that are
    null or without words link with nothing. Rows that repeat an id count as
    one document for the links, and each gets a row.
    """
    with scratch_tables() as scratch:
        marks = scratch.table(sketch_documents(docs), "sketches")
        classes = scratch.table(
            marks.where("n_shingles > 0").groupBy("set_1", "set_2").agg(F.min("doc_id").alias("first"), F.min("sketch").alias("sketch")), "classes"
        )
        known = classes.where("first is not null").select(F.col("first").alias("doc_id"), "sketch")
        bands = scratch.table(known.select("doc_id", F.explode(_bands(band_width(percent / 100))).alias("band")), "bands")
        meetings = tiled_groups(bands, "band", "doc_id", TILE).join(known, "doc_id")
        alike = each_unit(meetings, _similar_sketches(sketch_bound(percent / 100)), "a long, b long")
        groups = connected_components(alike)
        units = tiled_groups(groups.select(F.col("node").alias("doc_id"), "component"), "component", "doc_id", TILE)
        # A merge join at every size: the candidates grow with the corpus.
        links = each_unit(docs.select("doc_id", "text").join(units.hint("merge"), "doc_id"), _similar_sets(percent), "a long, b long")
        parts = connected_components(links)
        found = classes.join(parts, F.col("first") == F.col("node"), "left").select(
            "set_1", "set_2", F.coalesce("component", "first").alias("component")
        )
        result = marks.join(found, ["set_1", "set_2"], "left").select(
            "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
        )
        return cut_lineage(result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))), "document-links")
