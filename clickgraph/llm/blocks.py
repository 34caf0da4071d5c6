"""Ask the whole corpus about keys, from blocks of documents.

Documents are dealt to blocks of a bounded size. A block lists its distinct
keys (64-bit values) with its counts, cut into slices by value range; the
slices of one range meet in one place, and what is found there goes back to
each block in the order it asked. Keys are counted inside a block before they
travel, so one that fills a third of the corpus travels once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
ASKED = "part int, block int, arrays array<binary>"
ANSWERED = "block int, part int, arrays array<binary>"


def block_count(docs: DataFrame) -> int:
    """Number of blocks for the texts of ``docs``."""
    return int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1


def pack(values: np.ndarray) -> bytes:
    """The array compressed, all first bytes before all second ones, so that small and repeated values take little space."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def slices_by_range(block: int, blocks: int, keys: np.ndarray, *arrays: np.ndarray) -> pa.Table:
    """A row per value range: the sorted ``keys`` in it and their part of the other arrays."""
    bounds = np.searchsorted(keys, np.array([(i << 64) // blocks for i in range(1, blocks)], dtype=np.uint64))
    bounds = np.concatenate([[0], bounds, [len(keys)]]).astype(np.int64)
    parts = np.flatnonzero(np.diff(bounds))
    # Both halves of the keys on their own: steps between sorted upper halves hardly take space once compressed.
    high, low = (keys >> np.uint64(32)).astype(np.uint32), keys.astype(np.uint32)
    pieces = []
    for begin, end in zip(bounds[parts], bounds[parts + 1]):
        steps = np.diff(high[begin:end], prepend=np.uint32(0))
        pieces.append([pack(a) for a in (steps, low[begin:end], *(a[begin:end] for a in arrays))])
    return pa.table([pa.array(parts, pa.int32()), pa.array([block] * len(parts), pa.int32()), pa.array(pieces, pa.list_(pa.binary()))], ["part", "block", "arrays"])


def answer(asked: DataFrame, kinds: list[type], find: Callable[..., tuple[list[np.ndarray], np.ndarray]], pairs: bool = False) -> DataFrame:
    """What ``find`` gives for the keys of each value range, sent back to the blocks.

    ``find`` takes the sorted distinct keys, the sum of the first array and any
    value of the others for each. It returns arrays along those keys, and
    figures of the range, which go to block -1. With ``pairs``, the last array
    is the second half of the keys: those that share the first meet in one call.
    """

    def run(table: pa.Table) -> pa.Table:
        pieces = table.column("arrays").to_pylist()
        highs = [np.cumsum(unpack(p[0], np.uint32), dtype=np.uint32) for p in pieces]
        high, low, *columns = [np.concatenate(highs), *(np.concatenate([unpack(p[i], k) for p in pieces]) for i, k in enumerate([np.uint32, *kinds], 1))]
        columns.insert(0, (high.astype(np.uint64) << np.uint64(32)) | low)
        order = np.lexsort((columns[-1], columns[0])) if pairs else np.argsort(columns[0], kind="stable")
        ordered = columns[0][order]
        new = np.ones(len(ordered), dtype=bool)
        new[1:] = ordered[1:] != ordered[:-1]
        if pairs:
            new[1:] |= np.diff(columns[-1][order]) != 0
        first = np.flatnonzero(new)
        found, figures = find(ordered[first], np.add.reduceat(columns[1][order].astype(np.int64), first), *(c[order][first] for c in columns[2:]))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        ends = np.cumsum([len(h) for h in highs])[:-1]
        back = [[pack(x) for x in row] for row in zip(*(np.split(f[place], ends) for f in found))]
        part = table.column("part")[0].as_py()
        return pa.table(
            [
                pa.array([*table.column("block").to_pylist(), -1], pa.int32()),
                pa.array([part] * (len(back) + 1), pa.int32()),
                pa.array([*back, [figures.tobytes()]], pa.list_(pa.binary())),
            ],
            ["block", "part", "arrays"],
        )

    return asked.groupBy("part").applyInArrow(run, ANSWERED)


def read_answers(answers: pa.Table, kinds: list[type]) -> list[np.ndarray]:
    """The arrays of a block, along its sorted keys."""
    order = np.argsort(answers.column("part").to_numpy(), kind="stable")
    pieces = answers.column("arrays").to_pylist()
    return [np.concatenate([np.zeros(0, k), *(unpack(pieces[j][i], k) for j in order)]) for i, k in enumerate(kinds)]
