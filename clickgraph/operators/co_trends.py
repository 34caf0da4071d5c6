"""The series that rise and fall most alike, by Pearson correlation.

Titles are dealt to blocks of a bounded size, and each pair of blocks is one
task's work: it correlates the titles of one block with those of the other and
keeps the best few per title. No table of all pairs is ever written; what is
shuffled is each block once per other block, and a few rows per title and block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_tables
from .topk import top_k_per_group

BLOCK = 4096
DECIMALS = 6
COLUMNS = ["title", "other_title", "correlation"]
SCHEMA = "title string, other_title string, correlation double"


def unit_series(series: np.ndarray) -> np.ndarray:
    """Each row less its mean, scaled to length one, so that products of rows are correlations."""
    centred = series - series.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def best_in_block(titles: list[str], series: np.ndarray, others: list[str], other_series: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of ``others`` for each title but itself, ties to the title that is first in byte order."""
    order = sorted(range(len(others)), key=lambda i: others[i].encode())
    others, other_series = [others[i] for i in order], other_series[order]
    place = {title: i for i, title in enumerate(others)}
    found = []
    for begin in range(0, len(titles), 256):
        part = series[begin : begin + 256]
        scores = np.zeros((len(part), len(others)))
        # Day by day in one order, so that a pair has the same sum whichever title comes first.
        for day in range(series.shape[1]):
            scores += part[:, day, None] * other_series[None, :, day]
        scores = np.round(scores, DECIMALS) + 0.0
        own = [place.get(t, -1) for t in titles[begin : begin + 256]]
        rows = np.flatnonzero(np.array(own) >= 0)
        scores[rows, np.array(own)[rows]] = -np.inf
        bound = np.partition(scores, -min(k, len(others)), axis=1)[:, -min(k, len(others))]
        for i, row in enumerate(scores):
            near = np.flatnonzero(row >= bound[i])
            near = near[np.argsort(-row[near], kind="stable")][:k]
            found += [(titles[begin + i], others[j], float(row[j])) for j in near if row[j] > -np.inf]
    return pd.DataFrame(found, columns=COLUMNS).astype({"correlation": float})


def co_trending(series: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``title, position, other_title, correlation``: the ``k`` series most like each one of ``title, daily_views``.

    Titles are distinct. Series whose entries are all equal have no
    correlation and are left out. Correlations are rounded to 6 decimals
    before they are compared.
    """
    with scratch_tables() as scratch:
        varied = scratch.table(series.where(F.array_max("daily_views") > F.array_min("daily_views")).select("title", "daily_views"), "varied-series")
        blocks = math.ceil(varied.count() / block) or 1
        dealt = varied.withColumn("own", F.pmod(F.xxhash64("title"), F.lit(blocks)).cast("int"))
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        asking = dealt.select(F.col("own").alias("a"), every.alias("b"), F.lit(True).alias("asks"), "title", "daily_views")
        asked = dealt.select(every.alias("a"), F.col("own").alias("b"), F.lit(False).alias("asks"), "title", "daily_views")

        def compare(frame: pd.DataFrame) -> pd.DataFrame:
            sides = [frame[frame["asks"] == side] for side in (True, False)]
            if sides[0].empty or sides[1].empty:
                return pd.DataFrame([], columns=COLUMNS).astype({"correlation": float})
            (titles, rows), (others, other_rows) = ((s["title"].tolist(), unit_series(np.array(s["daily_views"].tolist(), dtype=float))) for s in sides)
            return best_in_block(titles, rows, others, other_rows, k)

        near = asking.unionByName(asked).groupBy("a", "b").applyInPandas(compare, SCHEMA)
        best = top_k_per_group(near, ["title"], k, [F.desc("correlation"), F.asc("other_title")])
        return cut_lineage(best.select("title", "position", "other_title", "correlation"), "co-trending")
