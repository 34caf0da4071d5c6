"""A stream of titles that enters each title when its views cross a cutoff.

State per title is its daily views so far, in the query's checkpoint: a query
that stops resumes without counting a line twice. Tasks first add up the lines
they read per title, day and arrival, so a title that fills a third of all
lines reaches its state as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.rules import WINDOW_DAYS
from ..operators import pageviews as pv

# The arrival, in microseconds, of files that no listing names: after all others.
UNLISTED = 1 << 62
PARTS = "title string, arrived long, day int, views long"
STATE = "daily_views array<long>, crossed long"
CROSSED = "title string, crossed long, total_views long, daily_views array<long>"


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["title", "arrived", "day"]
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([("views", "sum")])
        yield from sums.select([*keys, "views_sum"]).rename_columns([*keys, "views"]).combine_chunks().to_batches()


def popular_titles_stream(lines: DataFrame, files: DataFrame, threshold: int = pv.POPULAR_THRESHOLD) -> DataFrame:
    """``title, crossed_at, total_views, daily_views`` of titles with over ``threshold`` views.

    ``lines`` is a stream of dump lines in order of arrival, and ``files`` the
    listing with each file's ``arrived_at``; unlisted files come last. A title
    appears in the batch in which it crosses, and again whenever its row
    changes. ``crossed_at`` is the arrival that took it over the cutoff, null
    for an unlisted file. Batches may hold any number of files.
    """

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        daily, crossed = state.get if state.exists else ([0] * WINDOW_DAYS, None)
        daily, total, arrivals = list(daily), sum(daily), {}
        for frame in frames:
            for arrived, day, views in zip(frame["arrived"].tolist(), frame["day"].tolist(), frame["views"].tolist()):
                daily[day] += views
                arrivals[arrived] = arrivals.get(arrived, 0) + views
        if crossed is None:
            for arrived in sorted(arrivals):
                total += arrivals[arrived]
                if total > threshold:
                    crossed = arrived
                    break
        state.update((daily, crossed))
        if crossed is not None:
            yield pd.DataFrame({"title": [key[0]], "crossed": [crossed], "total_views": [sum(daily)], "daily_views": [daily]})

    arrivals = files.select("file_name", F.unix_micros("arrived_at").alias("arrived"))
    records = pv.clean_records(lines).join(arrivals, "file_name", "left")
    day = pv.day_index(F.col("log_date")).cast("int")
    parts = records.select("title", F.coalesce("arrived", F.lit(UNLISTED)).alias("arrived"), day.alias("day"), "views").mapInArrow(_add_up, PARTS)
    rows = parts.groupBy("title").applyInPandasWithState(update, CROSSED, STATE, "update", GroupStateTimeout.NoTimeout)
    crossed_at = F.when(F.col("crossed") < UNLISTED, F.timestamp_micros("crossed"))
    return rows.select("title", crossed_at.alias("crossed_at"), "total_views", "daily_views")
