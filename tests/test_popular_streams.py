"""Streams of dump lines give the same tables for any batch size and after a stop. All lines are made up for the tests."""

import datetime as dt

import pytest
from clickgraph.operators.arrivals import on_time_files
from clickgraph.operators.co_trends import co_trending
from clickgraph.operators.series_models import weekday_mean_backtest
from clickgraph.plans import jobs
from clickgraph.session import new_path, path_exists
from clickgraph.streaming import continuous as C
from clickgraph.streaming.crossings import popular_titles_stream
from clickgraph.streaming.queries import incremental_pageview_series

BASE = dt.datetime(2018, 3, 8)


def dump_name(hour, folder="2018-03"):
    return f"dumps/{folder}/pageviews-{BASE + dt.timedelta(hours=hour):%Y%m%d-%H}0000.gz"


# Hour, delay of arrival in hours, and lines; the last file is in no listing.
FILES = [
    (0, 1, ["en Slow 60000 0", "en Exact 100000 0", "en Fast 90000 0"]),
    (1, 1, ["en.m Fast 10000 0", "en Slow 40000 0"]),
    (9, 1, ["en Fast 1 0", "en Slow n/a 0", "en Fast 5 0"]),
    (2, 20, ["en Slow 1 0", "en Few 3 0"]),
    (30, None, ["en Exact 0 0", "en Few 200000 0"]),
]


@pytest.fixture(scope="module")
def listing(spark):
    rows = [(dump_name(h), BASE + dt.timedelta(hours=h), BASE + dt.timedelta(hours=h + d)) for h, d, _ in FILES if d]
    return spark.createDataFrame(rows, "file_name string, hour_start timestamp, arrived_at timestamp").cache()


def land(spark, folder, files):
    for hour, _, lines in files:
        rows = spark.createDataFrame([(dump_name(hour), line) for line in lines], C.PAGEVIEW_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(folder)


def run_in_steps(spark, stream, batch, stop, keys):
    """The table after two runs of one query, the first of which ends after ``stop`` files."""
    landing, out, state = (new_path(spark, name) for name in ("landing", "out", "state"))
    for part in (FILES[:stop], FILES[stop:]):
        land(spark, landing, part)
        C.run_to_table(stream(C.read_stream(spark, landing, C.PAGEVIEW_SCHEMA, max_files_per_trigger=batch)), out, state)
    return C.read_latest(spark, out, keys), spark.read.parquet(out)


@pytest.mark.parametrize("batch,stop", [(1, 2), (5, 3)])
def test_titles_appear_when_they_cross(spark, listing, batch, stop):
    table, log = run_in_steps(spark, lambda lines: popular_titles_stream(lines, listing), batch, stop, ["title"])
    found = {r.title: (r.crossed_at, r.total_views, r.daily_views[:2]) for r in table.collect()}
    assert found == {
        "Fast": (BASE + dt.timedelta(hours=10), 100006, [100006, 0]),
        "Slow": (BASE + dt.timedelta(hours=22), 100001, [100001, 0]),
        "Few": (None, 200003, [3, 200000]),
    }
    if batch == 1:
        assert {r.title: r.n for r in log.groupBy("title").count().withColumnRenamed("count", "n").collect()} == {"Fast": 1, "Slow": 1, "Few": 1}


@pytest.mark.parametrize("batch,stop", [(1, 2), (5, 3)])
def test_late_files_are_left_out(spark, listing, batch, stop):
    on_time = on_time_files(listing)
    table, _ = run_in_steps(spark, lambda lines: C.hourly_views_stream(lines, on_time), batch, stop, ["hour_start", "title"])
    found = {(r.hour_start.hour, r.title): r.views for r in table.collect()}
    assert found == {(0, "Slow"): 60000, (0, "Exact"): 100000, (0, "Fast"): 90000, (1, "Fast"): 10000, (1, "Slow"): 40000, (9, "Fast"): 6}


def test_incremental_series_counts_unlisted_files(spark, listing):
    folder = new_path(spark, "tables")
    land(spark, f"{folder}/pageview_lines.parquet", FILES)
    listing.selectExpr("*", "1L AS size_bytes").write.parquet(f"{folder}/hourly_files.parquet")
    totals = {r.title: r.total_views for r in incremental_pageview_series(spark, folder, batch_files=2).collect()}
    assert totals == {"Slow": 100001, "Exact": 100000, "Fast": 100006, "Few": 200003}


def test_failed_strict_report_leaves_nothing(spark):
    good, bad, out = (new_path(spark, name) for name in ("good", "bad", "report"))
    land(spark, good, [(0, 1, ["en Big 100001 0", "en Small 5 0", "de Other x 0"])])
    land(spark, bad, [(0, 1, ["en Big 100001 0", "en Big 1.5 0"])])
    with pytest.raises(Exception, match="not an integer"):
        jobs.pageview_report_job(spark, bad, out, "parquet", strict=True)
    folder = out.rpartition("/")[0]
    left = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in left.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(left)]
    assert not path_exists(spark, out) and not [n for n in names if out.rpartition("/")[2] in n]
    assert [r.title for r in jobs.pageview_report_job(spark, good, out, "parquet", strict=True).collect()] == ["Big"]
    with pytest.raises(FileExistsError):
        jobs.pageview_report_job(spark, good, out, "parquet")


@pytest.mark.parametrize("block", [2, 100])
def test_co_trending(spark, block):
    rows = [("up", [1, 2, 3]), ("Up", [10, 20, 30]), ("down", [3, 2, 1]), ("flat", [5, 5, 5]), ("peak", [1, 2, 1]), ("é", [2, 4, 6])]
    found = {}
    for r in co_trending(spark.createDataFrame(rows, "title string, daily_views array<long>"), k=3, block=block).orderBy("position").collect():
        found.setdefault(r.title, []).append((r.other_title, r.correlation))
    assert found["up"] == [("Up", 1.0), ("é", 1.0), ("peak", 0.0)]
    assert found["down"] == [("peak", 0.0), ("Up", -1.0), ("up", -1.0)]
    assert found["peak"] == [("Up", 0.0), ("down", 0.0), ("up", 0.0)] and set(found) == {"up", "Up", "down", "peak", "é"}


def test_weekday_mean_backtest(spark):
    steady, rising = [4] * 30, [0] * 23 + [7] * 7
    rows = spark.createDataFrame([("steady", steady), ("rising", rising), ("gone", [3] * 23 + [0] * 7)], "title string, daily_views array<long>")
    found = {r.title: tuple(r)[1:] for r in weekday_mean_backtest(rows).collect()}
    assert found == {"steady": (28, 28.0, 0.0, 0.0), "rising": (49, 0.0, 7.0, 1.0), "gone": (0, 21.0, 3.0, None)}
