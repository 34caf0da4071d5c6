"""Series models on made-up rows and against plain NumPy versions."""

import datetime as dt

import numpy as np
import pytest

from clickgraph.operators import series_models as SM
from clickgraph.plans import pageview_queries as pq


def _records(spark, rows):
    """rows: (title, date, hour, views) -> clean-record rows with dump file names."""
    data = [
        (f"dumps/pageviews-{d.strftime('%Y%m%d')}-{h:02d}0000.gz", d, "en", t, v) for t, d, h, v in rows
    ]
    return spark.createDataFrame(data, "file_name string, log_date date, domain string, title string, views bigint")


def test_automated_traffic_flags(spark):
    # Made-up traffic: a diurnal "Human" title, a constant-rate "Bot", a one-hour "Spike".
    rhythm = [1 + 9 * np.sin(np.pi * h / 24) ** 2 for h in range(24)]
    rows = []
    for day in range(3):
        d = dt.date(2018, 3, 8) + dt.timedelta(days=day)
        for h in range(24):
            rows.append(("Human", d, h, int(100 * rhythm[h])))
            rows.append(("Bot", d, h, 50))
            rows.append(("Spike", d, h, 100000 if (day, h) == (1, 3) else 10))
    out = {r["title"]: r["reason"] for r in SM.automated_traffic(_records(spark, rows)).collect()}
    assert out == {"Bot": "constant_rate", "Spike": "single_hour_burst"}


def _forecast_numpy(series, horizon=7, history=30):
    y = np.array(series[:history], dtype=float)
    x = np.arange(history, dtype=float)
    b, a = np.polyfit(x, y, 1)
    m = y[-28:].mean()
    out = []
    for h in range(1, horizon + 1):
        t = history - 1 + h
        same = [series[t - 7 * k] for k in range(1, 5) if 0 <= t - 7 * k < len(series)]
        factor = (np.mean(same) / m) if m > 0 else 1.0
        out.append(max(0.0, (a + b * t) * factor))
    return out


def test_forecast_matches_numpy(spark, tables):
    series = pq.daily_view_series(spark, tables["sf0.01"]).orderBy("title").limit(40).cache()
    got = {}
    for r in SM.seasonal_trend_forecast(series).collect():
        got.setdefault(r["title"], {})[r["horizon"]] = r["forecast_views"]
    for r in series.collect():
        expected = _forecast_numpy(r["daily_views"])
        assert [got[r["title"]][h] for h in range(1, 8)] == pytest.approx(expected, rel=1e-9, abs=1e-6)


def test_forecast_dates(spark, tables):
    rows = pq.title_views_forecast(spark, tables["sf0.001"]).collect()
    assert {r["forecast_date"] for r in rows} <= {dt.date(2018, 4, 7) + dt.timedelta(days=i) for i in range(7)}
    assert all(r["forecast_views"] >= 0 for r in rows)


def test_clusters_are_nearest_centroid(spark, tables):
    series = pq.daily_view_series(spark, tables["sf0.01"]).where("total_views > 5000").cache()
    shapes = {r["title"]: np.array(r["daily_views"], dtype=float) / r["total_views"] for r in series.collect()}
    assign = {r["title"]: r["cluster"] for r in SM.series_shape_clusters(series, k=3).collect()}
    assert set(assign) == set(shapes) and set(assign.values()) <= {0, 1, 2}
    centroids = {c: np.mean([shapes[t] for t in assign if assign[t] == c], axis=0) for c in set(assign.values())}
    for t, c in assign.items():
        dist = {k: np.sum((shapes[t] - v) ** 2) for k, v in centroids.items()}
        assert dist[c] <= min(dist.values()) + 1e-9
