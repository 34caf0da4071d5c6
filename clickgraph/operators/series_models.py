"""Models over per-title view series: automated-traffic flags, a seasonal
trend forecast, and clusters of series shapes.

All of them are column expressions over aggregated rows (array functions on
the dense 30-day series, or sums per title and hour), plus Spark ML's
distributed k-means for the clusters; no row-at-a-time Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import WINDOW_DAYS, WINDOW_START
from ..session import cut_lineage
from .pageviews import hour_of_day

# ------------------------------------------------------- automated traffic


def automated_traffic(
    records: DataFrame,
    min_views: int = 1000,
    min_hours: int = 24,
    burst_share: float = 0.5,
    max_variation: float = 0.1,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Titles whose hourly view pattern does not look human.

    Only titles with at least ``min_views`` clean views are judged, and for
    anything but a burst only those seen in at least ``min_hours`` distinct dump
    hours, so sparse titles are not flagged on thin evidence. Per title, over the dump hours it was seen in:

    * ``peak_hour_share``: share of its views in its single busiest dump hour;
    * ``variation``: standard deviation over mean of its views per hour
      (scripted clients hit pages at a near-constant rate);
    * ``profile_similarity``: cosine similarity of its hour-of-day profile
      with the whole site's rhythm (people read on a daily rhythm; the site
      profile has 24 rows and is broadcast).

    Flags, checked in order: ``single_hour_burst`` (peak share at least
    ``burst_share``), ``constant_rate`` (variation at most ``max_variation``),
    ``off_profile`` (similarity under ``min_similarity``).
    Returns ``title, total_views, hours_seen, peak_hour_share, variation,
    profile_similarity, reason`` for flagged titles.
    """
    hourly = records.select(
        "title", "log_date", hour_of_day(F.col("file_name")).alias("hour"), "views"
    )
    per_slot = cut_lineage(hourly.groupBy("title", "log_date", "hour").agg(F.sum("views").alias("v")), "slots")
    per_hour = per_slot.groupBy("title", "hour").agg(F.sum("v").alias("v"))
    # The site rhythm counts title-hours seen per hour of day, so one title's
    # huge spike cannot bend it the way a sum of views would.
    site = cut_lineage(per_slot.groupBy("hour").agg(F.count(F.lit(1)).cast("double").alias("p")), "site-hours")
    # The site profile has at most 24 rows; its norm is a scalar.
    site_norm = float(site.agg(F.sqrt(F.sum(F.col("p") * F.col("p")))).first()[0] or 0.0)
    profile = (
        per_hour.join(F.broadcast(site), "hour", "left")
        .groupBy("title")
        .agg(
            F.sum(F.col("v") * F.coalesce("p", F.lit(0.0))).alias("dot"),
            F.sqrt(F.sum(F.col("v").cast("double") * F.col("v"))).alias("vn"),
        )
    )
    slots = per_slot.groupBy("title").agg(
        F.sum("v").alias("total_views"),
        F.count(F.lit(1)).cast("int").alias("hours_seen"),
        F.max("v").alias("peak"),
        (F.stddev_pop("v") / F.mean("v")).alias("variation"),
    ).where(
        (F.col("total_views") >= min_views)
        & ((F.col("hours_seen") >= min_hours) | (F.col("peak") >= burst_share * F.col("total_views")))
    )
    out = slots.join(profile, "title").select(
        "title",
        "total_views",
        "hours_seen",
        (F.col("peak") / F.col("total_views")).alias("peak_hour_share"),
        "variation",
        F.when((F.col("vn") > 0) & F.lit(site_norm > 0), F.col("dot") / (F.col("vn") * F.lit(site_norm))).alias(
            "profile_similarity"
        ),
    )
    reason = (
        F.when(F.col("peak_hour_share") >= burst_share, "single_hour_burst")
        .when(F.col("variation") <= max_variation, "constant_rate")
        .when(F.col("profile_similarity") < min_similarity, "off_profile")
    )
    return out.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- forecast


def seasonal_trend_forecast(
    series: DataFrame, horizon: int = 7, history: int = WINDOW_DAYS, start: str = WINDOW_START
) -> DataFrame:
    """Forecast ``horizon`` days after the first ``history`` days of each series.

    A least-squares line through the history gives the level and trend; a
    weekly factor (the mean of the same weekday over the last four weeks of
    history, over the mean of those four weeks) gives the weekly rhythm. The
    forecast for day ``t`` is ``max(0, (a + b*t) * factor(t))``. Everything is
    array arithmetic on the series row, so there is no shuffle.
    Returns ``title, horizon, forecast_date, forecast_views``.
    """
    if history < 28:
        raise ValueError("the weekly factors need at least 28 days of history")
    y = F.slice("daily_views", 1, history)
    n = float(history)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    sy = F.aggregate(y, F.lit(0.0), lambda acc, v: acc + v)
    sxy = F.aggregate(F.transform(y, lambda v, i: v * i), F.lit(0.0), lambda acc, v: acc + v)
    slope = (F.lit(n) * sxy - F.lit(sx) * sy) / F.lit(n * sxx - sx * sx)
    intercept = (sy - slope * F.lit(sx)) / F.lit(n)
    last4 = F.slice("daily_views", history - 27, 28)
    mean4 = F.aggregate(last4, F.lit(0.0), lambda acc, v: acc + v) / F.lit(28.0)
    rows = series.select(
        "title", "daily_views", slope.alias("b"), intercept.alias("a"), mean4.alias("m"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    )
    t = F.lit(history - 1) + F.col("h")
    # Days t-7, t-14, t-21, t-28 share t's weekday; those inside the history count.
    same_day = F.filter(
        F.transform(F.array(*[t - 7 * k for k in range(1, 5)]), lambda d: F.get(F.col("daily_views"), d)),
        lambda v: v.isNotNull(),
    )
    same_mean = F.aggregate(same_day, F.lit(0.0), lambda acc, v: acc + v) / F.greatest(F.size(same_day), F.lit(1))
    factor = F.when(F.col("m") > 0, same_mean / F.col("m")).otherwise(F.lit(1.0))
    value = F.greatest((F.col("a") + F.col("b") * t) * factor, F.lit(0.0))
    return rows.select(
        "title",
        F.col("h").cast("int").alias("horizon"),
        F.date_add(F.lit(start).cast("date"), t).alias("forecast_date"),
        value.alias("forecast_views"),
    )


# ---------------------------------------------------------------- clusters


def series_shape_clusters(series: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Group series by shape with distributed k-means.

    A series' shape is its daily views divided by its total (so size does not
    matter, only when the views came). Returns ``title, cluster, total_views``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    shapes = series.where(F.col("total_views") > 0).select(
        "title",
        "total_views",
        array_to_vector(F.transform("daily_views", lambda v: v / F.col("total_views"))).alias("features"),
    )
    shaped = cut_lineage(shapes, "shapes")
    n = shaped.count()
    if n == 0:
        return series.sparkSession.createDataFrame([], "title string, cluster int, total_views bigint")
    model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(
        shaped
    )
    return model.transform(shaped).select("title", F.col("cluster").cast("int").alias("cluster"), "total_views")


def weekday_mean_backtest(series: DataFrame, held_out: int = 7, weeks: int = 3) -> DataFrame:
    """``title, actual_views, forecast_views, mae, wape`` of a forecast of the last ``held_out`` days.

    A day's forecast is the mean of the same weekday in the ``weeks`` weeks
    before it. ``held_out`` is at most 7, so no forecast sees a day it is
    measured on. ``wape`` is the summed error over the actual views, null
    without any.
    """
    n = F.size("daily_views")
    day = lambda i: F.get("daily_views", i)
    forecast = lambda i: sum(day(i - 7 * w) for w in range(1, weeks + 1)) / F.lit(float(weeks))
    days = F.sequence(n - held_out, n - 1)
    total = lambda value: F.aggregate(F.transform(days, value), F.lit(0.0), lambda a, x: a + x)
    sums = series.select(
        "title",
        total(lambda i: day(i).cast("double")).cast("long").alias("actual_views"),
        total(forecast).alias("forecast_views"),
        total(lambda i: F.abs(forecast(i) - day(i))).alias("error"),
    )
    wape = F.when(F.col("actual_views") != 0, F.col("error") / F.col("actual_views"))
    return sums.select("title", "actual_views", "forecast_views", (F.col("error") / held_out).alias("mae"), wape.alias("wape"))
