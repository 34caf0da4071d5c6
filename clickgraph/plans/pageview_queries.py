"""Page-view queries. Each takes a session and the folder holding the raw
tables (``pageview_lines.parquet``, ``hourly_files.parquet``) and returns a
lazy DataFrame; nothing is collected except, where noted, a single scalar.

The window, domains and title rules are the report's; ``jobs`` has the report
for other months, domains and thresholds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import (
    ENGLISH_DOMAINS,
    EXCLUDED_SUFFIXES,
    NAMESPACE_PREFIXES,
    WINDOW_DAYS,
    WINDOW_START,
    namespace_of,
    suffix_of,
)
from ..functions.text import split_fields
from ..operators import pageviews as pv
from ..operators import series_models as SM
from ..operators.arrivals import on_time_files
from ..operators.co_trends import co_trending
from ..operators.misspellings import misspelled_titles as find_misspelled
from ..operators.topk import top_k, top_k_per_group
from ..session import cut_lineage
from ..sources.readers import read_hourly_files, read_pageview_table, table_path

# Languages whose readers show which articles the English edition may lack.
GAP_LANGUAGES = ("de", "fr", "ja", "es", "ru", "it", "zh", "pl", "pt")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_pageview_table(spark, table_path(folder, "pageview_lines"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return pv.clean_records(_lines(spark, folder))


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return pv.daily_view_series(_records(spark, folder))


def _popular(spark: SparkSession, folder: str) -> DataFrame:
    return pv.popular_series(_series(spark, folder))


# ------------------------------------------------------------ clean and audit


def pageview_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean English article views: file_name, log_date, domain, title, views."""
    return _records(spark, folder)


def pageview_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line the cleaning drops, with the first rule it fails."""
    return pv.rejected_lines(_lines(spark, folder))


def encoded_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Clean titles that arrive under two or more raw (undecoded) spellings.

    The raw spelling is field 2 of the undecoded line split the same way;
    lines whose undecoded text does not split into four fields are left out.
    """
    lines = _lines(spark, folder)
    kept = (
        pv.classify_lines(lines)
        .where(F.col("reason").isNull())
        .select(
            pv.field(1).alias("title"),
            pv.field(2).try_cast("bigint").alias("views"),
            split_fields(F.col("line")).alias("raw_fields"),
        )
        .where(F.size("raw_fields") == 4)
    )
    return (
        kept.groupBy("title")
        .agg(
            F.count_distinct(F.get("raw_fields", 1)).alias("spellings"),
            F.sum("views").alias("views"),
        )
        .where(F.col("spellings") >= 2)
    )


def _excluded_views(spark: SparkSession, folder: str, label, name: str) -> DataFrame:
    base = pv.base_lines(_lines(spark, folder)).where(F.col("domain").isin(list(ENGLISH_DOMAINS)))
    return (
        base.select(label(F.col("title")).alias(name), "views")
        .where(F.col(name) != "")
        .groupBy(name)
        .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("lines"))
    )


def namespace_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views of English non-article namespaces, per namespace prefix."""
    return _excluded_views(spark, folder, lambda t: namespace_of(t, NAMESPACE_PREFIXES), "namespace")


def file_extension_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views of English media-file and disambiguation titles, per suffix."""
    return _excluded_views(spark, folder, lambda t: suffix_of(t, EXCLUDED_SUFFIXES), "suffix")


def domain_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views, lines and distinct titles per domain code and day, before title rules."""
    base = pv.base_lines(_lines(spark, folder))
    return base.groupBy("domain", "log_date").agg(
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("title").alias("titles"),
    )


def english_article_gaps(spark: SparkSession, folder: str, languages=GAP_LANGUAGES) -> DataFrame:
    """Titles viewed in at least two other languages and never in English: title, languages, views.

    The desktop and the mobile site of a language count as one.
    """
    foreign = [d for language in languages for d in (language, f"{language}.m")]
    records = pv.clean_records(_lines(spark, folder), domains=(*ENGLISH_DOMAINS, *foreign))
    english = F.col("domain").isin(list(ENGLISH_DOMAINS))
    titles = records.groupBy("title").agg(
        F.max(english).alias("english"),
        # At most one entry per language, also for a title that fills much of the input.
        F.size(F.collect_set(F.when(~english, F.regexp_replace("domain", r"\.m$", "")))).cast("bigint").alias("languages"),
        F.sum("views").alias("views"),
    )
    return titles.where("not english and languages >= 2").select("title", "languages", "views")


# ---------------------------------------------------------------- the report


def daily_view_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 30-day series and total for every clean title (no cutoff)."""
    return _series(spark, folder)


def pageview_report(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with over 100,000 views in the window, with their daily series."""
    return _popular(spark, folder).select("total_views", "title", "daily_views")


def daily_title_views(spark: SparkSession, folder: str) -> DataFrame:
    return pv.daily_title_views(_records(spark, folder))


def weekly_title_views(
    spark: SparkSession, folder: str, start: str = WINDOW_START
) -> DataFrame:
    """Views per title per 7-day week of the window (the last week is short)."""
    week = F.floor(pv.day_index(F.col("log_date"), start) / 7).cast("int")
    return (
        _records(spark, folder)
        .groupBy("title", week.alias("week"))
        .agg(F.sum("views").alias("views"))
        .select(
            "title",
            "week",
            F.date_add(F.lit(start).cast("date"), F.col("week") * 7).alias("week_start"),
            "views",
        )
    )


def hourly_view_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Views per domain and hour of day, with the number of contributing days."""
    recs = _records(spark, folder)
    return recs.groupBy("domain", pv.hour_of_day(F.col("file_name")).alias("hour_of_day")).agg(
        F.sum("views").alias("views"), F.count_distinct("log_date").alias("days")
    )


def views_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Clean views by (domain, day), by day, and in total.

    ``rollup(log_date, domain)`` yields exactly those three levels; the
    columns are then put in (domain, log_date) order.
    """
    recs = _records(spark, folder)
    return recs.rollup("log_date", "domain").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("lines")
    ).select("domain", "log_date", "views", "lines")


def top_titles(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` titles with the most views in the window, ranked 1 to k."""
    totals = _records(spark, folder).groupBy("title").agg(F.sum("views").alias("total_views"))
    return top_k(totals, k, [F.desc("total_views"), F.asc("title")]).select(
        "position", "title", "total_views"
    )


def top_titles_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed titles of each day, ranked 1 to k."""
    daily = pv.daily_title_views(_records(spark, folder))
    return top_k_per_group(daily, ["log_date"], k, [F.desc("views"), F.asc("title")]).select(
        "log_date", "position", "title", "views"
    )


def mobile_share_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Desktop and mobile views of each popular title, and the mobile share.

    One aggregation by title computes both domains and the total, so the
    popularity cutoff needs no join back to the report.
    """
    recs = _records(spark, folder)
    agg = recs.groupBy("title").agg(
        F.sum(F.when(F.col("domain") == "en", F.col("views")).otherwise(0)).alias("desktop_views"),
        F.sum(F.when(F.col("domain") == "en.m", F.col("views")).otherwise(0)).alias("mobile_views"),
        F.sum("views").alias("total_views"),
    )
    return pv.popular_series(agg).select(
        "title",
        "desktop_views",
        "mobile_views",
        (F.col("mobile_views") / F.col("total_views")).alias("mobile_share"),
    )


# ------------------------------------------------- per-title series analytics
# These work on the dense arrays of the series with array functions, so they
# need no further shuffle after the one that builds the series.


def title_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change for each popular title, 30 rows per title."""
    prev = F.when(F.col("day") > 0, F.get(F.col("daily_views"), F.col("day") - 1))
    return (
        _popular(spark, folder)
        .select("title", "daily_views", F.posexplode("daily_views").alias("day", "views"))
        .select(
            "title",
            F.date_add(F.lit(WINDOW_START).cast("date"), F.col("day")).alias("log_date"),
            "views",
            (F.col("views") - prev).alias("change"),
            F.when(prev != 0, (F.col("views") - prev) / prev).alias("pct_change"),
        )
    )


def title_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day view sums per popular title and day."""
    pop = _popular(spark, folder)
    exploded = pop.select("title", "daily_views", F.posexplode("daily_views").alias("day", "views"))
    first = F.greatest(F.col("day") - 6, F.lit(0))
    window = F.slice(F.col("daily_views"), first + 1, F.col("day") - first + 1)
    return exploded.select(
        "title",
        F.date_add(F.lit(WINDOW_START).cast("date"), F.col("day")).alias("log_date"),
        F.aggregate(window, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("views_7d"),
    )


def title_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each popular title's busiest day (earliest on ties) and its share of the total."""
    pop = _popular(spark, folder)
    peak = F.array_max("daily_views")
    first_peak = F.array_position("daily_views", peak) - 1
    return pop.select(
        "title",
        F.date_add(F.lit(WINDOW_START).cast("date"), first_peak.cast("int")).alias("peak_date"),
        peak.alias("peak_views"),
        (peak / F.col("total_views")).alias("share"),
    )


def title_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with views and the longest run of consecutive such days, per title."""
    series = _series(spark, folder)
    active = F.size(F.filter("daily_views", lambda x: x > 0))
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc, x):
        run = F.when(x > 0, acc["run"] + 1).otherwise(F.lit(0))
        return F.struct(run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    longest = F.aggregate("daily_views", start, step)["best"]
    return series.select(
        "title", active.cast("int").alias("active_days"), longest.cast("int").alias("longest_run")
    )


def trending_titles(
    spark: SparkSession,
    folder: str,
    min_views: int = 1000,
    factor: float = 5.0,
    lookback: int = 7,
) -> DataFrame:
    """Title-days (from the eighth day on) with views at least ``min_views`` and
    at least ``factor`` times the mean of the previous ``lookback`` days."""
    series = _series(spark, folder)
    exploded = series.select(
        "title", "daily_views", F.posexplode("daily_views").alias("day", "views")
    ).where((F.col("day") >= lookback) & (F.col("views") >= min_views))
    prior = F.slice(F.col("daily_views"), F.col("day") - lookback + 1, F.lit(lookback))
    prior_mean = F.aggregate(prior, F.lit(0).cast("bigint"), lambda a, x: a + x) / F.lit(lookback)
    out = exploded.select(
        F.date_add(F.lit(WINDOW_START).cast("date"), F.col("day")).alias("log_date"),
        "title",
        "views",
        prior_mean.alias("prior_mean"),
    )
    return out.where(F.col("views") >= F.lit(factor) * F.col("prior_mean")).select(
        "log_date",
        "title",
        "views",
        "prior_mean",
        F.when(F.col("prior_mean") != 0, F.col("views") / F.col("prior_mean")).alias("ratio"),
    )


def title_total_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-rank percentiles (50, 90, 99) and maximum of per-title totals.

    ``percentile_disc`` returns the smallest value whose cumulative share
    reaches the fraction, which is the nearest-rank definition. Its buffer
    holds one entry per distinct total (not per title), and is merged
    across partitions.
    """
    totals = _records(spark, folder).groupBy("title").agg(F.sum("views").alias("total"))
    return totals.agg(
        F.count(F.lit(1)).alias("titles"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total)").cast("bigint").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY total)").cast("bigint").alias("p90"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY total)").cast("bigint").alias("p99"),
        F.max("total").alias("max_total"),
    )


# ------------------------------------------------------- approximate answers


def approx_distinct_titles_per_day(
    spark: SparkSession, folder: str, rsd: float = 0.005
) -> DataFrame:
    """Estimated distinct clean titles per day (HyperLogLog++, fixed memory)."""
    return _records(spark, folder).groupBy("log_date").agg(
        F.approx_count_distinct("title", rsd).alias("titles")
    )


def approx_daily_view_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of per-title daily views."""
    daily = pv.daily_title_views(_records(spark, folder))
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("log_date").agg(q.alias("q")).select(
        "log_date",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_heavy_hitter_titles(spark: SparkSession, folder: str, share: float = 0.001, tracked: int = 10_000) -> DataFrame:
    """Titles holding about ``share`` of all clean views or more, in one pass of bounded memory.

    Each task keeps at most ``tracked`` titles: when there are more, the views of
    the first one too many are taken off all (Misra and Gries), so an estimate
    is at most ``1 / tracked`` of all views too low and never too high. Titles
    whose true share may reach ``share`` are returned.
    """

    def count(frames):
        held, total = pd.Series(dtype="int64"), 0
        for frame in frames:
            total += int(frame["views"].sum())
            held = pd.concat([held, frame.groupby("title")["views"].sum()]).groupby(level=0).sum()
            if len(held) > tracked:
                least = held.nlargest(tracked + 1).iloc[-1]
                held = held[held > least] - least
        # The row without a title carries the task's views.
        yield pd.DataFrame({"title": [None, *held.index], "views": [total, *held]})

    counts = _records(spark, folder).select("title", "views").mapInPandas(count, "title string, views bigint")
    sums = cut_lineage(counts.groupBy("title").agg(F.sum("views").alias("views")), "title-counts")
    total = sums.where("title is null").select("views").first()
    least = (share - 1 / tracked) * (total["views"] if total else 0)
    return sums.where(F.col("title").isNotNull() & (F.col("views") >= least))


# ------------------------------------------------------------- dump listings


def missing_hourly_files(
    spark: SparkSession, folder: str, start: str = WINDOW_START, days: int = WINDOW_DAYS
) -> DataFrame:
    """Hours of the window with no file (missing) or several files (duplicate)."""
    files = read_hourly_files(spark, table_path(folder, "hourly_files"))
    # Built from the epoch, so that the hours are UTC in any session time zone.
    first_day = F.unix_date(F.lit(start).cast("date")).cast("bigint")
    hours = spark.range(days * 24).select(F.timestamp_seconds(first_day * 86400 + F.col("id") * 3600).alias("hour_start"))
    counts = files.groupBy("hour_start").agg(F.count(F.lit(1)).alias("files"))
    joined = hours.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files")
    )
    return joined.where(F.col("files") != 1).select(
        "hour_start",
        "files",
        F.when(F.col("files") == 0, "missing").otherwise("duplicate").alias("status"),
    )


def late_file_arrivals(spark: SparkSession, folder: str, max_delay_hours: float = 3.0) -> DataFrame:
    """Dump files that landed more than ``max_delay_hours`` after their hour ended,
    with the number of lines each holds."""
    files = read_hourly_files(spark, table_path(folder, "hourly_files"))
    delay = (
        F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("hour_start"))
    ) / F.lit(3_600_000_000.0) - F.lit(1.0)
    late = files.select("file_name", "hour_start", "arrived_at", delay.alias("delay_hours")).where(
        F.col("delay_hours") > max_delay_hours
    )
    counts = (
        _lines(spark, folder)
        .join(late.select("file_name"), "file_name", "left_semi")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return late.join(counts, "file_name", "left").select(
        "file_name",
        "hour_start",
        "arrived_at",
        "delay_hours",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def hourly_top_titles(
    spark: SparkSession, folder: str, watermark_hours: int = 6, k: int = 10
) -> DataFrame:
    """The ``k`` most-viewed clean titles of each hour, dropping late files.

    Files are taken in arrival order. A file is late, like data behind a
    stream watermark, when a file that arrived strictly earlier covers an
    hour more than ``watermark_hours`` after its own; all its lines are
    dropped. The remaining clean lines are summed per hour (the file's
    ``hour_start``) and title, and the best ``k`` per hour are ranked 1 to k,
    ties by title.
    """
    on_time = on_time_files(read_hourly_files(spark, table_path(folder, "hourly_files")), watermark_hours)
    recs = _records(spark, folder).join(on_time, "file_name")
    per_hour = recs.groupBy("hour_start", "title").agg(F.sum("views").alias("views"))
    return top_k_per_group(per_hour, ["hour_start"], k, [F.desc("views"), F.asc("title")]).select(
        "hour_start", "position", "title", "views"
    )


def misspelled_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles one typing error away from a title with more than ten times their views."""
    return find_misspelled(cut_lineage(_series(spark, folder).select("title", "total_views"), "title-totals"))


# ------------------------------------------------------------------ models


def automated_traffic_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose hour-of-day pattern looks machine-made (see ``automated_traffic``)."""
    return SM.automated_traffic(_records(spark, folder))


def title_views_forecast(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Seven-day forecast per popular title from its 30-day series."""
    return SM.seasonal_trend_forecast(_popular(spark, folder), horizon=horizon)


def title_series_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Popular titles grouped by the shape of their 30-day series."""
    return SM.series_shape_clusters(_popular(spark, folder), k=k)


def co_trending_titles(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each popular title, the ``k`` others whose daily views rise and fall most alike."""
    return co_trending(_popular(spark, folder), k)


def title_views_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far the mean of the same weekday is from each popular title's last seven days."""
    return SM.weekday_mean_backtest(_popular(spark, folder))
