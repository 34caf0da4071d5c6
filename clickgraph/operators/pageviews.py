"""Cleaning and roll-ups of hourly page-view lines.

The raw input is ``file_name, line``. Cleaning decodes each line once, splits it
into fields, dates it from its file name and checks the rules in a fixed order;
the first failing rule is the line's reject reason, and lines with no reason
are the clean records. Every roll-up starts from the clean records.

Plan notes. Decoding is the expensive step, so ``classify_lines`` produces the
token array through a one-element ``explode``: predicates placed on top of a
``Generate`` are not pushed below it, so the decode and split run once per line
instead of being inlined into each predicate. All roll-ups are single
``groupBy`` aggregations, which Spark runs with map-side partial aggregation,
so a title that fills a third of the input still leaves each map task as one
partial row per title.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_from_path, date_token_between, hour_from_path
from ..functions.rules import (
    ENGLISH_DOMAINS,
    EXCLUDED_SUFFIXES,
    NAMESPACE_PREFIXES,
    SPECIAL_PAGES,
    WINDOW_DAYS,
    WINDOW_START,
    has_excluded_suffix,
    has_namespace,
    is_special_page,
    starts_lowercase_ascii,
)
from ..functions.text import is_ascii_digits, percent_decode, split_fields

# Views above this 30-day total make a title popular (a total equal to it does not).
POPULAR_THRESHOLD = 100_000


def window_end(start: str = WINDOW_START, days: int = WINDOW_DAYS) -> Column:
    return F.date_add(F.lit(start).cast("date"), days - 1)


def in_window(log_date: Column, start: str = WINDOW_START, days: int = WINDOW_DAYS) -> Column:
    return log_date.between(F.lit(start).cast("date"), window_end(start, days))


def day_index(log_date: Column, start: str = WINDOW_START) -> Column:
    """0 for the first day of the window, 1 for the next, and so on."""
    return F.datediff(log_date, F.lit(start).cast("date"))


def decode_log_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """The same table with its text column percent-decoded (leniently, once)."""
    return lines.withColumn(column, percent_decode(F.col(column)))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Add ``log_date`` (from the file name) and ``fields`` (the decoded, split line).

    Both come out of one single-element explode, so the decode and the date
    parse run once per line instead of being inlined into every later
    predicate (see the module notes).
    """
    parsed = F.struct(
        date_from_path(F.col("file_name")).alias("log_date"),
        split_fields(percent_decode(F.col("line"))).alias("fields"),
    )
    return lines.select("*", F.explode(F.array(parsed)).alias("_parsed")).select(
        *[F.col(c) for c in lines.columns], "_parsed.log_date", "_parsed.fields"
    )


def field(i: int) -> Column:
    """Field ``i`` (0-based) of the token array, or null when the line is shorter."""
    return F.get(F.col("fields"), i)


def reject_reason(
    start: str = WINDOW_START,
    days: int = WINDOW_DAYS,
    domains=ENGLISH_DOMAINS,
    prefixes=NAMESPACE_PREFIXES,
    suffixes=EXCLUDED_SUFFIXES,
    pages=SPECIAL_PAGES,
) -> Column:
    """The first rule a tokenized line fails, or null for a clean line.

    The checks run in order (CASE stops at the first match), so later rules
    only see lines with four fields and never index past the array.
    """
    title = field(1)
    return (
        F.when(F.col("log_date").isNull() | ~in_window(F.col("log_date"), start, days), "out_of_window")
        .when(F.size("fields") != 4, "field_count")
        .when(~field(0).isin(list(domains)), "domain")
        .when(has_namespace(title, prefixes), "namespace")
        .when(has_excluded_suffix(title, suffixes), "suffix")
        .when(is_special_page(title, pages), "special_page")
        .when(starts_lowercase_ascii(title), "first_letter")
        # A number too long for BIGINT would be missing from every sum.
        .when(~is_ascii_digits(field(2)) | field(2).try_cast("bigint").isNull(), "views")
    )


def classify_lines(lines: DataFrame, **rules) -> DataFrame:
    """Tokenize raw lines and attach each line's reject ``reason`` (null if kept)."""
    return tokenize_lines(lines).withColumn("reason", reject_reason(**rules))


def clean_records(lines: DataFrame, strict: bool = False, **rules) -> DataFrame:
    """The clean table: one row per kept line, repeats kept.

    Columns: file_name, log_date, domain, title, views (BIGINT). With
    ``strict`` a line that passes every rule but has a views field that is
    not an integer fails the job (inside the plan, so no extra pass runs)
    instead of being quarantined.
    """
    start = rules.get("start", WINDOW_START)
    days = rules.get("days", WINDOW_DAYS)
    last = (dt.date.fromisoformat(start) + dt.timedelta(days=days - 1)).isoformat()
    # Lines dated outside the window are dropped before they are decoded; the
    # test is on the file name's date text, so it is cheap wherever it runs.
    dated = lines.where(date_token_between(F.col("file_name"), start, last))
    views = field(2).try_cast("bigint")
    kept = F.col("reason").isNull()
    if strict:
        bad = F.col("reason") == "views"
        kept = kept | bad
        message = F.concat(F.lit("views is not an integer in "), F.col("file_name"), F.lit(": "), F.col("line"))
        views = F.when(bad, F.raise_error(message)).otherwise(views)
    return (
        classify_lines(dated, **rules)
        .where(kept)
        .select(
            "file_name",
            "log_date",
            field(0).alias("domain"),
            field(1).alias("title"),
            views.cast("bigint").alias("views"),
        )
    )


def judged_lines(lines: DataFrame, **rules) -> DataFrame:
    """Every line once, decoded once: its record if it is clean, else the undecoded line and the ``reason``."""
    clean = F.col("reason").isNull()
    return classify_lines(lines, **rules).select(
        "file_name",
        "log_date",
        F.when(clean, field(0)).alias("domain"),
        F.when(clean, field(1)).alias("title"),
        F.when(clean, field(2).try_cast("bigint")).alias("views"),
        F.when(~clean, F.col("line")).alias("line"),
        "reason",
    )


def rejected_lines(lines: DataFrame, **rules) -> DataFrame:
    """Every line the cleaning drops, undecoded, with the first rule it fails."""
    return (
        classify_lines(lines, **rules)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line", "reason")
    )


def base_lines(lines: DataFrame, start: str = WINDOW_START, days: int = WINDOW_DAYS) -> DataFrame:
    """Lines dated in the window with four fields and integer views; no title rule.

    Columns: file_name, log_date, domain, title, views. Used by the audits of
    what the title rules exclude.
    """
    return (
        tokenize_lines(lines)
        .where(
            F.col("log_date").isNotNull()
            & in_window(F.col("log_date"), start, days)
            & (F.size("fields") == 4)
            & is_ascii_digits(field(2))
        )
        .select(
            "file_name",
            "log_date",
            field(0).alias("domain"),
            field(1).alias("title"),
            field(2).try_cast("bigint").alias("views"),
        )
    )


# ---------------------------------------------------------------- single rules
# Each rule as a filter over a tokenized table (columns ``fields`` and, for the
# date rule, ``log_date``); useful on their own and in tests.


def filter_well_formed(tokens: DataFrame) -> DataFrame:
    return tokens.where(F.size("fields") == 4)


def filter_domain(tokens: DataFrame, domains=ENGLISH_DOMAINS) -> DataFrame:
    return tokens.where(field(0).isin(list(domains)))


def filter_namespace(tokens: DataFrame, prefixes=NAMESPACE_PREFIXES) -> DataFrame:
    return tokens.where(~F.coalesce(has_namespace(field(1), prefixes), F.lit(False)))


def filter_suffix(tokens: DataFrame, suffixes=EXCLUDED_SUFFIXES) -> DataFrame:
    return tokens.where(~F.coalesce(has_excluded_suffix(field(1), suffixes), F.lit(False)))


def filter_special_page(tokens: DataFrame, pages=SPECIAL_PAGES) -> DataFrame:
    return tokens.where(~F.coalesce(is_special_page(field(1), pages), F.lit(False)))


def filter_first_letter(tokens: DataFrame) -> DataFrame:
    return tokens.where(~F.coalesce(starts_lowercase_ascii(field(1)), F.lit(False)))


# -------------------------------------------------------------------- roll-ups


def index_pageview_days(records: DataFrame, start: str = WINDOW_START) -> DataFrame:
    """``title, views, day``: each clean row with its day index in the window."""
    return records.select("title", "views", day_index(F.col("log_date"), start).alias("day"))


def daily_title_views(records: DataFrame) -> DataFrame:
    """Views and line count per title and day: title, log_date, views, lines."""
    return records.groupBy("title", "log_date").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("lines")
    )


def daily_view_series(
    records: DataFrame, start: str = WINDOW_START, days: int = WINDOW_DAYS
) -> DataFrame:
    """Dense per-title series: title, total_views, daily_views (``days`` entries).

    One aggregation: the series is ``days`` conditional sums, so there is one
    shuffle by title and each map task sends one partial row per title.
    """
    idx = day_index(F.col("log_date"), start)
    views = F.col("views")
    slots = [F.sum(F.when(idx == i, views).otherwise(F.lit(0).cast("bigint"))) for i in range(days)]
    return records.groupBy("title").agg(
        F.sum(views).alias("total_views"), F.array(*slots).alias("daily_views")
    ).select("title", "total_views", "daily_views")


def popular_series(series: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Series whose 30-day total is strictly over ``threshold``."""
    return series.where(F.col("total_views") > threshold)


def series_long(
    series: DataFrame, start: str = WINDOW_START
) -> DataFrame:
    """One row per title and day of a dense series: title, day, log_date, views."""
    return series.select(
        "title", F.posexplode("daily_views").alias("day", "views")
    ).withColumn("log_date", F.date_add(F.lit(start).cast("date"), F.col("day")))


def format_pageview_report(report: DataFrame) -> DataFrame:
    """Text lines: total, title and the daily counts, tab-separated."""
    days = F.array_join(F.col("daily_views").cast("array<string>"), "\t")
    return report.select(
        F.concat_ws("\t", F.col("total_views").cast("string"), F.col("title"), days).alias("value")
    )


def parse_pageview_report(text: DataFrame) -> DataFrame:
    """Inverse of ``format_pageview_report`` for reading a written report back."""
    parts = F.split(F.col("value"), "\t", -1)
    n = F.size(parts)
    return text.select(
        F.get(parts, 0).cast("bigint").alias("total_views"),
        # Titles never hold a tab (tabs separate fields), so field 1 is the title.
        F.get(parts, 1).alias("title"),
        F.slice(parts, 3, n - 2).cast("array<bigint>").alias("daily_views"),
    )


def hour_of_day(file_name: Column) -> Column:
    return hour_from_path(file_name)
