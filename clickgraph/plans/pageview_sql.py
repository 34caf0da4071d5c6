"""SQL statements (DuckDB dialect) of the page-view queries.

Each constant states, over a view ``pageview_lines`` (and ``hourly_files``)
of the raw tables, what the matching query in ``pageview_queries`` returns.
The tests run them in DuckDB and compare results with the Spark queries.

DuckDB's ``url_decode`` is lenient about stray ``%`` and keeps ``+`` like
the Spark expression, but it rejects invalid UTF-8 instead of substituting
U+FFFD, so the decode first marks well-formed multi-byte escapes and maps
every other escape of a byte above 0x7F to the escapes of U+FFFD.
"""

from __future__ import annotations

from ..functions.rules import EXCLUDED_SUFFIXES, NAMESPACE_PREFIXES


def _sql_regex_alternation(values) -> str:
    out = []
    for v in sorted(values, key=len, reverse=True):
        out.append("".join("\\" + c if c in ".()[]{}+*?^$|\\" else c for c in v))
    return "|".join(out)


_WS = r"[ \t\n\x0B\f\r]"
_HEX = "[0-9A-Fa-f]"
_CONT = "[89ABab][0-9A-Fa-f]"

_DECODE = (
    "url_decode(replace(regexp_replace("
    "regexp_replace(regexp_replace(regexp_replace(line, "
    f"'%([Ff][0-4])%({_CONT})%({_CONT})%({_CONT})', chr(1)||'\\1'||chr(1)||'\\2'||chr(1)||'\\3'||chr(1)||'\\4', 'g'), "
    f"'%([Ee]{_HEX})%({_CONT})%({_CONT})', chr(1)||'\\1'||chr(1)||'\\2'||chr(1)||'\\3', 'g'), "
    f"'%([Cc][2-9A-Fa-f]|[Dd]{_HEX})%({_CONT})', chr(1)||'\\1'||chr(1)||'\\2', 'g'), "
    f"'%[89A-Fa-f]{_HEX}', '%EF%BF%BD', 'g'), chr(1), '%'))"
)

_NAMESPACE_RE = "^(" + _sql_regex_alternation(NAMESPACE_PREFIXES) + ")"
_SUFFIX_RE = "(" + _sql_regex_alternation(EXCLUDED_SUFFIXES) + ")$"

# Tokenized lines with the first failing rule (NULL when kept).
CLASSIFIED_LINES_CTE = f"""
WITH dated AS (
  SELECT file_name, line,
         CAST(try_strptime(string_split(file_name, '-')[-2], '%Y%m%d') AS DATE) AS log_date
  FROM pageview_lines
),
tok AS (
  SELECT file_name, line, log_date,
         regexp_split_to_array(regexp_replace({_DECODE}, '{_WS}+$', ''), '{_WS}+') AS f
  FROM dated
),
classified AS (
  SELECT file_name, line, log_date, f,
    CASE
      WHEN log_date IS NULL OR log_date < DATE '2018-03-08' OR log_date > DATE '2018-04-06' THEN 'out_of_window'
      WHEN len(f) <> 4 THEN 'field_count'
      WHEN f[1] NOT IN ('en', 'en.m') THEN 'domain'
      WHEN regexp_matches(lower(f[2]), '{_NAMESPACE_RE}') THEN 'namespace'
      WHEN regexp_matches(lower(f[2]), '{_SUFFIX_RE}') THEN 'suffix'
      WHEN f[2] IN ('404.php', 'Main_Page', '-') THEN 'special_page'
      WHEN regexp_matches(f[2], '^[a-z]') THEN 'first_letter'
      WHEN NOT regexp_matches(f[3], '^[0-9]+$') THEN 'views'
    END AS reason
  FROM tok
),
records AS (
  SELECT file_name, log_date, f[1] AS domain, f[2] AS title, CAST(f[3] AS BIGINT) AS views, line
  FROM classified WHERE reason IS NULL
),
base AS (
  SELECT file_name, log_date, f[1] AS domain, f[2] AS title, CAST(f[3] AS BIGINT) AS views
  FROM classified
  WHERE log_date BETWEEN DATE '2018-03-08' AND DATE '2018-04-06'
    AND len(f) = 4 AND regexp_matches(f[3], '^[0-9]+$')
),
per_day AS (
  SELECT title, CAST(date_diff('day', DATE '2018-03-08', log_date) AS INTEGER) AS d, sum(views) AS v
  FROM records GROUP BY title, d
),
series AS (
  SELECT t.title, CAST(sum(coalesce(p.v, 0)) AS BIGINT) AS total_views,
         list(CAST(coalesce(p.v, 0) AS BIGINT) ORDER BY g.d) AS daily_views
  FROM (SELECT DISTINCT title FROM records) t
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS d FROM range(30)) g
  LEFT JOIN per_day p ON p.title = t.title AND p.d = g.d
  GROUP BY t.title
)
"""

PAGEVIEW_RECORDS_SQL = CLASSIFIED_LINES_CTE + """
SELECT file_name, log_date, domain, title, views FROM records
"""

PAGEVIEW_REJECTS_SQL = CLASSIFIED_LINES_CTE + """
SELECT file_name, line, reason FROM classified WHERE reason IS NOT NULL
"""

DAILY_VIEW_SERIES_SQL = CLASSIFIED_LINES_CTE + """
SELECT title, total_views, daily_views FROM series
"""

PAGEVIEW_REPORT_SQL = CLASSIFIED_LINES_CTE + """
SELECT total_views, title, daily_views FROM series WHERE total_views > 100000
"""

DAILY_TITLE_VIEWS_SQL = CLASSIFIED_LINES_CTE + """
SELECT title, log_date, CAST(sum(views) AS BIGINT) AS views, count(*) AS lines
FROM records GROUP BY title, log_date
"""

DOMAIN_DAILY_VIEWS_SQL = CLASSIFIED_LINES_CTE + """
SELECT domain, log_date, CAST(sum(views) AS BIGINT) AS views, count(*) AS lines,
       count(DISTINCT title) AS titles
FROM base GROUP BY domain, log_date
"""

HOURLY_VIEW_PROFILE_SQL = CLASSIFIED_LINES_CTE + """
SELECT domain, CAST(substr(string_split(file_name, '-')[-1], 1, 2) AS INTEGER) AS hour_of_day,
       CAST(sum(views) AS BIGINT) AS views, count(DISTINCT log_date) AS days
FROM records GROUP BY ALL
"""

TOP_TITLES_SQL = CLASSIFIED_LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, title) AS INTEGER) AS position,
       title, total_views
FROM (SELECT title, CAST(sum(views) AS BIGINT) AS total_views FROM records GROUP BY title)
QUALIFY position <= 100
"""

TOP_TITLES_PER_DAY_SQL = CLASSIFIED_LINES_CTE + """
SELECT log_date,
       CAST(row_number() OVER (PARTITION BY log_date ORDER BY views DESC, title) AS INTEGER) AS position,
       title, views
FROM (SELECT log_date, title, CAST(sum(views) AS BIGINT) AS views FROM records GROUP BY ALL)
QUALIFY position <= 10
"""

ENCODED_TITLE_VARIANTS_SQL = CLASSIFIED_LINES_CTE + f"""
SELECT title, count(DISTINCT raw[2]) AS spellings, CAST(sum(views) AS BIGINT) AS views
FROM (SELECT title, views,
             regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') AS raw
      FROM records)
WHERE len(raw) = 4
GROUP BY title HAVING count(DISTINCT raw[2]) >= 2
"""

NAMESPACE_VIEWS_SQL = CLASSIFIED_LINES_CTE + f"""
SELECT regexp_extract(lower(title), '{_NAMESPACE_RE}', 1) AS namespace,
       CAST(sum(views) AS BIGINT) AS views, count(*) AS lines
FROM base WHERE domain IN ('en', 'en.m') AND regexp_matches(lower(title), '{_NAMESPACE_RE}')
GROUP BY 1
"""

FILE_EXTENSION_VIEWS_SQL = CLASSIFIED_LINES_CTE + f"""
SELECT regexp_extract(lower(title), '{_SUFFIX_RE}', 1) AS suffix,
       CAST(sum(views) AS BIGINT) AS views, count(*) AS lines
FROM base WHERE domain IN ('en', 'en.m') AND regexp_matches(lower(title), '{_SUFFIX_RE}')
GROUP BY 1
"""

VIEWS_ROLLUP_SQL = CLASSIFIED_LINES_CTE + """
SELECT domain, log_date, CAST(sum(views) AS BIGINT) AS views, count(*) AS lines
FROM records GROUP BY GROUPING SETS ((domain, log_date), (log_date), ())
"""

WEEKLY_TITLE_VIEWS_SQL = CLASSIFIED_LINES_CTE + """
SELECT title, CAST(date_diff('day', DATE '2018-03-08', log_date) // 7 AS INTEGER) AS week,
       CAST(DATE '2018-03-08' + CAST(7 * (date_diff('day', DATE '2018-03-08', log_date) // 7) AS INTEGER) AS DATE) AS week_start,
       CAST(sum(views) AS BIGINT) AS views
FROM records GROUP BY ALL
"""

MOBILE_SHARE_BY_TITLE_SQL = CLASSIFIED_LINES_CTE + """
SELECT title, desktop_views, mobile_views, mobile_views / (desktop_views + mobile_views) AS mobile_share
FROM (SELECT title,
             CAST(coalesce(sum(views) FILTER (WHERE domain = 'en'), 0) AS BIGINT) AS desktop_views,
             CAST(coalesce(sum(views) FILTER (WHERE domain = 'en.m'), 0) AS BIGINT) AS mobile_views
      FROM records GROUP BY title)
WHERE desktop_views + mobile_views > 100000
"""

_SERIES_LONG = """
long AS (
  SELECT title, total_views, daily_views, CAST(d AS INTEGER) AS d, daily_views[d + 1] AS views
  FROM series, range(30) t(d) WHERE total_views > 100000
)
"""

TITLE_DAILY_CHANGE_SQL = CLASSIFIED_LINES_CTE + "," + _SERIES_LONG + """
SELECT title, CAST(DATE '2018-03-08' + d AS DATE) AS log_date, views,
       CASE WHEN d > 0 THEN views - daily_views[d] END AS change,
       CASE WHEN d > 0 AND daily_views[d] <> 0 THEN (views - daily_views[d]) / daily_views[d] END AS pct_change
FROM long
"""

TITLE_ROLLING_WEEK_SQL = CLASSIFIED_LINES_CTE + "," + _SERIES_LONG + """
SELECT title, CAST(DATE '2018-03-08' + d AS DATE) AS log_date,
       CAST(list_sum(daily_views[greatest(d - 5, 1):d + 1]) AS BIGINT) AS views_7d
FROM long
"""

TITLE_PEAK_DAY_SQL = CLASSIFIED_LINES_CTE + """
SELECT title, CAST(DATE '2018-03-08' + CAST(list_position(daily_views, list_max(daily_views)) - 1 AS INTEGER) AS DATE) AS peak_date,
       list_max(daily_views) AS peak_views, list_max(daily_views) / total_views AS share
FROM series WHERE total_views > 100000
"""

TITLE_ACTIVE_DAYS_SQL = CLASSIFIED_LINES_CTE + """,
flags AS (
  SELECT title, CAST(d AS INTEGER) AS d, daily_views[d + 1] > 0 AS active
  FROM series, range(30) t(d)
),
runs AS (
  SELECT title, d, active,
         d - CAST(sum(CASE WHEN active THEN 1 ELSE 0 END) OVER (PARTITION BY title ORDER BY d) AS INTEGER) AS grp
  FROM flags
)
SELECT title, CAST(count(*) FILTER (WHERE active) AS INTEGER) AS active_days,
       CAST(coalesce(max(run_len), 0) AS INTEGER) AS longest_run
FROM (SELECT title, active, count(*) OVER (PARTITION BY title, grp, active) AS run_len_all,
             CASE WHEN active THEN count(*) OVER (PARTITION BY title, grp, active) END AS run_len
      FROM runs)
GROUP BY title
"""

TRENDING_TITLES_SQL = CLASSIFIED_LINES_CTE + """,
long_all AS (
  SELECT title, daily_views, CAST(d AS INTEGER) AS d, daily_views[d + 1] AS views
  FROM series, range(7, 30) t(d)
)
SELECT CAST(DATE '2018-03-08' + d AS DATE) AS log_date, title, views,
       list_sum(daily_views[d - 6:d]) / 7.0 AS prior_mean,
       CASE WHEN list_sum(daily_views[d - 6:d]) <> 0 THEN views / (list_sum(daily_views[d - 6:d]) / 7.0) END AS ratio
FROM long_all
WHERE views >= 1000 AND views >= 5 * (list_sum(daily_views[d - 6:d]) / 7.0)
"""

TITLE_TOTAL_PERCENTILES_SQL = CLASSIFIED_LINES_CTE + """
SELECT count(*) AS titles,
       CAST(quantile_disc(total, 0.5) AS BIGINT) AS p50,
       CAST(quantile_disc(total, 0.9) AS BIGINT) AS p90,
       CAST(quantile_disc(total, 0.99) AS BIGINT) AS p99,
       CAST(max(total) AS BIGINT) AS max_total
FROM (SELECT title, sum(views) AS total FROM records GROUP BY title)
"""

MISSING_HOURLY_FILES_SQL = """
SELECT h.hour_start, CAST(count(f.file_name) AS BIGINT) AS files,
       CASE WHEN count(f.file_name) = 0 THEN 'missing' ELSE 'duplicate' END AS status
FROM (SELECT TIMESTAMPTZ '2018-03-08 00:00:00+00' + INTERVAL (i) HOUR AS hour_start FROM range(720) t(i)) h
LEFT JOIN hourly_files f ON f.hour_start = h.hour_start
GROUP BY h.hour_start HAVING count(f.file_name) <> 1
"""

LATE_FILE_ARRIVALS_SQL = """
SELECT f.file_name, f.hour_start, f.arrived_at,
       (epoch_us(f.arrived_at) - epoch_us(f.hour_start)) / 3600000000.0 - 1.0 AS delay_hours,
       CAST((SELECT count(*) FROM pageview_lines p WHERE p.file_name = f.file_name) AS BIGINT) AS lines
FROM hourly_files f
WHERE (epoch_us(f.arrived_at) - epoch_us(f.hour_start)) / 3600000000.0 - 1.0 > 3
"""

HOURLY_TOP_TITLES_SQL = CLASSIFIED_LINES_CTE + """,
ordered AS (
  SELECT file_name, hour_start,
         max(hour_start) OVER (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM hourly_files
),
on_time AS (
  SELECT file_name, hour_start FROM ordered
  WHERE prior_max IS NULL OR prior_max <= hour_start + INTERVAL 6 HOUR
)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, title) AS INTEGER) AS position,
       title, views
FROM (SELECT o.hour_start, r.title, CAST(sum(r.views) AS BIGINT) AS views
      FROM records r JOIN on_time o ON o.file_name = r.file_name GROUP BY ALL)
QUALIFY position <= 10
"""

CO_TRENDING_TITLES_SQL = CLASSIFIED_LINES_CTE + """,
days AS (
  SELECT title, unnest(daily_views) AS v, unnest(range(30)) AS d
  FROM series WHERE total_views > 100000 AND len(list_distinct(daily_views)) > 1
),
alike AS (
  SELECT a.title, b.title AS other_title, round(corr(a.v, b.v), 6) AS correlation
  FROM days a JOIN days b ON a.d = b.d AND a.title <> b.title GROUP BY a.title, b.title
)
SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY correlation DESC, other_title) AS INTEGER) AS position,
       other_title, correlation
FROM alike QUALIFY position <= 5
"""

FORECAST_BACKTEST_SQL = CLASSIFIED_LINES_CTE + """,
days AS (
  SELECT title, daily_views[i] AS v, (daily_views[i - 7] + daily_views[i - 14] + daily_views[i - 21]) / 3.0::DOUBLE AS f
  FROM series, range(24, 31) r(i) WHERE total_views > 100000
)
SELECT title, CAST(sum(v) AS BIGINT) AS actual_views, sum(f) AS forecast_views, avg(abs(f - v)) AS mae,
       CASE WHEN sum(v) <> 0 THEN sum(abs(f - v)) / sum(v) END AS wape
FROM days GROUP BY title
"""

TITLES_CROSSING_CUTOFF_SQL = CLASSIFIED_LINES_CTE + """,
arrivals AS (
  SELECT title, arrived_at, sum(views) AS v FROM records LEFT JOIN hourly_files USING (file_name) GROUP BY title, arrived_at
),
running AS (
  SELECT title, arrived_at, sum(v) OVER (PARTITION BY title ORDER BY arrived_at NULLS LAST) AS views FROM arrivals
),
crossings AS (SELECT title, min(arrived_at) AS crossed_at FROM running WHERE views > 100000 GROUP BY title)
SELECT title, crossed_at, total_views, daily_views FROM series JOIN crossings USING (title)
"""

# The report over another period, other domains and another cutoff.
GERMAN_FORTNIGHT_REPORT_SQL = (
    CLASSIFIED_LINES_CTE.replace("2018-03-08", "2018-03-19")
    .replace("2018-04-06", "2018-04-01")
    .replace("'en', 'en.m'", "'de', 'de.m'")
    .replace("range(30)", "range(14)")
    + """
SELECT total_views, title, daily_views FROM series WHERE total_views > 1000
"""
)

STRICT_REPORT_SQL = CLASSIFIED_LINES_CTE + """,
bad AS (SELECT count(*) AS n FROM classified WHERE reason = 'views')
SELECT CASE WHEN n > 0 THEN 'failed' ELSE 'written' END AS status, n AS bad_lines,
       CASE WHEN n > 0 THEN 0 ELSE (SELECT count(*) FROM series WHERE total_views > 100000) END AS titles
FROM bad
"""

ENGLISH_ARTICLE_GAPS_SQL = CLASSIFIED_LINES_CTE.replace(
    "NOT IN ('en', 'en.m')",
    "NOT IN ('en', 'en.m', 'de', 'de.m', 'fr', 'fr.m', 'ja', 'ja.m', 'es', 'es.m', 'ru', 'ru.m', 'it', 'it.m', 'zh', 'zh.m', 'pl', 'pl.m', 'pt', 'pt.m')",
) + """
SELECT title, count(DISTINCT string_split(domain, '.')[1]) AS languages, CAST(sum(views) AS BIGINT) AS views
FROM records GROUP BY title
HAVING count(*) FILTER (domain IN ('en', 'en.m')) = 0 AND count(DISTINCT string_split(domain, '.')[1]) >= 2"""

TITLE_LOOKUP_SQL = CLASSIFIED_LINES_CTE + """,
totals AS (SELECT title, CAST(sum(views) AS BIGINT) AS total_views FROM records GROUP BY title),
prefixes AS (SELECT title, total_views, unnest(range(1, length(lower(title)) + 1)) AS n FROM totals)
SELECT lower(title)[1:n] AS prefix,
       CAST(row_number() OVER (PARTITION BY lower(title)[1:n] ORDER BY total_views DESC, title) AS INTEGER) AS position,
       title, total_views
FROM prefixes QUALIFY position <= 10"""

VIEW_ARCHIVE_SQL = CLASSIFIED_LINES_CTE + """,
deliveries AS (
  SELECT hour_start, file_name FROM (SELECT DISTINCT * EXCLUDE (size_bytes) FROM hourly_files)
  WHERE hour_start IS NOT NULL AND file_name IN (SELECT file_name FROM pageview_lines)
  QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY arrived_at DESC NULLS LAST, file_name DESC) = 1
)
SELECT hour_start, f[1] AS domain, f[2] AS title, CAST(sum(TRY_CAST(f[3] AS BIGINT)) AS BIGINT) AS views
FROM tok JOIN deliveries USING (file_name)
WHERE len(f) = 4 AND regexp_matches(f[3], '^[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
GROUP BY ALL"""

MISSPELLED_TITLES_SQL = CLASSIFIED_LINES_CTE + """,
totals AS (SELECT title, CAST(sum(views) AS BIGINT) AS total_views FROM records GROUP BY title),
places AS (SELECT title, total_views, unnest(range(1, length(title) + 1)) AS i FROM totals),
blanked AS (SELECT title, total_views, title[1:i - 1] || chr(1) || title[i + 1:] AS form FROM places),
edits AS (
  SELECT title, title[1:i - 1] || title[i + 1:] AS other FROM places
  UNION SELECT title, title[1:i - 1] || title[i + 1:i + 1] || title[i:i] || title[i + 2:] FROM places WHERE i < length(title)
),
near AS (
  SELECT a.title, b.title AS likely_title FROM blanked a JOIN blanked b USING (form)
  UNION SELECT title, other FROM edits
  UNION SELECT other, title FROM edits
)
SELECT n.title, a.total_views, likely_title, b.total_views AS likely_views
FROM near n JOIN totals a ON n.title = a.title JOIN totals b ON likely_title = b.title
WHERE regexp_replace(n.title, '[^0-9]', '', 'g') = regexp_replace(likely_title, '[^0-9]', '', 'g')
  AND b.total_views > 10 * a.total_views
QUALIFY row_number() OVER (PARTITION BY n.title ORDER BY b.total_views DESC, likely_title) = 1"""

SQL_BY_QUERY = {
    "misspelled_titles": MISSPELLED_TITLES_SQL,
    "english_article_gaps": ENGLISH_ARTICLE_GAPS_SQL,
    "co_trending_titles": CO_TRENDING_TITLES_SQL,
    "title_views_forecast_backtest": FORECAST_BACKTEST_SQL,
    "pageview_records": PAGEVIEW_RECORDS_SQL,
    "pageview_rejects": PAGEVIEW_REJECTS_SQL,
    "daily_view_series": DAILY_VIEW_SERIES_SQL,
    "pageview_report": PAGEVIEW_REPORT_SQL,
    "daily_title_views": DAILY_TITLE_VIEWS_SQL,
    "domain_daily_views": DOMAIN_DAILY_VIEWS_SQL,
    "hourly_view_profile": HOURLY_VIEW_PROFILE_SQL,
    "top_titles": TOP_TITLES_SQL,
    "top_titles_per_day": TOP_TITLES_PER_DAY_SQL,
    "encoded_title_variants": ENCODED_TITLE_VARIANTS_SQL,
    "namespace_views": NAMESPACE_VIEWS_SQL,
    "file_extension_views": FILE_EXTENSION_VIEWS_SQL,
    "views_rollup": VIEWS_ROLLUP_SQL,
    "weekly_title_views": WEEKLY_TITLE_VIEWS_SQL,
    "mobile_share_by_title": MOBILE_SHARE_BY_TITLE_SQL,
    "title_daily_change": TITLE_DAILY_CHANGE_SQL,
    "title_rolling_week": TITLE_ROLLING_WEEK_SQL,
    "title_peak_day": TITLE_PEAK_DAY_SQL,
    "title_active_days": TITLE_ACTIVE_DAYS_SQL,
    "trending_titles": TRENDING_TITLES_SQL,
    "title_total_percentiles": TITLE_TOTAL_PERCENTILES_SQL,
    "missing_hourly_files": MISSING_HOURLY_FILES_SQL,
    "late_file_arrivals": LATE_FILE_ARRIVALS_SQL,
    "hourly_top_titles": HOURLY_TOP_TITLES_SQL,
}
