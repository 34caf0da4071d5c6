"""Cleaning rules on hand-made lines, one rule at a time and as a chain."""

import pytest
from pyspark.sql import functions as F

from clickgraph.functions.rules import EXCLUDED_SUFFIXES, NAMESPACE_PREFIXES
from clickgraph.functions.text import percent_decode
from clickgraph.operators import pageviews as pv

FILE = "dumps/pageviews/2018/2018-03/pageviews-20180308-000000.gz"
CMU = "Carnegie_Mellon_University"


def tokens(spark, line):
    df = spark.createDataFrame([(FILE, line)], "file_name string, line string")
    return pv.tokenize_lines(df)


def kept(spark, rule, line):
    return rule(tokens(spark, line)).count() == 1


def test_tokenize(spark):
    assert tokens(spark, f"en {CMU} 34 0").first()["fields"] == ["en", CMU, "34", "0"]
    assert tokens(spark, "en User%3AK6ka 34 0").first()["fields"] == ["en", "User:K6ka", "34", "0"]


@pytest.mark.parametrize(
    "line,keep",
    [(f"en {CMU} 34 0", True), ("en 34 0", False), (f"en {CMU} 34 34 0", False), (f"en {CMU}%2034 34 0", False)],
)
def test_well_formed(spark, line, keep):
    assert kept(spark, pv.filter_well_formed, line) == keep


@pytest.mark.parametrize("line,keep", [(f"en {CMU} 34 0", True), (f"en.m {CMU} 34 0", True), (f"fr {CMU} 34 0", False)])
def test_domain(spark, line, keep):
    assert kept(spark, pv.filter_domain, line) == keep


@pytest.mark.parametrize(
    "line,keep",
    [(f"en {CMU} 34 0", True), ("en Main_Page 34 0", False), ("en - 34 0", False), ("en %2D 34 0", False)],
)
def test_special_page(spark, line, keep):
    assert kept(spark, pv.filter_special_page, line) == keep


@pytest.mark.parametrize(
    "line,keep",
    [
        (f"en {CMU} 34 0", True),
        ("en User:K6ka 34 0", False),
        ("en User%3AK6ka 34 0", False),
        ("en User%3aK6ka 34 0", False),
    ],
)
def test_namespace(spark, line, keep):
    assert kept(spark, pv.filter_namespace, line) == keep


@pytest.mark.parametrize(
    "line,keep", [(f"en {CMU} 34 0", True), ("en cmu.edu 34 0", True), (f"en {CMU}.png 34 0", False)]
)
def test_suffix(spark, line, keep):
    assert kept(spark, pv.filter_suffix, line) == keep


@pytest.mark.parametrize("line,keep", [(f"en {CMU} 34 0", True), ("en carnegie_Mellon_University 34 0", False)])
def test_first_letter(spark, line, keep):
    assert kept(spark, pv.filter_first_letter, line) == keep


def test_every_prefix_and_suffix_is_rejected(spark):
    assert len(NAMESPACE_PREFIXES) == 34 and len(EXCLUDED_SUFFIXES) == 20
    lines = [f"en {p.upper()}X 1 0" for p in NAMESPACE_PREFIXES] + [f"en X{s.upper()} 1 0" for s in EXCLUDED_SUFFIXES]
    df = spark.createDataFrame([(FILE, line) for line in lines], "file_name string, line string")
    reasons = [r["reason"] for r in pv.classify_lines(df).select("reason").collect()]
    assert reasons == ["namespace"] * 34 + ["suffix"] * 20


@pytest.mark.parametrize(
    "raw,decoded",
    [
        ("C++", "C++"),
        ("100%", "100%"),
        ("%4", "%4"),
        ("%zz", "%zz"),
        ("%41", "A"),
        ("%%41", "%A"),
        ("%2541", "%41"),
        ("%C3%A9", "é"),
        ("%E9", "�"),
        (None, None),
    ],
)
def test_percent_decode(spark, raw, decoded):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(percent_decode(F.col("s"))).first()[0] == decoded


@pytest.mark.parametrize(
    "line,keep",
    [
        ("en A 1 0 ", True),
        (" en A 1 0", False),
        ("en  A%091 0", True),
        ("en A%C2%A0B 1 0", True),
        ("en", False),
        ("", False),
        ("EN A 1 0", False),
        ("en USER_TALK:A 1 0", False),
        ("en Topic_talk:A 1 0", True),
        ("en A.JPEG 1 0", False),
        ("en Apng 1 0", True),
        ("en A_(Disambiguation) 1 0", False),
        ("en 404.php 1 0", False),
        ("en Main_page 1 0", True),
        ("en %C3%A9clair 1 0", True),
        ("en %61pple 1 0", False),
        ("en A 1.5 0", False),
        ("en A n/a 0", False),
        ("en C++_100% 7 0", True),
    ],
)
def test_clean_chain(spark, line, keep):
    df = spark.createDataFrame([(FILE, line)], "file_name string, line string")
    assert pv.clean_records(df).count() == (1 if keep else 0)
    assert pv.rejected_lines(df).count() == (0 if keep else 1)


def test_reject_reason_order(spark):
    rows = [
        ("dumps/pageviews-20180307-230000", "en A 1 0", "out_of_window"),
        ("dumps/pageviews-20180407-000000", "en A 1 0", "out_of_window"),
        (FILE, "en A 1", "field_count"),
        (FILE, "fr Talk:a.png x 0", "domain"),
        (FILE, "en Talk:a.png x 0", "namespace"),
        (FILE, "en a.png x 0", "suffix"),
        (FILE, "en - x 0", "special_page"),
        (FILE, "en a x 0", "first_letter"),
        (FILE, "en A x 0", "views"),
    ]
    df = spark.createDataFrame([(f, l) for f, l, _ in rows], "file_name string, line string")
    got = sorted((r["line"], r["file_name"], r["reason"]) for r in pv.rejected_lines(df).collect())
    assert got == sorted((l, f, r) for f, l, r in rows)


def test_daily_series_example(spark):
    rows = [
        ("pageviews-20180308-000000", "en Alpha 60000 0"),
        ("pageviews-20180308-000000", "en Beta 100000 0"),
        ("pageviews-20180308-010000", "en.m Alpha 1 0"),
        ("pageviews-20180331-230000", "en Alpha 10000 0"),
        ("pageviews-20180401-000000", "en %41lpha 20000 0"),
        ("pageviews-20180406-230000.gz", "en Alpha 10000 0"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line string")
    report = pv.popular_series(pv.daily_view_series(pv.clean_records(df))).collect()
    assert len(report) == 1
    row = report[0]
    expected = [0] * 30
    expected[0], expected[23], expected[24], expected[29] = 60001, 10000, 20000, 10000
    assert row["title"] == "Alpha" and row["total_views"] == 100001 and row["daily_views"] == expected


def test_report_text_round_trip(spark):
    rows = [("Alpha", 100001, [1] * 29 + [99972]), ('Say_"Hi"', 200000, [0] * 29 + [200000])]
    df = spark.createDataFrame(rows, "title string, total_views bigint, daily_views array<bigint>")
    text = pv.format_pageview_report(df)
    line = [r["value"] for r in text.collect() if r["value"].split("\t")[1] == "Alpha"][0]
    assert line.split("\t")[:3] == ["100001", "Alpha", "1"] and len(line.split("\t")) == 32
    back = pv.parse_pageview_report(text).select("title", "total_views", "daily_views").collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_decode_runs_once_in_the_plan(spark):
    df = spark.createDataFrame([(FILE, "en A 1 0")], "file_name string, line string")
    plan = pv.clean_records(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("UrlCodec.decode") == 1


def test_decode_log_lines(spark):
    df = spark.createDataFrame([(FILE, "en User%3AK6ka 34 0"), (FILE, "en C++ 1 0")], "file_name string, line string")
    assert [r["line"] for r in pv.decode_log_lines(df).collect()] == ["en User:K6ka 34 0", "en C++ 1 0"]


def test_strict_cleaning_fails_on_bad_views(spark):
    df = spark.createDataFrame([(FILE, "en Alpha 1.5 0"), (FILE, "en Beta 3 0"), (FILE, "fr Gamma x 0")], "file_name string, line string")
    assert [r["title"] for r in pv.clean_records(df).collect()] == ["Beta"]
    ok = spark.createDataFrame([(FILE, "en Beta 3 0"), (FILE, "fr Gamma x 0")], "file_name string, line string")
    assert [r["views"] for r in pv.clean_records(ok, strict=True).collect()] == [3]
    with pytest.raises(Exception, match="views is not an integer"):
        pv.clean_records(df, strict=True).collect()


def test_views_beyond_bigint_are_rejected(spark):
    name = "pageviews-20180308-000000.gz"
    lines = [(name, f"en Title {views} 0") for views in ("9223372036854775807", "9223372036854775808")]
    df = spark.createDataFrame(lines, "file_name string, line string")
    assert [r.views for r in pv.clean_records(df).collect()] == [9223372036854775807]
    assert [(r.line, r.reason) for r in pv.rejected_lines(df).collect()] == [(lines[1][1], "views")]
