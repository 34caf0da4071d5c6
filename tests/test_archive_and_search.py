"""The view archive, the search box's lookup table and the bow tie. All lines, titles and users are made up for the tests."""

import datetime as dt
import random
from itertools import permutations

import pytest

from clickgraph.operators.archive import merge_deliveries, read_archive
from clickgraph.operators.bow_tie import bow_tie_regions
from clickgraph.operators.title_search import title_completions
from clickgraph.plans import pageview_sql, reports
from clickgraph.session import new_path

from .compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder_key", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(reports.title_lookup, pageview_sql.TITLE_LOOKUP_SQL), (reports.view_archive, pageview_sql.VIEW_ARCHIVE_SQL)])
def test_written_tables_match_sql(spark, tables, folder_key, query, sql):
    assert_same_rows(query(spark, tables[folder_key]).collect(), duckdb_rows(tables[folder_key], sql), label=query.__name__)


def test_deliveries_merge_in_any_order(spark):
    hour = [dt.datetime(2018, 3, 8, h, tzinfo=dt.timezone.utc) for h in range(4)]
    files = [("first", hour[0], hour[1]), ("again", hour[0], hour[3]), ("other", hour[1], hour[2]), ("empty", hour[1], hour[3]), ("unusable", hour[0], hour[2])]
    listing = spark.createDataFrame([(*f, 1) for f in files], "file_name string, hour_start timestamp, arrived_at timestamp, size_bytes long")
    lines = {
        "first": ["de A 1 0", "de Gone 5 0"],
        "again": ["de A 2 0", "de A 3 0", "fr a%20b 1 0", "de B x 0"],
        "other": ["en Main_Page 7 0"],
        "unusable": ["de"],
        "unlisted": ["en C 1 0"],
    }
    for order in list(permutations(lines))[::29]:
        path = new_path(spark, "archive")
        for name in (*order, order[0]):
            merge_deliveries(spark.createDataFrame([(name, x) for x in lines[name]], "file_name string, line string"), listing, path)
        rows = read_archive(spark, path).selectExpr("hour(hour_start) as hour", "domain", "title", "views").collect()
        assert sorted(map(tuple, rows)) == [(0, "de", "A", 5), (1, "en", "Main_Page", 7)]


def test_completions_ignore_case_and_break_ties(spark):
    totals = spark.createDataFrame([("Ab", 5), ("aB", 5), ("A", 9), ("Éa", 1), ("Ac", 0)], "title string, total_views long")
    rows = {}
    for r in title_completions(totals, k=3).orderBy("prefix", "position").collect():
        rows.setdefault(r.prefix, []).append(r.title)
    assert rows == {"a": ["A", "Ab", "aB"], "ab": ["Ab", "aB"], "ac": ["Ac"], "é": ["Éa"], "éa": ["Éa"]}


def test_bow_tie_matches_brute_force(spark):
    rng = random.Random(2)
    core = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "a")]
    known = [("i", "a"), ("c", "o"), ("i", "t"), ("t", "o"), ("i", "x"), ("y", "o"), ("z", "w"), ("w", "z"), ("lone", "lone")]
    more = [(f"u{rng.randrange(14)}", f"u{rng.randrange(14)}") for _ in range(12)] + [("u1", "b"), ("b", "u2")]
    edges = core + known + more
    users = {u for e in edges for u in e}
    reach = {u: {u} for u in users}
    for _ in users:
        for a, b in edges:
            reach[a] |= reach[b]
    groups = {u: frozenset(v for v in reach[u] if u in reach[v]) for u in users}
    largest = min(groups.values(), key=lambda g: (-len(g), min(g)))
    into = {u for u in users - largest if reach[u] & largest}
    out = {u for u in users - largest if any(u in reach[c] for c in largest)}

    def region(u):
        if u in largest | into | out:
            return "core" if u in largest else "in" if u in into else "out"
        sides = any(u in reach[i] for i in into) + bool(reach[u] & out)
        return ["other", "tendril", "tube"][sides]

    found = dict(map(tuple, bow_tie_regions(spark.createDataFrame(edges, "follower string, followee string")).collect()))
    assert found == {u: region(u) for u in users}
    assert set(found.values()) == {"core", "in", "out", "tube", "tendril", "other"}
