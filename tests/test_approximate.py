"""Approximate and sampled queries stay within their stated errors of the exact ones."""

import bisect
import math
from collections import Counter

import pytest

from clickgraph.plans import graph_queries as gq
from clickgraph.plans import pageview_queries as pq


@pytest.fixture(scope="module")
def followers(spark, tables):
    return {r.followee: r["count"] for r in gq.follower_counts(spark, tables["sf0.01"]).collect()}


def assert_rank(values, q, estimate):
    """The estimate's rank among the sorted values is within 1% of all values of the wanted one."""
    low, high, m = bisect.bisect_left(values, estimate), bisect.bisect_right(values, estimate), len(values)
    assert low - 0.01 * m - 1 <= q * m <= high + 0.01 * m + 1


def test_graph_size(spark, tables):
    exact, found = gq.graph_size(spark, tables["sf0.01"]).first(), gq.approx_graph_size(spark, tables["sf0.01"]).first()
    for name in ("num_vertices", "num_edges"):
        assert abs(found[name] - exact[name]) <= 0.02 * exact[name]


def test_top_followed(spark, tables, followers):
    found = {r.followee: r["count"] for r in gq.approx_top_followed(spark, tables["sf0.01"]).collect()}
    n, hundredth = sum(followers.values()), sorted(followers.values(), reverse=True)[99]
    assert len(found) <= 100 and all(abs(c - followers[u]) <= 0.001 * n for u, c in found.items())
    assert {u for u, c in followers.items() if c > hundredth + 0.002 * n} <= set(found)


def test_follower_quantiles(spark, tables, followers):
    values = sorted(followers.values())
    rows = gq.approx_follower_quantiles(spark, tables["sf0.01"]).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert_rank(values, r["quantile"], r.follower_count)


def test_edge_sample(spark, tables):
    lines = Counter({(r.follower, r.followee): r.lines for r in gq.edge_table_build(spark, tables["sf0.01"]).collect()})
    drawn = Counter(tuple(r) for r in gq.edge_sample(spark, tables["sf0.01"], seed=5).collect())
    n = sum(lines.values())
    assert not drawn - lines and abs(sum(drawn.values()) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)


def test_daily_titles_and_quantiles(spark, tables):
    days = {}
    for r in pq.daily_title_views(spark, tables["sf0.01"]).collect():
        days.setdefault(r.log_date, []).append(r.views)
    titles = {r.log_date: r.titles for r in pq.approx_distinct_titles_per_day(spark, tables["sf0.01"]).collect()}
    assert titles.keys() == days.keys() and all(abs(titles[d] - len(v)) <= 0.02 * len(v) for d, v in days.items())
    for r in pq.approx_daily_view_quantiles(spark, tables["sf0.01"]).collect():
        for q, estimate in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert_rank(sorted(days[r.log_date]), q, estimate)


@pytest.mark.parametrize("tracked", [10_000, 2_500])
def test_heavy_titles(spark, tables, tracked):
    exact = Counter()
    for r in pq.daily_title_views(spark, tables["sf0.01"]).collect():
        exact[r.title] += r.views
    total = sum(exact.values())
    found = {r.title: r.views for r in pq.approx_heavy_hitter_titles(spark, tables["sf0.01"], tracked=tracked).collect()}
    assert {t for t, v in exact.items() if v >= 0.001 * total} <= set(found)
    assert all(exact[t] >= 0.0005 * total and abs(v - exact[t]) <= 0.0005 * total for t, v in found.items())
