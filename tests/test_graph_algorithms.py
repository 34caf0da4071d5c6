"""Spark graph algorithms against plain-Python versions on the smallest tables
and on small made-up graphs."""

import pytest

from clickgraph.operators import algorithms as A
from clickgraph.operators.edges import parse_edges
from clickgraph.plans import graph_queries as gq

from . import bruteforce as B


@pytest.fixture(scope="module")
def small(tables):
    return tables["sf0.001"]


@pytest.fixture(scope="module")
def lines(small):
    return B.edge_lines(small)


def to_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_weakly_connected_components(spark, small, lines):
    assert to_dict(gq.weakly_connected_components(spark, small), "user_id", "component") == B.wcc(lines)


def test_strongly_connected_components(spark, small, lines):
    assert to_dict(gq.strongly_connected_components(spark, small), "user_id", "component") == B.scc(lines)


def test_hop_distance(spark, small, lines):
    top = B.top_followed(lines, 1)[0]
    assert to_dict(gq.hop_distance_to_top_user(spark, small), "user_id", "hops") == B.hops_to(lines, top)


def test_core_numbers(spark, small, lines):
    assert to_dict(gq.k_core_numbers(spark, small), "user_id", "core") == B.core_numbers(lines)


def test_label_propagation(spark, small, lines):
    assert to_dict(gq.label_propagation_communities(spark, small), "user_id", "label") == B.label_propagation(lines)


def test_hits(spark, small, lines):
    hub, auth = B.hits(lines)
    rows = gq.hits_scores(spark, small).collect()
    assert {r["user_id"] for r in rows} == set(hub)
    for r in rows:
        assert r["hub"] == pytest.approx(hub[r["user_id"]], rel=1e-9, abs=1e-12)
        assert r["authority"] == pytest.approx(auth[r["user_id"]], rel=1e-9, abs=1e-12)


def test_triangles(spark, small, lines):
    t, w = B.triangles(lines)
    row = gq.triangle_count(spark, small).first()
    assert (row["triangles"], row["wedges"]) == (t, w)
    assert row["transitivity"] == pytest.approx(3 * t / w)


def test_jaccard(spark, small, lines):
    expected = B.jaccard(lines)
    rows = gq.top_followed_jaccard(spark, small).collect()
    got = {(r["user_a"], r["user_b"]): (r["common"], r["union_size"], r["jaccard"]) for r in rows}
    assert got.keys() == expected.keys()
    for key, (c, u, j) in expected.items():
        assert got[key][:2] == (c, u) and got[key][2] == pytest.approx(j)


def test_who_to_follow(spark, small, lines):
    rows = gq.who_to_follow(spark, small).collect()
    got = {(r["user_id"], r["position"]): (r["candidate"], r["score"]) for r in rows}
    assert got == B.who_to_follow(lines)


@pytest.mark.parametrize(
    "spec",
    [
        "ab bc ca cd de ed ef",  # two cycles joined by a bridge, and a tail
        "ab ba bc cb cd dc de",  # a chain of mutual follows
        "aa ab bb",  # self-follows only add users
        "ab cd ef",  # separate pairs
    ],
)
def test_components_on_made_up_graphs(spark, spec):
    lines = [(p[0], p[1]) for p in spec.split()]
    df = spark.createDataFrame([(f"{a}\t{b}", "p") for a, b in lines], "line string, src_file string")
    edges = parse_edges(df)
    assert to_dict(A.strongly_connected_components(edges), "user_id", "component") == B.scc(lines)
    assert to_dict(A.weakly_connected_components(edges), "user_id", "component") == B.wcc(lines)
    assert to_dict(A.core_numbers(edges), "user_id", "core") == B.core_numbers(lines)


@pytest.fixture(scope="module")
def odd_lines(tables):
    return B.edge_lines(tables["odd"])


def test_odd_tables_components_triangles_overlap(spark, tables, odd_lines):
    folder = tables["odd"]
    assert to_dict(gq.weakly_connected_components(spark, folder), "user_id", "component") == B.wcc(odd_lines)
    assert to_dict(gq.strongly_connected_components(spark, folder), "user_id", "component") == B.scc(odd_lines)
    t, w = B.triangles(odd_lines)
    row = gq.triangle_count(spark, folder).first()
    assert (row["triangles"], row["wedges"]) == (t, w)
    got = {(r["user_a"], r["user_b"]): (r["common"], r["union_size"]) for r in gq.top_followed_jaccard(spark, folder).collect()}
    assert got == {k: v[:2] for k, v in B.jaccard(odd_lines).items()}


def test_odd_tables_suggestions_labels_hops(spark, tables, odd_lines):
    folder = tables["odd"]
    rows = gq.who_to_follow(spark, folder).collect()
    assert {(r["user_id"], r["position"]): (r["candidate"], r["score"]) for r in rows} == B.who_to_follow(odd_lines)
    labels = to_dict(gq.label_propagation_communities(spark, folder), "user_id", "label")
    assert labels == B.label_propagation(odd_lines)
    top = B.top_followed(odd_lines, 1)[0]
    assert to_dict(gq.hop_distance_to_top_user(spark, folder), "user_id", "hops") == B.hops_to(odd_lines, top)
