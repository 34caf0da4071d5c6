"""Degrees of separation, similar users, suggestions and profiles on small graphs made up for the tests."""

import random

import pytest

from clickgraph.operators import algorithms, bow_tie
from clickgraph.plans import jobs
from clickgraph.session import new_path

EDGES = "follower string, followee string"


def graph(spark, *relations):
    """Edges from texts such as ``a>bcd``: a follows b, c and d."""
    return spark.createDataFrame([(r[0], x) for r in relations for x in r[2:]], EDGES)


def test_user_profiles(spark):
    lines = ["a\tb", "a\tb", "b\ta", "a\tc", "c\tc", "d\td", "bad line", "c\tb\t1"]
    source = new_path(spark, "lines")
    spark.createDataFrame([(x, "part") for x in lines], "line string, src_file string").write.parquet(source)
    paths = [new_path(spark, name) for name in ("profiles", "size", "rejects")]
    rows = {r.user_id: r for r in jobs.build_user_profiles(spark, source, *paths, "parquet", rounds=1).collect()}
    assert {u: tuple(r)[1:4] for u, r in rows.items()} == {"a": (1, 2, 1), "b": (2, 1, 1), "c": (1, 1, 0), "d": (0, 0, 0)}
    # Parallel lines count in the rank: a hands b two thirds of its quarter.
    assert rows["a"].rank == pytest.approx(0.15 / 4 + 0.85 / 4)
    assert rows["b"].rank == pytest.approx(0.15 / 4 + 0.85 * (2 / 3 + 1 / 2) / 4)
    assert [tuple(r) for r in spark.read.parquet(paths[1]).collect()] == [(4, 6)]
    assert {r.line for r in spark.read.parquet(paths[2]).collect()} == {"bad line", "c\tb\t1"}


def test_triangles_are_counted_on_numbered_users(spark, monkeypatch):
    seen = []
    pairs = algorithms.undirected_pairs
    monkeypatch.setattr(algorithms, "undirected_pairs", lambda edges: seen.append(edges.dtypes) or pairs(edges))
    # Two triangles share a side; one user follows only itself.
    row = algorithms.triangle_stats(graph(spark, "a>b", "b>ac", "c>ad", "d>b", "e>e")).first()
    assert tuple(row) == (2, 8, 0.75) and {kind for _, kind in seen[0]} == {"bigint"}


def test_bow_tie_searches_the_fringe_without_relations_of_the_core(spark, monkeypatch):
    placed = []
    place = bow_tie.PlacedEdges
    monkeypatch.setattr(bow_tie, "PlacedEdges", lambda edges, at, other: placed.append(edges.count()) or place(edges, at, other))
    regions = bow_tie.bow_tie_regions(graph(spark, "a>b", "b>c", "c>ao", "i>at", "t>o"))
    assert dict(map(tuple, regions.collect())) == {"a": "core", "b": "core", "c": "core", "i": "in", "o": "out", "t": "tube"}
    assert placed == [7, 7, 1, 1]
