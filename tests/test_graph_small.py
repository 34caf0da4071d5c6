"""Graph operators on small hand-made graphs with hand-worked answers."""

import pytest

from clickgraph.operators import graph as G
from clickgraph.operators.edges import edge_line_flaws, parse_edges


def edges_of(spark, spec):
    """``"ab bc"`` means a follows b, b follows c."""
    rows = [(f"{p[0]}\t{p[1]}", "graph/part-00000") for p in spec.split()]
    return parse_edges(spark.createDataFrame(rows, "line string, src_file string"))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


GRAPHS = {
    "cycle": ("ab bc ca", 3, 3, {"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}, {"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}),
    "dangling": (
        "ab ba ac bc",
        3,
        4,
        {"a": 0.291970803, "b": 0.291970803, "c": 0.416058394},
        {"a": 0.291970803, "b": 0.291970803, "c": 0.416058394},
    ),
    "duplicates": (
        "ab ab ac ba ca cc",
        3,
        5,
        {"a": 0.414828414, "b": 0.290690614, "c": 0.294480972},
        {"a": 0.414828414, "b": 0.290690614, "c": 0.294480972},
    ),
    "unfollowed": (
        "sa ab ba bc",
        4,
        4,
        {"a": 0.172765312, "b": 0.226833762, "c": 0.172765312},
        {"a": 0.313860126, "b": 0.358342626, "c": 0.239013051, "s": 0.088784197},
    ),
    "chain": ("ab bc", 3, 2, {}, {"a": 0.184297700, "b": 0.341199190, "c": 0.474503109}),
}


@pytest.mark.parametrize("name", list(GRAPHS))
def test_graph_size(spark, name):
    spec, v, e, _, _ = GRAPHS[name]
    row = G.graph_size(edges_of(spark, spec)).first()
    assert (row["num_vertices"], row["num_edges"]) == (v, e)


def test_structure_measures(spark):
    edges = edges_of(spark, "ab ab ac ba ca cc dc")
    degrees = G.user_degrees(edges)
    assert as_dict(G.follower_counts(edges), "followee", "count") == {"b": 2, "c": 3, "a": 2}
    assert {r["user_id"] for r in G.dangling_users(degrees).collect()} == set()
    assert as_dict(G.unfollowed_users(degrees), "user_id", "following") == {"d": 1}
    assert as_dict(G.degree_distribution(degrees), "follower_count", "users") == {2: 2, 3: 1, 0: 1}
    assert as_dict(G.self_follows(edges), "user_id", "lines") == {"c": 1}
    pairs = {(r["user_a"], r["user_b"]) for r in G.mutual_follow_pairs(edges).collect()}
    assert pairs == {("a", "b"), ("a", "c")}
    rec = G.graph_reciprocity(edges).first()
    assert (rec["relations"], rec["reciprocated"]) == (5, 4)
    adj = {r["user_id"]: r["followees"] for r in G.adjacency_lists(edges).collect()}
    assert adj == {"a": ["b", "b", "c"], "b": ["a"], "c": ["a", "c"], "d": ["c"]}
    top = G.top_followed(G.follower_counts(edges), 2).collect()
    assert [(r["followee"], r["count"]) for r in top] == [("c", 3), ("a", 2)]


def test_edge_line_flaws(spark):
    # Made-up export lines covering each flaw.
    rows = [("", "p0"), ("12 34", "p0"), ("\t34", "p0"), ("12\t", "p0"), ("12\t34\t1", "p0"), ("12\t\t34", "p0"), ("12\t34", "p0")]
    df = spark.createDataFrame(rows, "line string, src_file string")
    got = sorted((r["line"], r["reason"]) for r in edge_line_flaws(df).collect())
    assert got == sorted(
        [("", "blank"), ("12 34", "no_tab"), ("\t34", "empty_id"), ("12\t", "empty_id"),
         ("12\t34\t1", "extra_fields"), ("12\t\t34", "empty_id")]
    )
    assert sorted(map(tuple, parse_edges(df).collect())) == [("12", "34"), ("12", "34")]


@pytest.mark.parametrize("measure", [G.edge_count, G.undirected_pairs])
def test_relations_are_counted_after_they_moved(spark, measure):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "a"), ("c", "c")], "follower string, followee string")
    rows = {tuple(r) for r in measure(edges).collect()}
    assert rows == ({(3,)} if measure is G.edge_count else {("a", "b", 1, 1)})
    plan = measure(edges)._jdf.queryExecution().sparkPlan().toString()
    before_move = plan[plan.rindex("hashpartitioning") if "hashpartitioning" in plan else plan.rindex("REPARTITION") :]
    assert "HashAggregate" not in before_move
