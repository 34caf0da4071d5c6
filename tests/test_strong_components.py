"""Strong components of chains, rings and random graphs made up for the tests."""

import random

import pytest
from clickgraph.operators import algorithms as A

EDGES = "follower string, followee string"


def brute_force(edges):
    users = {u for e in edges for u in e}
    reach = {u: {u} for u in users}
    for _ in users:
        before = sum(map(len, reach.values()))
        for a, b in edges:
            reach[a] |= reach[b]
        if sum(map(len, reach.values())) == before:
            break
    return {u: min(v for v in reach[u] if u in reach[v]) for u in users}


def components(spark, edges):
    rows = A.strongly_connected_components(spark.createDataFrame(edges, EDGES)).collect()
    assert len({r.user_id for r in rows}) == len(rows)
    return {r.user_id: r.component for r in rows}


@pytest.mark.parametrize("seed", range(3))
def test_random_graphs_with_chains(spark, seed):
    rng = random.Random(seed)
    edges = [(str(rng.randrange(12)), str(rng.randrange(12))) for _ in range(17)]
    for c in range(5):
        path = [str(rng.randrange(12)), *(f"{rng.randrange(10)}c{c}{i}" for i in range(rng.randrange(1, 6))), str(rng.randrange(12))]
        edges += zip(path, path[1:])
    ring = ["r2", "r1", "r3"]
    edges += [*zip(ring, ring[1:] + ring[:1]), ("p", "q"), ("q", "p"), ("s", "s"), ("p", "q")]
    assert components(spark, edges) == brute_force(edges)


def test_long_chain_and_ring_take_few_passes(spark, monkeypatch):
    passes = []
    write = A.cut_lineage
    monkeypatch.setattr(A, "cut_lineage", lambda df, name="table": passes.append(name) or write(df, name))
    chain, ring = [f"c{i:04}" for i in range(1000)], [f"r{i:04}" for i in range(300)]
    found = components(spark, [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])])
    assert found == {**{u: u for u in chain}, **{u: "r0000" for u in ring}}
    assert len(passes) < 40


def test_a_large_component_is_found_from_its_busiest_user(spark, monkeypatch):
    coloured = []
    spread = A._min_fixpoint
    monkeypatch.setattr(A, "_min_fixpoint", lambda pairs, start: coloured.append(start.count()) or spread(pairs, start))
    # One group leads to the large one and one comes after it; all are rings with shortcuts.
    groups = {"m": (12, (1, 2, 3)), "a": (5, (1, 2)), "z": (5, (1, 2))}
    edges = [(f"{g}{i:02}", f"{g}{(i + step) % n:02}") for g, (n, steps) in groups.items() for i in range(n) for step in steps]
    edges += [("a00", "m03"), ("m04", "z00")]
    assert components(spark, edges) == {f"{g}{i:02}": f"{g}00" for g, (n, _) in groups.items() for i in range(n)}
    assert max(coloured) == 10
