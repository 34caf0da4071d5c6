"""Misspelled titles and campaign accounts against plain Python. All titles and users are made up for the tests."""

import random

import pytest

from clickgraph.operators.campaigns import widest_reach
from clickgraph.operators.misspellings import misspelled_titles

EDGES = "follower string, followee string"


def one_error_apart(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    if a == b or [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"]:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:] or (a[:2] == b[:2][::-1] and a[2:] == b[2:])


def expected_titles(totals):
    rows = set()
    for title, views in totals.items():
        near = [(-v, t) for t, v in totals.items() if one_error_apart(title, t)]
        if near and -min(near)[0] > 10 * views:
            rows.add((title, views, min(near)[1], -min(near)[0]))
    return rows


def test_misspelled_titles_equal_brute_force(spark):
    rng = random.Random(6)
    totals = {"".join(rng.choice("abé𝄞1") for _ in range(rng.randrange(0, 6))): rng.choice([0, 1, 2, 10, 11, 20, 21, 300]) for _ in range(500)}
    rows = misspelled_titles(spark.createDataFrame(list(totals.items()), "title string, total_views long")).collect()
    want = expected_titles(totals)
    assert len(want) > 50 and len(rows) == len(want) and set(map(tuple, rows)) == want


def test_misspelled_titles_by_hand(spark):
    long = "x" * 3000
    totals = {
        "Berlin": 110, "Berlim": 10, "Brelin": 11, "Berlinn": 10, "erlin": 10, "berlin": 10, "Berln": 10, "Bärlim": 1,
        "2017_Cup": 900, "2018_Cup": 1, "2017_Cu": 1, "201_Cup": 1, long + "y": 50, long + "z": 4, "q": 3,
    }
    rows = misspelled_titles(spark.createDataFrame([*totals.items(), (None, 5)], "title string, total_views long")).collect()
    # Brelin has exactly a tenth of Berlin's views, Bärlim is two errors away, and 2018_Cup and 201_Cup have other digits.
    likely = {r.title: r.likely_title for r in rows}
    assert likely == {"2017_Cu": "2017_Cup", long + "z": long + "y"} | dict.fromkeys(("Berlim", "Berlinn", "erlin", "berlin", "Berln"), "Berlin")
    assert set(map(tuple, rows)) == expected_titles(totals)


@pytest.mark.parametrize("candidates", [1, 3, 500])
def test_campaign_accounts_equal_brute_force(spark, candidates):
    rng = random.Random(9)
    edges = [(f"u{rng.randrange(60)}", f"a{min(rng.randrange(25), rng.randrange(25))}") for _ in range(220)]
    # Repeated lines, self-follows and a user who only follows themselves.
    edges += edges[:20] + [("a1", "a1"), ("lone", "lone")] + [(f"a{i}", "a0") for i in range(4)]
    audience, users = {}, {u for e in edges for u in e}
    for follower, followee in edges:
        if follower != followee:
            audience.setdefault(followee, set()).add(follower)
    want, met = [], set()
    while len(want) < 12:
        name = min(audience, key=lambda a: (-len(audience[a] - met), a))
        new = len(audience[name] - met)
        if not new:
            break
        met |= audience[name]
        want.append((len(want) + 1, name, new, len(met), len(met) / len(users)))
    assert len(want) > 5
    assert [tuple(r) for r in widest_reach(spark.createDataFrame(edges, EDGES), k=12, candidates=candidates).collect()] == want


def test_campaign_accounts_of_small_graphs(spark):
    assert widest_reach(spark.createDataFrame([], EDGES)).count() == 0
    assert widest_reach(spark.createDataFrame([("a", "a")], EDGES)).count() == 0
    # Both reach the same users, so the second adds nobody and is not picked.
    rows = widest_reach(spark.createDataFrame([("u", "b"), ("v", "b"), ("u", "a"), ("v", "a")], EDGES)).collect()
    assert [tuple(r) for r in rows] == [(1, "a", 2, 2, 0.5)]
