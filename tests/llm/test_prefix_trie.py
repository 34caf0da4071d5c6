"""The prefix trie against one built in plain Python. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from clickgraph.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def brute_force(rows):
    chats = defaultdict(list)
    for conversation, turn, role, text in rows:
        chats[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conversation, turns in chats.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members[path[:d]].append(conversation)
        ends[path].append(conversation)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(m[:-1] == n and len(m) > 0 for m in members)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.add((min(ids), len(node), parent, len(ids), children(node), sum(not children(n) for n in below), saved, digest))
    return out


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.mark.parametrize("small", [1, 6, 4096])
def test_equals_plain_trie(spark, small):
    rng = random.Random(2)
    rows = []
    for conversation in range(40):
        rows += [(conversation, t, "user", rng.choice("aaaé")) for t in range(rng.randint(1, 6))]
    # One long conversation that another leaves in the middle, and odd rows.
    rows += [(50, t, "user", f"step {t}") for t in range(60)] + [(9, t, "user", f"step {t}") for t in range(6, 30)]
    rows += [(51, None, None, None), (51, 1, "user", "a"), (52, 1, "user", ""), (53, 2, "", "user"), (51, 1, "user", "a")]
    got = [tuple(r) for r in prefix_trie(frame(spark, rows), small=small).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (2,), (10,), (None,)], "conv_id long")
    rows = {r.depth: r for r in prefix_trie(frame(spark, [(2, 1, "user", "hé"), (None, 1, "user", "a")]), ids).collect()}
    assert (rows[0].conv_id, rows[0].n_convs, rows[0].n_leaves, rows[0].parent_conv_id) == (1, 3, 1, None)
    assert rows[0].ends_sha256 == hashlib.sha256(b"1,10").hexdigest() and rows[1].conv_id == 2


def test_empty_table(spark):
    assert prefix_trie(frame(spark, [])).count() == 0
