"""Plain-Python versions of the graph algorithms, for checking the Spark jobs
on small inputs. Written for clarity, not speed."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import duckdb


def edge_lines(folder: str):
    """Edge lines of the raw export as (follower, followee), repeats kept."""
    rows = duckdb.sql(f"SELECT line FROM read_parquet('{folder}/follow_edges.parquet')").fetchall()
    out = []
    for (line,) in rows:
        parts = line.split("\t")
        if len(parts) >= 2 and parts[0] and parts[1]:
            out.append((parts[0], parts[1]))
    return out


def users_of(lines):
    return {u for e in lines for u in e}


def undirected(lines):
    adj = defaultdict(set)
    for a, b in lines:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def wcc(lines):
    parent = {u: u for u in users_of(lines)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in lines:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    return {u: min(g) for g in groups.values() for u in g}


def scc(lines):
    out = defaultdict(set)
    for a, b in lines:
        out[a].add(b)
    users = sorted(users_of(lines))
    index, low, on_stack, stack, result = {}, {}, set(), [], {}
    counter = [0]
    for root in users:
        if root in index:
            continue
        work = [(root, iter(sorted(out[root])))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on_stack.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on_stack.add(w)
                    work.append((w, iter(sorted(out[w]))))
                    advanced = True
                    break
                if w in on_stack:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                comp = []
                while True:
                    w = stack.pop()
                    on_stack.discard(w)
                    comp.append(w)
                    if w == v:
                        break
                m = min(comp)
                for w in comp:
                    result[w] = m
    return result


def hops_to(lines, target):
    back = defaultdict(set)
    for a, b in lines:
        back[b].add(a)
    dist = {target: 0}
    q = deque([target])
    while q:
        v = q.popleft()
        for u in back[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                q.append(u)
    return dist


def core_numbers(lines):
    adj = undirected(lines)
    users = users_of(lines)
    deg = {u: len(adj[u]) for u in users}
    core = {}
    remaining = set(users)
    k = 0
    while remaining:
        k = max(k, min(deg[u] for u in remaining))
        peel = [u for u in remaining if deg[u] <= k]
        while peel:
            u = peel.pop()
            if u not in remaining:
                continue
            remaining.discard(u)
            core[u] = k
            for w in adj[u]:
                if w in remaining:
                    deg[w] -= 1
                    if deg[w] <= k:
                        peel.append(w)
    return core


def label_propagation(lines, rounds=5):
    adj = undirected(lines)
    label = {u: u for u in users_of(lines)}
    for _ in range(rounds):
        nxt = {}
        for u in label:
            if not adj[u]:
                nxt[u] = label[u]
                continue
            votes = Counter(label[w] for w in adj[u])
            best = max(votes.values())
            nxt[u] = min(lab for lab, c in votes.items() if c == best)
        label = nxt
    return label


def hits(lines, rounds=20):
    pairs = {(a, b) for a, b in lines if a != b}
    users = users_of(lines)
    hub = {u: 1.0 for u in users}
    auth = {u: 0.0 for u in users}
    for _ in range(rounds):
        auth = {u: 0.0 for u in users}
        for a, b in pairs:
            auth[b] += hub[a]
        hub = {u: 0.0 for u in users}
        for a, b in pairs:
            hub[a] += auth[b]
        na = math.sqrt(sum(x * x for x in auth.values()))
        nh = math.sqrt(sum(x * x for x in hub.values()))
        auth = {u: (x / na if na else 0.0) for u, x in auth.items()}
        hub = {u: (x / nh if nh else 0.0) for u, x in hub.items()}
    return hub, auth


def triangles(lines):
    adj = undirected(lines)
    t = 0
    for a in adj:
        for b in adj[a]:
            if b > a:
                t += len({c for c in adj[a] & adj[b] if c > b})
    wedges = sum(len(n) * (len(n) - 1) // 2 for n in adj.values())
    return t, wedges


def top_followed(lines, k):
    counts = Counter(b for _, b in lines)
    return [u for u, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]]


def jaccard(lines, k=20):
    top = sorted(top_followed(lines, k))
    followers = defaultdict(set)
    for a, b in lines:
        followers[b].add(a)
    out = {}
    for i, a in enumerate(top):
        for b in top[i + 1:]:
            c = len(followers[a] & followers[b])
            u = len(followers[a] | followers[b])
            out[(a, b)] = (c, u, c / u)
    return out


def who_to_follow(lines, k=5):
    out = defaultdict(set)
    for a, b in lines:
        if a != b:
            out[a].add(b)
    result = {}
    for u in list(out):
        scores = Counter()
        for x in out[u]:
            for c in out.get(x, ()):
                if c != u and c not in out[u]:
                    scores[c] += 1
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        for pos, (c, s) in enumerate(ranked, 1):
            result[(u, pos)] = (c, s)
    return result
