"""Iterative and neighbourhood algorithms over a follow graph.

All of them start from the edge lines ``follower, followee`` and mostly use
one of two derived tables:

* ``directed_pairs``: distinct ``src -> dst`` relations between different users;
* ``simple_undirected_edges``: each joined pair of different users in both
  directions (repeats and self-follows add nothing).

Every round is a join of edges that stay in place (``PlacedEdges``) with a
per-user table plus one aggregation (map-side combined), written by ``Rounds``.
Vertex state never goes through the driver; only per-round counts do. Grouped choices (most frequent label, h-index) are
made over pre-aggregated ``(user, value)`` rows, so a user with millions of
neighbours contributes a handful of rows per task, not a list of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_tables
from .components import connected_components
from .graph import follower_counts, simple_undirected_edges, undirected_pairs, vertices
from .iterate import PlacedEdges, Rounds, on_numbers, sized_by_edges
from .numbering import numbered_graph

# So many rows at most are sent to every task, to spare the other side of a join a shuffle.
FEW_ROWS = 1 << 18
# So many frontiers of a search are read one by one before they become one table.
FRONTIERS = 16


def directed_pairs(edges: DataFrame) -> DataFrame:
    """Distinct relations ``src -> dst`` between different users."""
    return (
        edges.where(F.col("follower") != F.col("followee"))
        .select(F.col("follower").alias("src"), F.col("followee").alias("dst"))
        .distinct()
    )


# ------------------------------------------------------------ connectivity


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """``user_id, component``: the smallest id connected to each user, ignoring direction."""
    parts = connected_components(edges.select("follower", "followee"))
    users = vertices(edges).select("user_id")
    return users.join(parts, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component")
    )


def _min_fixpoint(pairs: DataFrame, start: DataFrame) -> DataFrame:
    """Fixpoint of ``value(v) = min(value(v), value(u) for each pair u -> v)``.

    ``start`` has ``user_id, value`` (null for no value yet). Only users whose
    value changed in the last round send messages. Returns ``user_id, value``.
    """
    rounds, placed = Rounds(), PlacedEdges(pairs, "src", "dst")
    state, _ = rounds.materialize(
        start.withColumn("changed", F.col("value").isNotNull()), [F.count(F.lit(1))]
    )
    while True:
        active = state.where("changed").select(F.col("user_id").alias("src"), F.col("value").alias("cand"))
        msgs = placed.meet(active).select(
            F.col("dst").alias("user_id"), "cand", F.lit(None).cast(start.schema["value"].dataType).alias("old")
        )
        mine = state.select("user_id", F.col("value").alias("cand"), F.col("value").alias("old"))
        nxt = (
            mine.unionByName(msgs)
            .groupBy("user_id")
            .agg(F.min("cand").alias("value"), F.max("old").alias("old"))
            .select(
                "user_id",
                "value",
                (F.col("value").isNotNull() & (F.col("old").isNull() | (F.col("value") < F.col("old")))).alias(
                    "changed"
                ),
            )
        )
        state, row = rounds.materialize(nxt, [F.count(F.when(F.col("changed"), 1)).alias("changed")])
        if row["changed"] == 0:
            placed.release()
            return rounds.finish(state.select("user_id", "value"))


def _relations_by_user(live: DataFrame) -> DataFrame:
    """``user_id, n_in, n_out, before, after``: how many users follow each user and how many it follows, and the smallest of both."""
    none = F.lit(None).cast(live.schema["src"].dataType)
    ends = live.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("user_id"), none.alias("before"), F.col("dst").alias("after")),
                F.struct(F.col("dst").alias("user_id"), F.col("src").alias("before"), none.alias("after")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("user_id").agg(
        F.count("before").alias("n_in"), F.count("after").alias("n_out"), F.min("before").alias("before"), F.min("after").alias("after")
    )


def _chain_ends(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What lies at the ends of chains of users with one follower and one followee each.

    ``links`` has ``user_id, before, after``. Every pass doubles how far each
    user sees in both directions. Returns the chains, ``user_id, first, last``
    (the users that a chain starts and ends at), and the users of closed rings,
    ``user_id, component``.
    """
    seen = cut_lineage(links.select("user_id", F.col("before").alias("first"), F.col("after").alias("last"), F.col("user_id").alias("least")), "chains")
    reach = 1
    while True:
        ahead = seen.select(F.col("user_id").alias("last"), F.col("last").alias("next_last"), F.col("least").alias("next_least"))
        behind = seen.select(F.col("user_id").alias("first"), F.col("first").alias("next_first"))
        moved = seen.join(ahead, "last", "left").join(behind, "first", "left")
        seen = cut_lineage(
            moved.select(
                "user_id",
                F.coalesce("next_first", "first").alias("first"),
                F.coalesce("next_last", "last").alias("last"),
                F.least("least", "next_least").alias("least"),
                F.col("next_last").isNotNull().alias("moved"),
            ),
            "chains",
        )
        # Rings never end; none can be longer than the number of users still moving.
        if seen.where("moved").count() <= reach:
            break
        reach *= 2
    inside = seen.select(F.col("user_id").alias("last"))
    rings = seen.join(inside, "last", "left_semi").select("user_id", F.col("least").alias("component"))
    return seen.join(inside, "last", "left_anti").select("user_id", "first", "last"), rings


def _component_of(user: int, users: DataFrame, live: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The component of ``user`` as ``user_id, component``, the other users, and the relations that may lie in their components."""
    start = users.where(F.col("user_id") == user)
    ahead, behind = PlacedEdges(live, "src", "dst"), PlacedEdges(live, "dst", "src")
    after = steps_from(ahead, start).select("user_id", F.lit(1).alias("after"))
    before = steps_from(behind, start).select("user_id", F.lit(2).alias("before"))
    behind.release()
    side = F.coalesce("after", F.lit(0)) + F.coalesce("before", F.lit(0))
    sides = cut_lineage(users.join(after, "user_id", "left").join(before, "user_id", "left").select("user_id", side.alias("side")), "sides")
    found, others = sides.where("side = 3"), sides.where("side < 3")
    name = found.agg(F.min("user_id")).first()[0]
    inside = ahead.meet(others.select(F.col("user_id").alias("src"), "side")).join(others.select(F.col("user_id").alias("dst"), "side"), ["dst", "side"])
    inside = cut_lineage(inside.select("src", "dst"), "pairs")
    ahead.release()
    return found.select("user_id", F.lit(name).alias("component")), others.select("user_id"), inside


@on_numbers("user_id", "component")
def strongly_connected_components(edges: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``user_id, component``: the smallest id among users that both reach and are
    reached by each user along follow direction.

    As long as most users go, the graph shrinks. Users without a follower
    or without a followee are components of their own. Users with one of each
    form chains, which become one relation from the user before to the user
    after them; pointer doubling finds both, so a chain of a thousand users
    takes ten passes. Its users belong to the component of these two, if they
    share one, and else to none but their own.

    Then the component of the busiest user is found as the users it reaches that
    reach it as well (Fleischer, Hendrickson and Pinar, 2000). It holds most of
    a social graph, and no other component crosses the border of either reach.

    What is left is coloured forward and backward (Orzan, 2004): each user
    takes the smallest id that reaches it (its colour); a user whose colour is
    itself is a root, and the users of its colour that reach it backwards form
    its component. Found components are removed and the rest starts again.
    """
    live = cut_lineage(directed_pairs(edges), "pairs")
    remaining = users if users is not None else cut_lineage(vertices(edges), "users")
    pieces, chains, searched = [], [], False
    while not remaining.isEmpty():
        known = cut_lineage(remaining.join(_relations_by_user(live), "user_id", "left"), "relations")
        ended = (F.coalesce("n_in", F.lit(0)) == 0) | (F.coalesce("n_out", F.lit(0)) == 0)
        single = ~ended & (F.col("n_in") == 1) & (F.col("n_out") == 1)
        busy = F.when(~ended, F.col("n_in").cast("double") * F.col("n_out"))
        sizes = known.agg(
            F.count("*").alias("users"), F.count(F.when(ended, 1)).alias("ended"), F.count(F.when(single, 1)).alias("single"),
            F.max_by("user_id", F.struct(busy, "user_id")).alias("busiest"), F.max(busy).alias("busy"),
        ).first()
        if not searched and sizes["busy"] and 2 * (sizes["ended"] + sizes["single"]) < sizes["users"]:
            searched = True
            piece, remaining, live = _component_of(sizes["busiest"], remaining, live)
            pieces.append(piece)
            continue
        pieces.append(known.where(ended).select("user_id", F.col("user_id").alias("component")))
        core = known.where(~ended & ~single).select("user_id")
        if sizes["single"]:
            found, rings = _chain_ends(known.where(single))
            chains.append(found)
            pieces.append(rings)
            live = live.unionByName(found.where("first != last").select(F.col("first").alias("src"), F.col("last").alias("dst")).distinct())
        if sizes["ended"] or sizes["single"]:
            remaining = core
        else:
            colour = _min_fixpoint(live, core.select("user_id", F.col("user_id").alias("value")))
            same = (
                live.join(colour.select(F.col("user_id").alias("src"), F.col("value").alias("cs")), "src")
                .join(colour.select(F.col("user_id").alias("dst"), F.col("value").alias("cd")), "dst")
                .where(F.col("cs") == F.col("cd"))
                .select(F.col("dst").alias("src"), F.col("src").alias("dst"))
            )
            roots = colour.select("user_id", F.when(F.col("user_id") == F.col("value"), F.col("value")).alias("value"))
            back = _min_fixpoint(cut_lineage(same, "same-colour"), roots)
            pieces.append(back.where(F.col("value").isNotNull()).select("user_id", F.col("value").alias("component")))
            remaining = back.where(F.col("value").isNull()).select("user_id")
        ends = (remaining.select(F.col("user_id").alias(end)) for end in ("src", "dst"))
        live = live.join(next(ends), "src", "left_semi").join(next(ends), "dst", "left_semi")
        # Chains may have added relations that were there already.
        live = cut_lineage(live.distinct() if sizes["single"] else live, "pairs")
    if not pieces:
        return remaining.select("user_id", F.col("user_id").alias("component"))
    result = pieces[0]
    for piece in pieces[1:]:
        result = result.unionByName(piece)
    # Later chains may hold the ends of earlier ones.
    for chain in reversed(chains):
        result = cut_lineage(result, "components")
        first, last = (result.select(F.col("user_id").alias(end), F.col("component").alias(f"c_{end}")) for end in ("first", "last"))
        joined = chain.join(first, "first").join(last, "last")
        own = F.when(F.col("c_first") == F.col("c_last"), F.col("c_first")).otherwise(F.col("user_id"))
        result = result.unionByName(joined.select("user_id", own.alias("component")))
    result = cut_lineage(result, "components")
    if not chains:
        return result
    # A chain may hold the smallest id of its component.
    names = result.groupBy("component").agg(F.min("user_id").alias("name")).where(F.col("name") != F.col("component"))
    return result.join(names, "component", "left").select("user_id", F.coalesce("name", "component").alias("component"))


def hop_distance_to(edges: DataFrame, target: str) -> DataFrame:
    """``user_id, hops``: fewest follow lines from each user to ``target``."""
    with numbered_graph(edges) as graph, sized_by_edges(graph.edges):
        start = graph.users.where(F.col("name") == target).select("user_id")
        if start.isEmpty():
            return edges.sparkSession.createDataFrame([(target, 0)], "user_id string, hops int")
        return cut_lineage(graph.named(hops_to_any(graph.edges, start), "user_id"), "hops")


def hops_to_any(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """``user_id, hops``: fewest follow lines from each user to one of ``targets (user_id)``, which have 0.

    Breadth-first search backwards from the targets.
    """
    pairs = edges.select(F.col("follower").alias("src"), F.col("followee").alias("dst")).distinct()
    placed = PlacedEdges(pairs, "dst", "src")
    result = steps_from(placed, targets)
    placed.release()
    return result


def steps_from(placed: PlacedEdges, start: DataFrame) -> DataFrame:
    """``user_id, hops``: fewest edges from one of ``start (user_id)``, which have 0, to every user that they reach.

    Edges lead from the end that they are placed by to the other. Each round
    takes the users next to the last frontier that have no distance yet, and
    writes only these.
    """
    with scratch_tables() as scratch:
        frontier = visited = scratch.table(start.select("user_id", F.lit(0).alias("hops")), "reached")
        hops = 0
        while True:
            hops += 1
            new = Observation()
            nxt = (
                placed.meet(frontier.select(F.col("user_id").alias(placed.at)))
                .select(F.col(placed.other).alias("user_id"))
                .distinct()
                .join(visited.select("user_id"), "user_id", "left_anti")
                .select("user_id", F.lit(hops).alias("hops"))
            )
            frontier = scratch.table(nxt.observe(new, F.count(F.lit(1)).alias("users")), "reached")
            if not new.get["users"]:
                return cut_lineage(visited, "hops")
            visited = visited.unionByName(frontier)
            if hops % FRONTIERS == 0:
                visited = scratch.table(visited, "reached")


# ----------------------------------------------------------- communities


@on_numbers("user_id", "label")
def label_propagation(edges: DataFrame, rounds_to_run: int = 5, users: DataFrame | None = None) -> DataFrame:
    """``user_id, label`` after synchronous label-propagation rounds.

    Each round every user takes the label most of its neighbours held (ties to
    the smallest label); users with no neighbour keep their own. Neighbour
    labels are counted per ``(user, label)`` first, and the winner per user is
    a ``min_by`` aggregate, so no user's neighbour list is gathered in one place.
    In the first round all labels differ, so the smallest neighbour wins.
    """
    rounds, placed = Rounds(), PlacedEdges(simple_undirected_edges(edges), "src", "dst")
    users = users if users is not None else vertices(edges)
    labels, _ = rounds.materialize(
        users.select("user_id", F.col("user_id").alias("label")), [F.count(F.lit(1))]
    )
    for number in range(rounds_to_run):
        if number == 0:
            best = placed.edges.groupBy(F.col("src").alias("user_id")).agg(F.min("dst").alias("best"))
        else:
            counts = (
                placed.meet(labels.select(F.col("user_id").alias("src"), "label"))
                .groupBy(F.col("dst").alias("user_id"), "label")
                .agg(F.count(F.lit(1)).alias("votes"))
            )
            best = counts.groupBy("user_id").agg(
                F.min_by("label", F.struct((-F.col("votes")).alias("v"), F.col("label").alias("l"))).alias("best")
            )
        nxt = labels.join(best, "user_id", "left").select(
            "user_id", F.coalesce(F.col("best"), F.col("label")).alias("label")
        )
        labels, _ = rounds.materialize(nxt, [F.count(F.lit(1))])
    result = rounds.finish(labels)
    placed.release()
    return result


@on_numbers("user_id")
def core_numbers(edges: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``user_id, core``: the k-core number of every user of the undirected simple graph.

    Distributed h-index iteration (Montresor, De Pellegrini and Miorandi,
    2013): start from each user's degree and repeatedly lower it to the
    h-index of its neighbours' values until nothing changes.

    The first lowering looks at all neighbours, and most values are nearly
    right after it. From then on, each user keeps ``counts``: how many
    neighbours hold the values 1, 2 and so on, those above its own counting as
    its own. Only users whose value fell tell their neighbours, who correct
    their counts, so a late round moves a few rows. The edges hold the other
    end's value after the first lowering (``top``): a fall that stays above it
    changes no count there, so a busy user seldom has to tell many others.
    """
    placed = PlacedEdges(simple_undirected_edges(edges), "src", "dst")
    users = users if users is not None else vertices(edges)
    rounds = Rounds()
    degrees = placed.edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).cast("int").alias("degree"))
    degrees, _ = rounds.materialize(degrees, [F.count(F.lit(1))])
    hist = placed.meet(degrees.select(F.col("user_id").alias("src"), F.col("degree").alias("c"))).groupBy(F.col("dst").alias("user_id"), "c").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("user_id").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, 0)
    first = hist.withColumn("at_least", F.sum("k").over(w)).groupBy("user_id").agg(
        F.max(F.least(F.col("c").cast("bigint"), F.col("at_least"))).cast("int").alias("core"), F.sum("k").alias("degree")
    )
    none = F.lit(None).cast("int")
    core = F.least("core", "degree").cast("int")
    first = first.select("user_id", "degree", core.alias("core"), none.alias("before"), F.array_repeat(F.lit(0).cast("bigint"), core).alias("counts"))
    # How many neighbours are told in the next round.
    fell = F.col("before").isNull() | (F.col("core") < F.col("before"))
    told = [F.coalesce(F.sum(F.when(fell, F.col("degree"))), F.lit(0)).alias("told")]
    state, row = rounds.materialize(first, told)
    topped = placed.meet(state.select(F.col("user_id").alias("src"), F.col("core").alias("top")))
    news_edges = PlacedEdges(topped.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "top"), "src", "dst")
    placed.release()
    while row["told"]:
        news = F.array(*(F.struct(F.when(F.col(c).isNotNull(), F.least(c, "top")).alias("value"), F.lit(k).alias("k")) for c, k in (("core", 1), ("before", -1))))
        moves = (
            news_edges.meet(state.where(fell).select(F.col("user_id").alias("src"), "core", "before"))
            .where("before IS NULL OR core < top")
            .select(F.col("dst").alias("user_id"), F.inline(news))
            .where("value IS NOT NULL")
            .groupBy("user_id", "value")
            .agg(F.sum("k").alias("k"))
            .groupBy("user_id")
            .agg(F.collect_list(F.struct("value", "k")).alias("moves"))
        )
        nxt = state.select("user_id", "degree", "core", "counts").join(F.broadcast(moves) if row["told"] <= FEW_ROWS else moves, "user_id", "left")
        state, row = rounds.materialize(_lowered(nxt), told)
    result = rounds.finish(users.join(state.select("user_id", "core"), "user_id", "left").select("user_id", F.coalesce("core", F.lit(0)).alias("core")))
    news_edges.release()
    return result


def _lowered(state: DataFrame) -> DataFrame:
    """Users with their ``counts`` corrected by ``moves``, and their value lowered to the h-index that these give."""
    own = F.col("core")
    corrected = F.transform(
        "counts",
        lambda k, i: k + F.aggregate("moves", F.lit(0).cast("bigint"), lambda total, m: total + F.when(F.least(m["value"], own) == i + 1, m["k"]).otherwise(0)),
    )
    counted = state.withColumn("counts", F.when(F.col("moves").isNull(), F.col("counts")).otherwise(corrected))
    # From the top value down, until as many neighbours as the value says hold at least that value.
    start = F.struct((own + 1).alias("value"), F.lit(0).cast("bigint").alias("holders"))
    lower = lambda at, k: F.when(at["holders"] >= at["value"], at).otherwise(F.struct((at["value"] - 1).alias("value"), (at["holders"] + k).alias("holders")))
    found = counted.withColumn("found", F.aggregate(F.reverse("counts"), start, lower))
    value = F.col("found.value")
    counts = F.when(value == own, F.col("counts")).otherwise(F.concat(F.slice("counts", F.lit(1), value - 1), F.array("found.holders")))
    return found.select("user_id", "degree", value.alias("core"), own.alias("before"), counts.alias("counts"))


# ---------------------------------------------------------------- scores


@on_numbers("user_id")
def hits(edges: DataFrame, rounds_to_run: int = 20, users: DataFrame | None = None) -> DataFrame:
    """``user_id, hub, authority`` after HITS rounds over distinct relations.

    Each round: authority(v) = sum of hub(u) over u -> v, then hub(u) = sum of
    the new authority(v) over u -> v, each scaled to Euclidean length one.
    Scaling the authority vector only rescales the next hub vector, which is
    scaled anyway, so a round computes authority without materializing it
    and writes only the new hub with its observed length: one job per round.
    The last authority vector is computed once more from the hub vector
    before it and scaled by its own length.
    """
    pairs = directed_pairs(edges)
    from_hubs, to_hubs = PlacedEdges(pairs, "src", "dst"), PlacedEdges(pairs, "dst", "src")
    users = users if users is not None else vertices(edges)
    rounds = Rounds()
    square_sum = [F.coalesce(F.sum(F.col("score") * F.col("score")), F.lit(0.0)).alias("ss")]

    def authority_from(hub: DataFrame, scale: float) -> DataFrame:
        return (
            from_hubs.meet(hub.select(F.col("user_id").alias("src"), "score"))
            .groupBy(F.col("dst").alias("user_id"))
            .agg((F.sum("score") * F.lit(scale)).alias("score"))
        )

    def inv(square: float) -> float:
        return 0.0 if square <= 0 else 1.0 / square**0.5

    hub, row = rounds.materialize(users.select("user_id", F.lit(1.0).alias("score")), square_sum)
    hub_scale = inv(float(row["ss"]))
    before_last, before_last_scale = hub, hub_scale
    for _ in range(rounds_to_run):
        before_last, before_last_scale = hub, hub_scale
        auth = authority_from(hub, hub_scale)
        new_hub = (
            to_hubs.meet(auth.select(F.col("user_id").alias("dst"), "score"))
            .groupBy(F.col("src").alias("user_id"))
            .agg(F.sum("score").alias("score"))
        )
        hub, row = rounds.materialize(new_hub, square_sum)
        hub_scale = inv(float(row["ss"]))
    auth, row = rounds.materialize(authority_from(before_last, before_last_scale), square_sum)
    auth_scale = inv(float(row["ss"]))
    out = (
        users.join(hub.select("user_id", (F.col("score") * F.lit(hub_scale)).alias("hub")), "user_id", "left")
        .join(auth.select("user_id", (F.col("score") * F.lit(auth_scale)).alias("authority")), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("hub", F.lit(0.0)).alias("hub"),
            F.coalesce("authority", F.lit(0.0)).alias("authority"),
        )
    )
    result = rounds.finish(out)
    from_hubs.release()
    to_hubs.release()
    return result


# ---------------------------------------------------------- neighbourhoods


@on_numbers()
def triangle_stats(edges: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One row: ``triangles``, ``wedges`` and ``transitivity`` of the undirected simple graph.

    Wedges come from degrees alone (``sum d(d-1)/2``). Triangles are counted
    once each by orienting every edge from the lower to the higher
    ``(degree, id)`` end: a triangle is then exactly one path ``x -> y -> z``
    closed by ``x -> z``. Orienting towards high degree keeps every user's
    out-list short (at most about the square root of twice the edge count),
    so the out-list of ``y`` goes to ``x`` whole and is compared with that of
    ``x`` there: paths never move as rows.
    """
    with scratch_tables() as scratch:
        pairs = scratch.table(undirected_pairs(edges).select("a", "b"), "pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("user_id"))
        deg = scratch.table(ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("d")), "degrees")
        d_a = deg.select(F.col("user_id").alias("a"), F.col("d").alias("da"))
        d_b = deg.select(F.col("user_id").alias("b"), F.col("d").alias("db"))
        # ``a`` is the smaller id, so it comes first among equals.
        up = F.col("da") <= F.col("db")
        oriented = pairs.join(d_a, "a").join(d_b, "b").select(F.when(up, F.col("a")).otherwise(F.col("b")).alias("x"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("y"))
        lists = scratch.table(oriented.groupBy("x").agg(F.collect_list("y").alias("out")), "out-lists")
        # Only users with two or more can start a triangle, and only those with one can pass it on.
        starts = lists.where(F.size("out") > 1)
        passed = starts.select("x", F.explode("out").alias("y")).join(lists.select(F.col("x").alias("y"), F.col("out").alias("next")), "y").select("x", "next")
        closed = passed.join(starts, "x").select(F.size(F.array_intersect("out", "next")).alias("n"))
        t = closed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        w = deg.agg(F.coalesce(F.sum(F.expr("d * (d - 1) div 2")), F.lit(0)).cast("bigint")).first()[0]
    return edges.sparkSession.createDataFrame(
        [(int(t), int(w), (3.0 * t / w) if w else None)],
        "triangles bigint, wedges bigint, transitivity double",
    )


def top_followed_overlap(edges: DataFrame, k: int = 20) -> DataFrame:
    """Jaccard overlap of the follower sets of the ``k`` most-followed users.

    The ``k`` ids are a fixed-size list, so they are broadcast to keep only
    the relations into them; each follower then names at most ``k`` of them,
    giving at most ``k(k-1)/2`` pairs per follower.
    """
    counts = follower_counts(edges)
    top = counts.orderBy(F.desc("count"), F.asc("followee")).limit(k).select(F.col("followee").alias("user_id"))
    top = cut_lineage(top, "top")
    into_top = cut_lineage(
        edges.join(F.broadcast(top.select(F.col("user_id").alias("followee"))), "followee", "left_semi")
        .select("follower", "followee")
        .distinct(),
        "into-top",
    )
    sizes = into_top.groupBy(F.col("followee").alias("user_id")).agg(F.count(F.lit(1)).alias("size"))
    per_follower = into_top.groupBy("follower").agg(F.array_sort(F.collect_list("followee")).alias("f"))
    common = (
        per_follower.select(F.posexplode("f").alias("i", "a"), "f")
        .select("a", F.explode(F.slice("f", F.col("i") + 2, F.lit(k))).alias("b"))
        .groupBy(F.col("a").alias("user_a"), F.col("b").alias("user_b"))
        .agg(F.count(F.lit(1)).alias("common"))
    )
    ids = top.agg(F.array_sort(F.collect_list("user_id")).alias("ids"))
    all_pairs = ids.select(F.posexplode("ids").alias("i", "user_a"), "ids").select(
        "user_a", F.explode(F.slice("ids", F.col("i") + 2, F.lit(k))).alias("user_b")
    )
    out = (
        all_pairs.join(common, ["user_a", "user_b"], "left")
        .join(sizes.select(F.col("user_id").alias("user_a"), F.col("size").alias("sa")), "user_a")
        .join(sizes.select(F.col("user_id").alias("user_b"), F.col("size").alias("sb")), "user_b")
        .select("user_a", "user_b", F.coalesce("common", F.lit(0)).cast("bigint").alias("common"), "sa", "sb")
    )
    union_size = (F.col("sa") + F.col("sb") - F.col("common")).cast("bigint")
    return out.select(
        "user_a",
        "user_b",
        "common",
        union_size.alias("union_size"),
        (F.col("common") / union_size).alias("jaccard"),
    )
