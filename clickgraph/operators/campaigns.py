"""Few accounts whose followers together are the most users: greedy maximum coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_tables
from .algorithms import directed_pairs
from .graph import graph_size

COLUMNS = "position int, user_id string, new_users bigint, reached bigint, share double"


def _next_picks(left: DataFrame, wanted: int, candidates: int, scratch) -> list[tuple[str, int]]:
    """One or more next picks and how many users each adds, from the relations ``left``; none if nobody is left.

    An account never adds more users later than it would now. So the accounts
    that add the most now go on alone, for as long as the best of them adds more
    than the first account left aside could.
    """
    gains = left.groupBy("dst").agg(F.count("*").alias("gain"))
    ahead = gains.orderBy(F.desc("gain"), "dst").limit(candidates + 1).collect()
    aside = ahead[candidates].gain if len(ahead) > candidates else 0
    # Places follow the byte order of the ids, so that ties are decided by place.
    names = sorted((r.dst for r in ahead[:candidates]), key=str.encode)
    if not names:
        return []
    places = left.sparkSession.createDataFrame(list(enumerate(names)), "place int, dst string")
    followed = left.join(F.broadcast(places), "dst").groupBy("src").agg(F.sort_array(F.collect_list("place")).alias("places"))
    alike = scratch.table(followed.groupBy("places").agg(F.count("*").alias("users")), "audiences")
    picks, taken = [], []
    while len(picks) < wanted:
        open_users = alike.where(~F.arrays_overlap("places", F.array(*map(F.lit, taken)))) if taken else alike
        added = open_users.select(F.explode("places").alias("place"), "users").groupBy("place").agg(F.sum("users").alias("gain"))
        best = added.orderBy(F.desc("gain"), "place").first()
        if best is None or (picks and best.gain <= aside):
            break
        taken.append(best.place)
        picks.append((names[best.place], best.gain))
    return picks


def widest_reach(edges: DataFrame, k: int = 50, candidates: int = 500) -> DataFrame:
    """``position, user_id, new_users, reached, share``: up to ``k`` accounts, picked one after another.

    Each pick is the account with the most followers whom no earlier pick has,
    ties to the smaller id; picking ends when nobody new is left. Following
    oneself does not count. ``share`` is the part of all users reached so far.

    ``candidates`` only sets how many accounts are compared between two counts
    over the whole graph; the picks are the same for any number.
    """
    spark = edges.sparkSession
    with scratch_tables() as scratch:
        left = scratch.table(directed_pairs(edges), "relations")
        users = graph_size(edges).first().num_vertices
        rows, reached = [], 0
        while len(rows) < k:
            picks = _next_picks(left, k - len(rows), candidates, scratch)
            if not picks:
                break
            for name, gain in picks:
                reached += gain
                rows.append((len(rows) + 1, name, gain, reached, reached / users))
            if len(rows) < k:
                met = left.where(F.col("dst").isin([name for name, _ in picks])).select("src").distinct()
                left = scratch.table(left.join(met, "src", "left_anti"), "relations")
        return spark.createDataFrame(rows, COLUMNS)
