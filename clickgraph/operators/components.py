"""Connected components of an undirected graph given as a table of links.

Links are contracted by alternating two steps. The large-star step connects,
for every node, its larger neighbours to the smallest one it knows; the
small-star step does the same with its smaller neighbours. The links turn into
one star per component around its smallest node, in a number of rounds that
grows with the logarithm of the longest path, not with the path itself.

Each step is one aggregation (the smallest neighbour per node) and one join
back to the links. A node with very many links has one partial minimum per map
task, and adaptive execution splits its links in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_tables


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links ``(a, b)`` with ``a > b``, giving links of the same form."""
    if large:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("peer")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("peer"))
        )
        moved = F.col("peer") > F.col("node")
    else:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("peer"))
        moved = F.lit(True)
    least = near.groupBy("node").agg(F.least(F.min("peer"), F.col("node")).alias("least"))
    # Spark splits busy keys only if both sides were shuffled for the join itself. The minima
    # already lie by node, so the join takes another form of it as its key.
    key = F.struct("node").alias("key")
    joined = near.where(moved).select(key, "peer").join(least.select(key, "least"), "key")
    out = joined.select(F.col("peer").alias("a"), F.col("least").alias("b"))
    if not large:
        # The node itself hangs below its smallest neighbour as well.
        out = out.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another one.

    ``links`` has two columns of node ids of one type, in any direction and
    with repeats. ``component`` is the smallest node that can be reached.
    """
    first, second = links.columns
    a, b = F.col(first), F.col(second)
    with scratch_tables() as scratch:
        stars = scratch.table(
            links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
        )
        before = None
        while True:
            stars, state = _contract(stars, scratch)
            if state == before:
                break
            before = state
        # At rest every link leads straight to the smallest node of its component.
        roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
        return cut_lineage(stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots), "components")


def _contract(stars: DataFrame, scratch) -> tuple[DataFrame, tuple]:
    """One round, and a fingerprint of the links after it."""
    seen = Observation()
    after = _star(_star(stars, large=True), large=False)
    table = scratch.table(
        after.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "stars"
    )
    return table, (seen.get["n"], seen.get["sum"])
