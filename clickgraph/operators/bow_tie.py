"""The bow tie of a follow graph: its core, what leads in, what leads out, and the fringe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_tables
from .algorithms import directed_pairs, steps_from, strongly_connected_components
from .iterate import PlacedEdges, on_numbers


def _reached(placed: PlacedEdges, group: DataFrame, name: str) -> DataFrame:
    """``user_id`` and a true column ``name`` for users to which a chain of the placed relations leads from one of ``group``."""
    reached = steps_from(placed, group.select("user_id"))
    placed.release()
    return reached.select("user_id", F.lit(True).alias(name))


@on_numbers("user_id")
def bow_tie_regions(edges: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``user_id, region`` for every user of ``edges (follower, followee)``.

    ``core`` is the largest group in which all reach each other (of equal ones,
    that with the smallest id). ``in`` reaches the core and ``out`` is reached
    from it. A ``tube`` leads from ``in`` to ``out`` past the core; a
    ``tendril`` only leaves ``in`` or only enters ``out``. The rest is ``other``.
    """
    with scratch_tables() as scratch:
        pairs = scratch.table(directed_pairs(edges), "relations")
        groups = scratch.table(strongly_connected_components(edges, users=users), "groups")
        largest = groups.groupBy("component").count().orderBy(F.desc("count"), "component").first()
        if largest is None:
            return edges.sparkSession.createDataFrame([], "user_id long, region string")
        core = groups.where(F.col("component") == largest.component)
        sides = (
            groups.join(_reached(PlacedEdges(pairs, "dst", "src"), core, "leads_in"), "user_id", "left")
            .join(_reached(PlacedEdges(pairs, "src", "dst"), core, "led_to"), "user_id", "left")
            .select("user_id", F.when(F.col("component") == largest.component, "core").when(F.col("leads_in"), "in").when(F.col("led_to"), "out").alias("side"))
        )
        sides = scratch.table(sides, "sides")
        # Chains from "in" or to "out" that pass the core by have all their other users in the fringe.
        beside = sides.where("side IS NULL").select("user_id")
        entered, left = (scratch.table(pairs.join(beside.withColumnRenamed("user_id", end), end, "left_semi"), "fringe") for end in ("dst", "src"))
        from_in = _reached(PlacedEdges(entered, "src", "dst"), sides.where("side = 'in'"), "from_in")
        to_out = _reached(PlacedEdges(left, "dst", "src"), sides.where("side = 'out'"), "to_out")
        fringe = F.when(F.col("from_in") & F.col("to_out"), "tube").when(F.coalesce("from_in", "to_out"), "tendril").otherwise("other")
        regions = sides.join(from_in, "user_id", "left").join(to_out, "user_id", "left").select("user_id", F.coalesce("side", fringe).alias("region"))
        return cut_lineage(regions, "regions")
