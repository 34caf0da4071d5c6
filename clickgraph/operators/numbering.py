"""Users as numbers, so that graph jobs move eight bytes for an id and not its text.

Numbers follow the byte order of the ids: the smallest number of a group of
users is that of its smallest id. A job reads its edges once by text, runs on
numbers, and gives its result the ids back.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch, cut_lineage, scratch_tables


def number_rows(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place ``name`` in ``order``, from 1, by a distributed sort.

    Sorted parts are numbered on their own; the sizes of the parts before each
    one, a row per part, are added afterwards.
    """
    numbered = cut_lineage(rows.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "sorted-rows")
    # The row number has the part in its upper bits and the place within the part in the lower 33.
    part = F.shiftright("_row", 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1) + 1
    return numbered.withColumn("_part", part).join(F.broadcast(starts), "_part").select(*rows.columns, place.alias(name))


class NumberedGraph:
    """The edge lines ``follower, followee`` as numbers, and the users ``user_id, name`` behind them."""

    def __init__(self, edges: DataFrame, scratch: Scratch):
        ids = scratch.table(edges.select(F.explode(F.array("follower", "followee")).alias("name")).distinct(), "ids")
        self.users = scratch.table(number_rows(ids, [F.asc("name")], "user_id"), "numbered-users")
        numbered = edges.select("follower", "followee")
        for end in ("follower", "followee"):
            number = self.users.select(F.col("name").alias(end), F.col("user_id").alias(f"_{end}"))
            numbered = numbered.join(number, end).drop(end)
        self.edges = scratch.table(numbered.select(F.col("_follower").alias("follower"), F.col("_followee").alias("followee")), "numbered-edges")

    def named(self, rows: DataFrame, *columns: str) -> DataFrame:
        """``rows`` with the ids of the users whose numbers are in ``columns``."""
        named = rows
        for column in columns:
            names = self.users.select(F.col("user_id").alias(column), F.col("name").alias("_name"))
            named = named.join(names, column).drop(column).withColumnRenamed("_name", column)
        return named.select(*rows.columns)


@contextmanager
def numbered_graph(edges: DataFrame):
    """A ``NumberedGraph`` whose tables are deleted when the block ends."""
    with scratch_tables() as scratch:
        yield NumberedGraph(edges, scratch)
