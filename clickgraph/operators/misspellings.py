"""Little-viewed titles that are one typing error away from a much-viewed one.

No two titles are compared as a pair. Titles that differ in one character are
equal once that character is left out at the same place, and there are never
more of them than characters, so each such group only needs its most-viewed
title. Titles with a character more or less, or with two neighbouring ones
swapped, are found by making that change and looking the result up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _part(first: Column | int, last: Column) -> Column:
    """Characters ``first`` to ``last`` of the title."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.substring("title", first, F.greatest(F.lit(0), last - first + 1))


def misspelled_titles(totals: DataFrame, times: int = 10) -> DataFrame:
    """``title, total_views, likely_title, likely_views`` of titles with fewer than 1 / ``times`` of the likely title's views.

    ``totals`` has ``title, total_views``, each title once. An error inserts,
    deletes or replaces one character or swaps two neighbours. Titles with
    different digits are different articles, never errors. The likely title is
    the most-viewed one that is one error away, ties to the smaller.
    """
    n = F.char_length("title")
    titles = totals.where(F.col("title").isNotNull()).select("title", "total_views", F.regexp_replace("title", "[^0-9]", "").alias("digits"))
    at = titles.where(n > 0).select("*", F.explode(F.sequence(F.lit(1), n)).alias("at"))
    place = F.col("at")
    shorter = F.concat(_part(1, place - 1), _part(place + 1, n))
    swapped = F.concat(_part(1, place - 1), _part(place + 1, place + 1), _part(place, place), _part(place + 2, n))

    # A digest names what is left of the title, so that rows stay small for long titles.
    group = Window.partitionBy("at", "digits", "rest")
    best = F.min(F.struct((-F.col("total_views")).alias("order"), F.col("title").alias("likely_title"))).over(group)
    replaced = at.select("title", "total_views", "digits", "at", F.md5(shorter).alias("rest")).select("title", "total_views", best.alias("best"))
    replaced = replaced.select("title", "total_views", "best.likely_title", (-F.col("best.order")).alias("likely_views"))

    changes = F.when(place < n, F.array(shorter, swapped)).otherwise(F.array(shorter))
    changed = at.select("title", "total_views", "digits", F.explode(changes).alias("other"))
    known = titles.select(F.col("title").alias("other"), F.col("total_views").alias("other_views"), F.col("digits"))
    met = changed.join(known, ["other", "digits"])
    longer = met.select("title", "total_views", F.col("other").alias("likely_title"), F.col("other_views").alias("likely_views"))
    back = met.select(F.col("other").alias("title"), F.col("other_views").alias("total_views"), F.col("title").alias("likely_title"), F.col("total_views").alias("likely_views"))

    # A much-viewed neighbour is enough: if there is one, the most-viewed neighbour is among those.
    near = replaced.unionByName(longer).unionByName(back).where(F.col("likely_views") > F.col("total_views") * times)
    likely = F.min(F.struct((-F.col("likely_views")).alias("order"), "likely_title")).alias("likely")
    found = near.groupBy("title", "total_views").agg(likely)
    return found.select("title", "total_views", "likely.likely_title", (-F.col("likely.order")).alias("likely_views"))
