"""The lookup table behind a search box: the most-viewed titles for every prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .topk import top_k_per_group


def title_completions(totals: DataFrame, k: int = 10) -> DataFrame:
    """``prefix, position, title, total_views``: the ``k`` most-viewed titles per prefix.

    ``totals`` has ``title, total_views``. Prefixes are in lower case and of
    every length up to the whole title. Ties go to the smaller title. Short
    prefixes, which very many titles share, leave each map task with ``k`` rows.
    """
    lower = F.lower("title")
    lengths = F.explode(F.sequence(F.lit(1), F.char_length(lower)))
    prefixes = totals.where(F.char_length("title") > 0).select("title", "total_views", lengths.alias("n"))
    prefixes = prefixes.select(F.substring(lower, F.lit(1), F.col("n")).alias("prefix"), "title", "total_views")
    return top_k_per_group(prefixes, ["prefix"], k, [F.desc("total_views"), F.asc("title")]).select("prefix", "position", "title", "total_views")
