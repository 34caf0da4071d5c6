"""Parsing of follow-export lines (``follower<TAB>followee``).

An edge line splits on tab into at least two fields whose first two are
nonempty; later fields are ignored. Ids are kept as text (``007`` and ``7``
are different users). Repeated lines are kept: they are parallel edges for
degree counts and PageRank, and collapse only where a query asks for
distinct relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_FLAWS = ("blank", "no_tab", "empty_id", "extra_fields")


def _parts():
    return F.split(F.col("line"), "\t", -1)


def parse_edges(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Edge lines as ``follower, followee`` (plus ``src_file`` if asked).

    The two ids are cut out with ``instr`` and ``substring_index`` rather
    than by splitting the whole line into an array.
    """
    line = F.col("line")
    tab = F.instr(line, "\t")
    follower = F.substring_index(line, "\t", 1)
    followee = F.substring_index(F.substr(line, tab + 1), "\t", 1)
    cols = [follower.alias("follower"), followee.alias("followee")]
    if keep_source:
        cols.append(F.col("src_file"))
    return lines.where((tab > 1) & (followee != "")).select(*cols)


def edge_line_flaws(lines: DataFrame) -> DataFrame:
    """Every line that is not exactly two nonempty tab-separated ids, with its flaw.

    ``extra_fields`` lines still count as edges; the other flaws are ignored
    by the graph jobs.
    """
    parts = _parts()
    n = F.size(parts)
    empty_id = (F.get(parts, 0) == "") | (F.get(parts, 1) == "")
    reason = (
        F.when(F.col("line") == "", "blank")
        .when(n == 1, "no_tab")
        .when(empty_id, "empty_id")
        .when(n > 2, "extra_fields")
    )
    return lines.select("line", "src_file", reason.alias("reason")).where(F.col("reason").isNotNull())
