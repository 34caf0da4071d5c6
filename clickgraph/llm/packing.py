"""Batch documents of similar length so that padding is least.

A dynamic programme over the histogram of all lengths chooses the bucket
boundaries with the least total padding. Inside each bucket, documents fill
batches of one token budget: width times rows.

The driver holds one row per distinct length. There are fewer of those than the
square root of twice all words: a few million for a corpus of 100 TB. Row numbers
inside a bucket come from 1,024 parts, each numbered on its own and shifted by
the count before it, so no bucket is gathered in one task.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def best_widths(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Widths of at most ``buckets`` buckets with the least padding.

    ``lengths`` are the distinct lengths in rising order, ``counts`` the documents of each.
    """
    docs = [0, *accumulate(counts)]
    # The least room (words and padding) that the first lengths take in the buckets so far; None if they do not fit.
    least: list[int | None] = [0] + [None] * len(lengths)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        # A last bucket after the first i lengths costs least[i] + width * (documents - docs[i]):
        # a line over the width. Only lines that are lowest somewhere are kept.
        lines: list[int] = []
        lowest, new, choice = 0, [0], [0]
        for end, width in enumerate(lengths, 1):
            if least[end - 1] is not None:
                while len(lines) > 1 and _never_lowest(docs, least, lines[-2], lines[-1], end - 1):
                    lines.pop()
                lines.append(end - 1)
            lowest = min(lowest, len(lines) - 1)
            while lowest + 1 < len(lines) and least[lines[lowest + 1]] - width * docs[lines[lowest + 1]] <= least[lines[lowest]] - width * docs[lines[lowest]]:
                lowest += 1
            choice.append(lines[lowest])
            new.append(least[lines[lowest]] + width * (docs[end] - docs[lines[lowest]]))
        least = new
        choices.append(choice)
    widths, end = [], len(lengths)
    for choice in reversed(choices):
        if end:
            widths.append(lengths[end - 1])
            end = choice[end]
    return widths[::-1]


def _never_lowest(docs: list[int], cost: list[int], before: int, line: int, after: int) -> bool:
    """Whether ``line`` is nowhere below both its neighbours; each falls by its documents per unit of width."""
    return (cost[after] - cost[before]) * (docs[line] - docs[before]) <= (cost[line] - cost[before]) * (docs[after] - docs[before])


def pack_documents(docs: DataFrame, length: str = "length", key: str = "doc_id", buckets: int = 16, budget: int = 65536) -> DataFrame:
    """``docs`` with ``bucket``, ``width``, ``batch`` (in its bucket) and ``slot`` (in its batch).

    A batch has ``budget // width`` rows, and one row where a document is
    longer than the budget. Null lengths count as 0. Rows with a repeated key
    stay rows of their own. Columns of ``docs`` with the names of the added
    ones are replaced.
    """
    names = [c for c in docs.columns if c not in {"bucket", "width", "batch", "slot"} - {length, key}]
    rows = docs.select(
        F.struct(*names).alias("_row"),
        F.coalesce(F.col(length), F.lit(0)).cast("long").alias("_length"),
        F.xxhash64(key).alias("_draw"),
    )
    histogram = rows.groupBy("_length").agg(F.count("*").alias("n")).orderBy("_length").collect()
    widths = best_widths([r["_length"] for r in histogram], [r["n"] for r in histogram], buckets)
    # The first width that holds the document; there is one for every length seen.
    bucket = F.coalesce(*[F.when(F.col("_length") <= w, F.lit(i)) for i, w in enumerate(widths)], F.lit(0))
    width = F.element_at(F.array(*[F.lit(w).cast("long") for w in widths or [0]]), F.col("bucket") + 1)
    rows = rows.withColumn("bucket", bucket).withColumn("_part", F.pmod("_draw", F.lit(PARTS)).cast("int"))
    before = Window.partitionBy("bucket").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("bucket", "_part").agg(F.count("*").alias("_n"))
        .select("bucket", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    place = F.col("_before") + F.row_number().over(Window.partitionBy("bucket", "_part").orderBy("_draw")) - 1
    held = F.greatest(F.lit(1).cast("long"), F.expr(f"{int(budget)} div greatest(width, 1)"))
    return (
        rows.join(offsets, ["bucket", "_part"])
        .select("_row", "bucket", width.alias("width"), place.alias("_place"))
        .select("_row.*", "bucket", "width", F.floor(F.col("_place") / held).cast("long").alias("batch"), (F.col("_place") % held).cast("int").alias("slot"))
    )
