"""Structure of a follow graph given as an edge DataFrame ``follower, followee``
(one row per edge line, repeats kept).

Most measures here come out of a single aggregation with map-side combine:
each edge line is expanded into the few keyed rows a measure needs (for
example one row for each end of the edge), so a user named in a third of all
lines still leaves every map task as one partial row. Distinct counts are
exact ``distinct`` aggregations, never driver-side sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .iterate import partitions_for

# Rough size of a relation of two text ids while it is hashed.
RELATION_BYTES = 160


def follower_counts(edges: DataFrame) -> DataFrame:
    """In-degree: edge lines per followee (repeats and self-follows count)."""
    return edges.groupBy("followee").agg(F.count(F.lit(1)).alias("count"))


def user_degrees(edges: DataFrame) -> DataFrame:
    """Every user of the graph with ``out_lines`` and ``in_lines``.

    One shuffle: each edge line becomes a row for its follower (out) and one
    for its followee (in), summed per user.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("follower").alias("user_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("followee").alias("user_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("user_id").agg(
        F.sum("o").cast("bigint").alias("out_lines"), F.sum("i").cast("bigint").alias("in_lines")
    )


def following_counts(edges: DataFrame) -> DataFrame:
    """Out-degree per follower, counting lines and distinct followees."""
    pairs = edges.groupBy("follower", "followee").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("follower").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_followees")
    )


def dangling_users(degrees: DataFrame) -> DataFrame:
    """Users who are followed but follow nobody."""
    return degrees.where(F.col("out_lines") == 0).select("user_id")


def unfollowed_users(degrees: DataFrame) -> DataFrame:
    """Users who follow someone but have no follower, with their line count."""
    return degrees.where(F.col("in_lines") == 0).select(
        "user_id", F.col("out_lines").alias("following")
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Number of users per follower count (users with none count under 0)."""
    return degrees.groupBy(F.col("in_lines").alias("follower_count")).agg(
        F.count(F.lit(1)).alias("users")
    )


def placed_by(relations: DataFrame, *ends: str) -> DataFrame:
    """Relations with the same ``ends`` in one place, in parts of a bounded size.

    Few relations repeat, so counting them before they move would only fill
    each task's memory with almost all of its lines.
    """
    return relations.repartition(partitions_for(relations.sparkSession, relations.count(), RELATION_BYTES), *ends)


def graph_size(edges: DataFrame) -> DataFrame:
    """One row: distinct users and distinct (follower, followee) relations."""
    return vertex_count(edges).crossJoin(edge_count(edges))


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row ``num_vertices``: distinct ids on either end of an edge line."""
    return vertices(edges).agg(F.count(F.lit(1)).alias("num_vertices"))


def edge_count(edges: DataFrame) -> DataFrame:
    """One row ``num_edges``: distinct (follower, followee) relations."""
    relations = placed_by(edges.select("follower", "followee"), "follower", "followee")
    return relations.distinct().agg(F.count(F.lit(1)).alias("num_edges"))


def edge_table(edges: DataFrame) -> DataFrame:
    """Each distinct relation once with its number of lines."""
    return edges.groupBy("follower", "followee").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_edges(edges_with_source: DataFrame) -> DataFrame:
    """Relations exported two or more times, with line and source-file counts."""
    return (
        edges_with_source.groupBy("follower", "followee")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("src_file").alias("files"))
        .where(F.col("lines") >= 2)
    )


def self_follows(edges: DataFrame) -> DataFrame:
    """Users who follow themselves and how many lines say so."""
    return (
        edges.where(F.col("follower") == F.col("followee"))
        .groupBy(F.col("follower").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``a < b`` (byte order) of different users, with
    ``fwd`` (an a-to-b line exists) and ``bwd`` (a b-to-a line exists)."""
    e = edges.where(F.col("follower") != F.col("followee"))
    a = F.least("follower", "followee")
    b = F.greatest("follower", "followee")
    fwd = (F.col("follower") < F.col("followee")).cast("int")
    pairs = placed_by(e.select(a.alias("a"), b.alias("b"), fwd.alias("f"), (1 - fwd).alias("r")), "a", "b")
    return pairs.groupBy("a", "b").agg(F.max("f").alias("fwd"), F.max("r").alias("bwd"))


def mutual_follow_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different users who follow each other."""
    return (
        undirected_pairs(edges)
        .where((F.col("fwd") == 1) & (F.col("bwd") == 1))
        .select(F.col("a").alias("user_a"), F.col("b").alias("user_b"))
    )


def graph_reciprocity(edges: DataFrame) -> DataFrame:
    """Share of distinct non-self relations whose reverse also exists."""
    pairs = undirected_pairs(edges)
    agg = pairs.agg(
        F.coalesce(F.sum(F.col("fwd") + F.col("bwd")), F.lit(0)).cast("bigint").alias("relations"),
        F.coalesce(
            F.sum(F.when((F.col("fwd") == 1) & (F.col("bwd") == 1), 2).otherwise(0)), F.lit(0)
        ).cast("bigint").alias("reciprocated"),
    )
    return agg.select(
        "relations",
        "reciprocated",
        F.when(F.col("relations") > 0, F.col("reciprocated") / F.col("relations")).alias("reciprocity"),
    )


def user_profiles(edges: DataFrame) -> DataFrame:
    """``user_id, followers, following, mutuals``: distinct other users in each role, for every user of the graph.

    Each joined pair of users is put together first, so both of its users get
    all three counts from one row.
    """
    role = lambda user, follows, followed: F.struct(
        F.col(user).alias("user_id"), F.col(followed).alias("i"), F.col(follows).alias("o"), (F.col("fwd") * F.col("bwd")).alias("m")
    )
    ends = undirected_pairs(edges).select(F.explode(F.array(role("a", "fwd", "bwd"), role("b", "bwd", "fwd"))).alias("e")).select("e.*")
    # Users who only follow themselves have no pair.
    alone = edges.where(F.col("follower") == F.col("followee")).select(F.col("follower").alias("user_id"), *(F.lit(0).alias(c) for c in "iom"))
    return ends.unionByName(alone).groupBy("user_id").agg(
        F.sum("i").alias("followers"), F.sum("o").alias("following"), F.sum("m").alias("mutuals")
    )


def simple_undirected_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every distinct undirected pair of different users:
    ``src, dst`` with each joined pair present as (a, b) and (b, a)."""
    pairs = undirected_pairs(edges).select("a", "b")
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
            )
        ).alias("p")
    ).select("p.*")


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct user ids of the graph (``user_id``)."""
    return edges.select(
        F.explode(F.array("follower", "followee")).alias("user_id")
    ).distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each user's followees (one entry per line, sorted in byte order) and out-degree.

    Followees contribute their own row with a null entry, which
    ``collect_list`` skips, so users who follow nobody get an empty list in
    the same single aggregation.
    """
    entries = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("follower").alias("user_id"), F.col("followee").alias("f")),
                F.struct(F.col("followee").alias("user_id"), F.lit(None).cast("string").alias("f")),
            )
        ).alias("x")
    ).select("x.*")
    lists = entries.groupBy("user_id").agg(F.sort_array(F.collect_list("f")).alias("followees"))
    return lists.select("user_id", "followees", F.size("followees").cast("bigint").alias("out_degree"))


def top_followed(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most follower lines, ties by id (byte order).

    Planned as ``TakeOrderedAndProject``: no global sort.
    """
    return counts.orderBy(F.desc("count"), F.asc("followee")).limit(k)


def format_follower_report(top: DataFrame) -> DataFrame:
    """Text lines ``user<TAB>count``."""
    return top.select(F.concat_ws("\t", "followee", F.col("count").cast("string")).alias("value"))


def most_followed_user(edges: DataFrame):
    """The id named as followee in the most lines (smallest id on ties), or None.

    Brings back a single value; the counting runs on the executors.
    """
    row = top_followed(follower_counts(edges), 1).first()
    return None if row is None else row["followee"]
