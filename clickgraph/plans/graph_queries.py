"""Follow-graph queries. Each takes a session and the folder holding
``follow_edges.parquet`` (raw export lines) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import algorithms as A
from ..operators import factorization as MF
from ..operators import pagerank as PR
from ..operators.bow_tie import bow_tie_regions as find_regions
from ..operators.campaigns import widest_reach
from ..operators.edges import edge_line_flaws, parse_edges
from ..operators.separation import pairs_within_hops
from ..operators.similar_users import similar_users
from ..operators.suggestions import backtest, follow_suggestions
from ..sources.readers import read_edge_table, table_path


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_edge_table(spark, table_path(folder, "follow_edges"))


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return parse_edges(_lines(spark, folder))


# ------------------------------------------------------------------- parsing


def edge_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct relation once with its number of edge lines."""
    return G.edge_table(_edges(spark, folder))


def edge_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that are not exactly two nonempty tab-separated ids."""
    return edge_line_flaws(_lines(spark, folder))


def edge_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A uniform Bernoulli sample of edge lines (each kept independently)."""
    return _edges(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)


# ----------------------------------------------------------------- structure


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_size(_edges(spark, folder))


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.follower_counts(_edges(spark, folder))


def following_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.following_counts(_edges(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return G.degree_distribution(G.user_degrees(_edges(spark, folder)))


def dangling_users(spark: SparkSession, folder: str) -> DataFrame:
    return G.dangling_users(G.user_degrees(_edges(spark, folder)))


def unfollowed_users(spark: SparkSession, folder: str) -> DataFrame:
    return G.unfollowed_users(G.user_degrees(_edges(spark, folder)))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return G.adjacency_lists(_edges(spark, folder))


def duplicate_edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.duplicate_edges(parse_edges(_lines(spark, folder), keep_source=True))


def self_follows(spark: SparkSession, folder: str) -> DataFrame:
    return G.self_follows(_edges(spark, folder))


def mutual_follow_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return G.mutual_follow_pairs(_edges(spark, folder))


def graph_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_reciprocity(_edges(spark, folder))


def top_followed(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most-followed users by line count: followee, count."""
    return G.top_followed(G.follower_counts(_edges(spark, folder)), k)


# ------------------------------------------------------------------ PageRank


def pagerank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of the job's PageRank; users who receive nothing drop out."""
    return PR.pagerank(_edges(spark, folder), mode="report")


def pagerank_conserving(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of PageRank keeping every user ranked (ranks sum to one)."""
    return PR.pagerank(_edges(spark, folder), mode="conserving")


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    return PR.pagerank_converged(_edges(spark, folder))


def pagerank_round_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round ranked users, dangling mass and rank sum of the report's PageRank."""
    _, stats = PR.pagerank(_edges(spark, folder), mode="report", with_stats=True)
    return stats


def personalized_pagerank(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """PageRank restarting at ``source`` (default: the most-followed user)."""
    edges = _edges(spark, folder)
    if source is None:
        source = G.most_followed_user(edges)
    if source is None:
        return spark.createDataFrame([], "user_id string, rank double")
    return PR.personalized_pagerank(edges, source)


def top_pagerank_users(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked users of the report's PageRank with follower counts."""
    edges = _edges(spark, folder)
    ranks = PR.pagerank(edges, mode="report")
    order = [F.desc("rank"), F.asc("user_id")]
    best = ranks.orderBy(*order).limit(k)
    # At most k rows: broadcasting them leaves only the edges into those users to count.
    into_best = edges.join(F.broadcast(best), F.col("followee") == F.col("user_id"), "left_semi")
    counts = G.follower_counts(into_best).select(F.col("followee").alias("user_id"), "count")
    joined = best.join(counts, "user_id", "left")
    return joined.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "user_id",
        "rank",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("follower_count"),
    )


# ---------------------------------------------------------------- algorithms


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return A.weakly_connected_components(_edges(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return A.strongly_connected_components(_edges(spark, folder))


def bow_tie_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each user stands in the graph's bow tie: core, in, out, tube, tendril or other."""
    return find_regions(_edges(spark, folder))


def hop_distance_to_top_user(spark: SparkSession, folder: str) -> DataFrame:
    """Follow hops from each user to the most-followed user (which has 0)."""
    edges = _edges(spark, folder)
    top = G.most_followed_user(edges)
    if top is None:
        return spark.createDataFrame([], "user_id string, hops int")
    return A.hop_distance_to(edges, top)


def k_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return A.core_numbers(_edges(spark, folder))


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    return A.label_propagation(_edges(spark, folder), rounds_to_run=5)


def hits_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.hits(_edges(spark, folder), rounds_to_run=20)


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.triangle_stats(_edges(spark, folder))


def top_followed_jaccard(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return A.top_followed_overlap(_edges(spark, folder), k)


def who_to_follow(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Up to ``k`` accounts per user that many of the user's followees follow."""
    return follow_suggestions(_edges(spark, folder).toDF("src", "dst"), k)


def who_to_follow_backtest(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """How many hidden relations the suggestions find again, against suggesting popular accounts."""
    return backtest(_edges(spark, folder), k)


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """About how many ordered pairs of users are within each number of follow steps."""
    return pairs_within_hops(_edges(spark, folder))


def similar_users_topk(spark: SparkSession, folder: str, k: int = 10, threshold: float = 0.5) -> DataFrame:
    """For each user, the ``k`` users who follow the most similar accounts."""
    return similar_users(_edges(spark, folder), k, threshold)


def campaign_accounts(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` accounts whose followers together are the most users."""
    return widest_reach(_edges(spark, folder), k)


# ------------------------------------------------------- approximate answers


def approx_graph_size(spark: SparkSession, folder: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct users and relations from HyperLogLog sketches, one pass.

    Follower and followee sketches are merged for the user count; a relation
    is keyed as ``follower<TAB>followee`` (ids never hold a tab). Repeated
    lines hash alike, so they never raise the estimates.
    """
    edges = _edges(spark, folder)
    sketches = edges.agg(
        F.hll_sketch_agg("follower", lg_config_k).alias("a"),
        F.hll_sketch_agg("followee", lg_config_k).alias("b"),
        F.hll_sketch_agg(F.concat_ws("\t", "follower", "followee"), lg_config_k).alias("e"),
    )
    return sketches.select(
        F.hll_sketch_estimate(F.hll_union("a", "b")).alias("num_vertices"),
        F.hll_sketch_estimate("e").alias("num_edges"),
    )


def approx_top_followed(spark: SparkSession, folder: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """Estimated 100 most-followed users from a frequent-items sketch, one pass.

    Each task keeps a sketch of at most ``tracked`` counters and the sketches
    are merged, so memory does not grow with the number of users; the count
    error is a few times ``lines / tracked``.
    """
    edges = _edges(spark, folder)
    top = edges.agg(F.expr(f"approx_top_k(followee, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("followee"), F.col("t.count").cast("bigint").alias("count")
    )


def approx_follower_quantiles(
    spark: SparkSession, folder: str, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Estimated quantiles of follower counts over followed users."""
    counts = G.follower_counts(_edges(spark, folder))
    est = counts.agg(F.percentile_approx("count", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("follower_count")).alias("z")).select(
        F.explode("z").alias("p")
    ).select(F.col("p.quantile").alias("quantile"), F.col("p.follower_count").cast("bigint").alias("follower_count"))


# ------------------------------------------------------------------ models


def user_embeddings(spark: SparkSession, folder: str, rank: int = MF.DEFAULT_RANK) -> DataFrame:
    """A learned vector per user from implicit ALS on the follow matrix."""
    return MF.user_embeddings(_edges(spark, folder), rank=rank)


def follow_recommendations_als(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Up to ``k`` accounts per user, two hops away, ranked by ALS affinity."""
    return MF.als_recommendations(_edges(spark, folder), k=k)
