"""The trie of conversation prefixes, with figures summed over every subtree.

Conversations that begin with the same turns share the nodes of those turns.
Every turn becomes a digest before it moves, and a node is named by the digest
of all turns up to it, computed as a conversation's turns stream by in order.

Subtree sums follow the parent edges. Trees can be as deep as the longest
conversation and have nodes with any number of children, so the forest is cut
into balanced components first: the centroid of a component is its deepest node
with over half of the component's turns below it. Taking it out leaves
components of at most half the size: the parts below it, and the part above,
whose nodes between centroid and top receive the centroid's sums directly. All
components are cut at once, so the number of passes grows with the logarithm of
the largest tree. Components of at most ``SMALL`` nodes are summed inside a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch, cut_lineage, scratch_tables

SMALL = 1 << 15
ROOT = b"\0" * 16


def _turn_digest():
    """A digest of role and text, each with its length before it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    sized = [x for c in (role, text) for x in (F.octet_length(c).cast("string"), F.lit(":"), c)]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def _name_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node and parent of each turn, from turns sorted by conversation and order."""
    current, node, depth = None, ROOT, 0
    for batch in batches:
        nodes, parents, depths = [], [], []
        for conversation, digest in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conversation != current:
                current, node, depth = conversation, ROOT, 0
            parents.append(node)
            node, depth = hashlib.sha256(node + digest).digest()[:16], depth + 1
            nodes.append(node)
            depths.append(depth)
        named = [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(depths, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *named, batch.column(2), batch.column(3)], ["conv_id", "node", "parent", "depth", "bytes", "length"])


def name_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, node, parent, depth, bytes, length`` of every turn of ``conv_id, turn, role, text``.

    ``length`` is the number of turns of the conversation. They are taken by
    ``turn``, null first; turns that tie are taken by the size and digest of
    their role and text.
    """
    small = turns.select("conv_id", "turn", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("bytes"), _turn_digest().alias("digest"))
    counted = small.withColumn("length", F.count("*").over(Window.partitionBy("conv_id")))
    ordered = counted.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "bytes", "digest").select("conv_id", "digest", "bytes", "length")
    return ordered.mapInArrow(_name_nodes, "conv_id long, node binary, parent binary, depth long, bytes long, length long")


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its conversations, which arrive sorted; only the running hash is held."""
    current, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, conversation in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != current:
                if current is not None:
                    nodes.append(current)
                    hashes.append(digest.hexdigest())
                current, digest = node, hashlib.sha256(str(conversation).encode())
            else:
                digest.update(b",%d" % conversation)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


# ---------------------------------------------------------------- subtree sums


def _cut(large: DataFrame, paths: DataFrame, scratch: Scratch) -> DataFrame:
    """Take the centroid out of every component of ``large``, and give its sums to the nodes above it.

    ``paths`` has the node of every conversation at every depth, which tells
    the nodes between a centroid and its top, and the child of a centroid that
    another node lies below.
    """
    tops = large.groupBy("component").agg(F.max("turns").alias("all_turns"), F.min("depth").alias("top_depth"))
    heavy = large.join(tops, "component").where(F.col("turns") * 2 > F.col("all_turns"))
    # Turns fall strictly from a node to its child, so the fewest are those of the deepest such node.
    chosen = heavy.groupBy("component", "top_depth").agg(F.min_by(F.struct("node", "depth", "conv_id", "turns"), "turns").alias("centroid"))
    centroids = scratch.table(chosen.select("component", "top_depth", *(F.col(f"centroid.{c}").alias(f"c_{c}") for c in ("node", "depth", "conv_id", "turns"))), "centroids")

    met = large.join(centroids, "component")
    branch = paths.select(F.col("conv_id"), F.col("depth").alias("b_depth"), F.col("node").alias("branch"), F.col("parent").alias("b_parent"))
    deeper = met.where("depth > c_depth").withColumn("b_depth", F.col("c_depth") + 1).join(branch, ["conv_id", "b_depth"])
    below = F.col("b_parent") == F.col("c_node")
    columns = [c for c in large.columns if c != "component"]
    own = F.when(F.col("node") == F.col("c_node"), F.col("node")).otherwise(F.col("component"))
    placed = scratch.table(
        deeper.select(*columns, F.when(below, F.col("branch")).otherwise(F.col("component")).alias("component"), F.when(below, F.col("c_node")).alias("under"))
        .unionByName(met.where("depth <= c_depth").select(*columns, own.alias("component"), F.when(F.col("node") == F.col("c_node"), F.col("c_node")).alias("under"))),
        "placed",
    )
    totals = placed.where("under is not null").groupBy(F.col("under").alias("c_node")).agg(F.sum("leaf").alias("s_leaf"), F.sum("saved").alias("s_saved"))
    summed = centroids.join(totals, "c_node")
    steps = paths.select("conv_id", "depth", F.col("node").alias("at"))
    above = (
        summed.join(steps, summed["c_conv_id"] == steps["conv_id"])
        .where("depth >= top_depth and depth < c_depth")
        .select("at", F.col("c_turns").alias("s_turns"), "s_leaf", "s_saved")
    )
    # The centroid keeps its own sums, and no turns: it is a component without edges.
    gained = above.unionByName(summed.select(F.col("c_node").alias("at"), F.lit(0).cast("long").alias("s_turns"), "s_leaf", "s_saved"))
    none = F.lit(0)
    return placed.join(gained, F.col("node") == F.col("at"), "left").select(
        "node",
        "parent",
        "component",
        "depth",
        "conv_id",
        (F.col("turns") - F.coalesce("s_turns", none)).alias("turns"),
        F.when(F.col("node") == F.col("under"), none).otherwise(F.col("leaf")).cast("long").alias("leaf"),
        F.when(F.col("node") == F.col("under"), none).otherwise(F.col("saved")).cast("long").alias("saved"),
        (F.col("more_leaves") + F.coalesce("s_leaf", none)).alias("more_leaves"),
        (F.col("more_saved") + F.coalesce("s_saved", none)).alias("more_saved"),
    )


def _sum_component(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums within components, from nodes sorted by component and falling depth."""
    current, pending = None, {}
    for batch in batches:
        component, node, parent, leaf, saved, more_leaves, more_saved = (batch.column(i).to_pylist() for i in range(7))
        leaves, tokens = [], []
        for i, name in enumerate(node):
            if component[i] != current:
                current, pending = component[i], {}
            a, b = pending.pop(name, (0, 0))
            a, b = a + leaf[i], b + saved[i]
            c, d = pending.get(parent[i], (0, 0))
            pending[parent[i]] = (a + c, b + d)
            leaves.append(a + more_leaves[i])
            tokens.append(b + more_saved[i])
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(leaves, pa.int64()), pa.array(tokens, pa.int64())], ["node", "n_leaves", "saved_tokens"])


def subtree_sums(nodes: DataFrame, paths: DataFrame, small: int = SMALL) -> DataFrame:
    """``node, n_leaves, saved_tokens``: the sums of ``leaf`` and ``saved`` over the subtree of each node.

    ``nodes`` has one row per node: ``node, parent, depth, conv_id, turns,
    leaf, saved``, where ``conv_id`` is a conversation through the node and
    ``turns`` counts the turns of all conversations at the node or below.
    """
    with scratch_tables() as scratch:
        zero = F.lit(0).cast("long")
        forest = nodes.select(
            "node", "parent", F.lit(ROOT).alias("component"), "depth", "conv_id", "turns", "leaf", "saved", zero.alias("more_leaves"), zero.alias("more_saved")
        )
        forest, done = scratch.table(forest, "forest"), []
        while True:
            sizes = scratch.table(forest.groupBy("component").count().where(F.col("count") > small).select("component"), "large-components")
            done.append(forest.join(sizes, "component", "left_anti"))
            if sizes.isEmpty():
                break
            forest = scratch.table(_cut(forest.join(sizes, "component", "left_semi"), paths, scratch), "forest")
        parts = done[0]
        for part in done[1:]:
            parts = parts.unionByName(part)
        columns = ["component", "node", "parent", "leaf", "saved", "more_leaves", "more_saved"]
        ordered = parts.repartition("component").sortWithinPartitions("component", F.desc("depth")).select(*columns)
        return cut_lineage(ordered.mapInArrow(_sum_component, "node binary, n_leaves long, saved_tokens long"), "subtree-sums")


# ------------------------------------------------------------------------ trie


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, small: int = SMALL) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` lists the ids to count, also those without a turn; by
    default those of ``turns``. Null roles and texts count as empty, turns
    without a conversation are left out, and an empty table has no nodes. Other
    columns are not read.

    ``conv_id`` and ``depth`` name a node: the smallest conversation through
    it, and its number of turns. ``parent_conv_id`` is the parent's
    ``conv_id``, null for the root of all. ``n_convs`` counts the conversations
    through the node, ``n_children`` its children, ``n_leaves`` the nodes
    without children in its subtree. ``saved_tokens`` sums, over the subtree,
    the bytes of a node's last text times the conversations beyond the first
    that need not be processed again. ``ends_sha256`` digests the ids that end
    at the node.
    """
    turns = turns.where("conv_id is not null")
    zero = F.lit(0).cast("long")
    with scratch_tables() as scratch:
        steps = scratch.table(name_prefixes(turns), "steps")
        root = [F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), zero.alias("depth"), zero.alias("bytes")]
        top = steps.where("depth = 1").select("conv_id", *root, "length")
        if conversations is not None:
            silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(top, "conv_id", "left_anti")
            top = top.unionByName(silent.select("conv_id", *root, zero.alias("length")))
        paths = scratch.table(steps.unionByName(top), "paths")
        # A conversation has its remaining turns, and this one, at the node or below.
        below = F.sum(F.col("length") - F.col("depth") + 1)
        nodes = scratch.table(
            paths.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), below.alias("turns"), F.max("bytes").alias("bytes")),
            "nodes",
        )
        children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
        counted = scratch.table(
            nodes.join(children, "node", "left").select(
                *nodes.columns,
                F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.col("n_children").isNull().cast("long").alias("leaf"),
                ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
            ),
            "counted-nodes",
        )
        sums = subtree_sums(counted, paths, small)
        ends = paths.where("depth = length").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
        hashes = ends.mapInArrow(_hash_ends, "node binary, ends_sha256 string")
        parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        rows = counted.join(parents, "parent", "left").join(sums, "node").join(hashes, "node", "left")
        return cut_lineage(
            rows.select(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                "n_leaves",
                "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            ),
            "prefix-trie",
        )
