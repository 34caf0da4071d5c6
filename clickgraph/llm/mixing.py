"""Mix documents of several sources to target weights.

Every source is permuted into blocks of whole documents. A source whose target
exceeds its size repeats all its blocks, and draws the rest of the target from
further blocks, each at most once more. The drawn blocks are then dealt to the
output shards by a splitting tree: each node halves its range of shards and
draws from a multivariate hypergeometric distribution how many blocks of each
source go left, so every shard is a fair sample of the mix and the quotas of
the sources hold exactly. Inside a shard, documents come in random order.

The plan (one row per source and block, ``BLOCKS`` blocks a source at most) is
small whatever the corpus holds; documents meet it in one join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCKS = 1024
WORD = r"[^\x20\x09-\x0D]+"

PLAN = T.StructType(
    [
        T.StructField("_source", T.StringType()),
        T.StructField("_block", T.IntegerType()),
        T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("shards", T.ArrayType(T.IntegerType())),
    ]
)


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_targets(sizes: list[int], weights: list[float], total: float, most_repeats: float) -> list[float]:
    """Share ``total`` by weight; a source over ``most_repeats`` times its size
    stops there, and the others share its excess until none is above."""
    targets, left, rest = [0.0] * len(sizes), set(range(len(sizes))), total
    while left:
        weight = sum(weights[i] for i in left)
        share = {i: rest * weights[i] / weight if weight else 0.0 for i in left}
        full = [i for i in left if share[i] > most_repeats * sizes[i]]
        for i in full:
            targets[i] = float(most_repeats * sizes[i])
        if not full:
            for i in left:
                targets[i] = share[i]
            break
        left -= set(full)
        rest -= sum(targets[i] for i in full)
    return targets


def block_copies(sizes: np.ndarray, target: float, most_repeats: int) -> np.ndarray:
    """How often to take each block, in permuted order, to come near ``target``."""
    total = int(sizes.sum())
    if not total:
        return np.zeros(len(sizes), dtype=np.int64)
    rounds = min(int(target // total), most_repeats)
    copies = np.full(len(sizes), rounds, dtype=np.int64)
    if rounds == most_repeats:
        return copies
    rest, skipped = target - rounds * total, []
    for i, size in enumerate(sizes):
        if 0 < size <= rest:
            copies[i] += 1
            rest -= size
        elif size:
            skipped.append((size, i))
    if skipped and min(skipped)[0] < 2 * rest:
        copies[min(skipped)[1]] += 1
    return copies


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas[source]`` blocks to ``shards`` shards: a row of counts per shard."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _block(key: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int")


def plan_mix(
    docs: DataFrame,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.0,
    most_repeats: int = 3,
    shards: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Where each block of each source goes: ``shards`` lists a shard per copy.

    Sources in code point order, null last, take ``weights`` in turn; together
    they are to give ``share`` of the size of all documents.
    """
    rows = (
        docs.groupBy(F.col(source).alias("_source"), _block(F.col(key), seed).alias("_block"))
        .agg(F.sum(size).alias("_size"))
        .collect()
    )
    rows.sort(key=lambda r: (r._source is None, r._source or "", r._block))
    names = list(dict.fromkeys(r._source for r in rows))
    blocks = {name: [r for r in rows if r._source == name] for name in names}
    sizes = [sum(r._size or 0 for r in blocks[name]) for name in names]
    targets = mix_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), most_repeats)
    rng = np.random.default_rng(seed)
    drawn = []
    for name, target in zip(names, targets):
        order = rng.permutation(len(blocks[name]))
        copies = block_copies(np.array([blocks[name][i]._size or 0 for i in order], dtype=np.int64), target, most_repeats)
        drawn.append(rng.permutation(np.repeat(order, copies)))
    placed = {(i, r._block): [] for i, name in enumerate(names) for r in blocks[name]}
    if names:
        counts = split_quotas(np.array([len(x) for x in drawn], dtype=np.int64), shards, rng)
        for i, name in enumerate(names):
            for shard, block in zip(np.repeat(np.arange(shards), counts[:, i]), drawn[i]):
                placed[i, blocks[name][block]._block].append(int(shard))
    plan = [(names[i], block, sizes[i], targets[i], where) for (i, block), where in placed.items()]
    return docs.sparkSession.createDataFrame(plan, PLAN)


def place_documents(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", seed: int = 0, **options) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``taken`` (size times copies) and ``shards`` (one per copy).

    Each row counts as a document, repeated ids too; a null size counts as 0
    and a null source is a source of its own. Columns of ``docs`` with the
    names of the added ones are replaced.
    """
    docs = docs.drop(*({"source_size", "target", "taken", "shards"} - {size, source, key}))
    plan = plan_mix(docs, size, source, key, seed=seed, **options)
    same = docs[source].eqNullSafe(plan["_source"]) & (_block(docs[key], seed) == plan["_block"])
    return (
        docs.join(plan, same, "left")
        .withColumn("taken", F.coalesce(F.col(size), F.lit(0)).cast("long") * F.size("shards"))
        .drop("_source", "_block")
    )


def mix_sources(docs: DataFrame, text: str = "text", seed: int = 0, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row per copy taken, sizes counted in words.

    Each output shard is contiguous and in random order, ready to be written.
    """
    names = docs.columns
    whole = docs.select(F.struct(*names).alias("_row"), word_count(docs[text]).alias("size"), F.col("source"), F.col("doc_id"))
    copies = place_documents(whole, seed=seed, **options).select("_row", F.posexplode("shards").alias("_copy", "_shard"))
    return (
        copies.withColumn("_draw", F.xxhash64("_row.doc_id", "_copy", F.lit(seed + 1)))
        .repartition("_shard")
        .sortWithinPartitions("_shard", "_draw")
        .select("_row.*")
    )
