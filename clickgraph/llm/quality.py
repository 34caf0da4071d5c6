"""Choose documents that resemble known good text, by importance resampling.

Texts are read as tokens: runs of letters and digits, runs of punctuation, and
a mark in place of a word that repeats the one before. Single tokens and pairs
are hashed into ``BUCKETS``. Two generative models are counted, one over good
labelled texts and one over all raw texts; a document's weight is the log
ratio of its probabilities under both.

The weights are resampled without replacement: each gets Gumbel noise, and the
``k`` largest stay. ``k`` is the number of documents whose weight exceeds the
bound that separates good from bad labelled texts best, so it follows the
corpus and not a fixed share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_tables
from .words import LOWER, SEPARATOR, Words, mix, slices, text_bytes, word_hashes

BUCKETS = 1 << 16
MOST_LABELLED = 20_000
# How much worse it is to lose a good document than to keep a bad one.
LOSS = 10.0
# Kinds of bytes: 0 separates, 1 is part of a word (also all bytes of other scripts), 2 is punctuation.
KIND = np.full(256, 2, dtype=np.uint8)
KIND[SEPARATOR] = 0
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _tokens(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    kind = KIND[data]
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    begin, end = edges[:-1], edges[1:]
    inside = kind[begin] > 0
    begin, end = begin[inside], end[inside]
    return Words(LOWER[data], begin, end, np.searchsorted(begin, offsets))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every token and every pair of tokens."""
    tokens = _tokens(texts)
    value = word_hashes(tokens)
    row = np.repeat(np.arange(len(texts)), np.diff(tokens.first))
    joined = row[1:] == row[:-1]
    again = np.zeros(len(value), dtype=bool)
    again[1:] = (value[1:] == value[:-1]) & joined
    value[again] = 1
    pairs = mix(value[:-1] * np.uint64(0xD6E8FEB86659FD93) + value[1:])[joined]
    bucket = (np.concatenate([mix(value), pairs]) % np.uint64(BUCKETS)).astype(np.int64)
    return np.concatenate([row, row[1:][joined]]), bucket


def _count_models(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts over good texts and over all texts."""

    def run(batches):
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                good = batch.column("good").slice(begin, end - begin).to_numpy(zero_copy_only=False)
                row, bucket = features(batch.column("text").slice(begin, end - begin))
                counts[1] += np.bincount(bucket, minlength=BUCKETS)
                counts[0] += np.bincount(bucket[good[row]], minlength=BUCKETS)
        some = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[0, some]), pa.array(counts[1, some])], ["bucket", "good", "raw"])

    parts = docs.select("text", "good").mapInArrow(run, "bucket long, good long, raw long")
    counts = np.zeros((2, BUCKETS))
    for r in parts.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("raw").alias("raw")).collect():
        counts[:, r.bucket] = r.good, r.raw
    return counts[0], counts[1]


def _weigh(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                row, bucket = features(batch.column("text").slice(begin, end - begin))
                weight = np.bincount(row, ratio[bucket], end - begin)
                rest = [batch.column(c).slice(begin, end - begin) for c in ("doc_id", "form", "quality")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(weight)], ["doc_id", "form", "quality", "weight"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "form", "quality", "text").mapInArrow(run, f"doc_id {kind}, form long, quality int, weight double")


def _best_bound(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that loses least: good documents at or below it, ``LOSS`` times, and bad ones above it.

    Without good ones it is the largest weight of a bad one.
    """
    if not len(bad):
        return -np.inf
    values = np.unique(np.concatenate([[-np.inf], good, bad]))
    lost = np.searchsorted(np.sort(good), values, side="right") / max(len(good), 1)
    kept = 1 - np.searchsorted(np.sort(bad), values, side="right") / len(bad)
    best = int(np.argmin(LOSS * lost + kept))
    above = values[best + 1] if best + 1 < len(values) else values[best]
    return float((values[best] + above) / 2) if np.isfinite(values[best]) else -np.inf


def _kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value, by counting ever finer bins until few rows are left."""
    low, high = table.agg(F.min(column), F.max(column)).first()
    while True:
        inside = table.where((F.col(column) >= low) & (F.col(column) <= high))
        width = (high - low) / 4096
        if width <= abs(high) * 1e-12:
            return low
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(4095)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        )
        for r in sorted(bins.collect(), key=lambda r: -r.bin):
            if r.n >= k:
                break
            k -= r.n
        low, high = r.low, r.high
        if r.n <= 10_000:
            values = table.where((F.col(column) >= low) & (F.col(column) <= high)).select(column).collect()
            return sorted((v[0] for v in values), reverse=True)[k - 1]


def resample_documents(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: ``doc_id, form, weight, kept``.

    ``labels (doc_id, quality)`` names good (1) and bad (0) documents; at most
    ``MOST_LABELLED`` of them, in hash order, are used. ``form`` is a hash of
    the text. Texts that are null or without tokens weigh 0. Without good
    labels, or without bad ones to judge by, all documents stay; if no weight
    exceeds the bound, none does. Equal rows get the same noise and stay or go together.
    """
    known = (
        labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(MOST_LABELLED)
    )
    # Half of the good labelled texts make the model, the first among them. The bound is set on the other half, which
    # the model knows as little as the rest, and on the bad ones.
    deal = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id", F.lit(seed + 2)), "doc_id")
    known = known.withColumn("model", (F.col("quality") == 1) & (F.row_number().over(deal) % 2 == 1))
    # A bounded number of labels: small enough to meet every document where it lies.
    named = docs.select("doc_id", "text", F.xxhash64("text").alias("form")).join(F.broadcast(known), "doc_id", "left")
    named = named.select("doc_id", "text", "form", F.coalesce("model", F.lit(False)).alias("good"), F.expr("if(model, null, quality)").alias("quality"))
    good, raw = _count_models(named)
    ratio = np.log((good + 0.5) / (good.sum() + 0.5 * BUCKETS)) - np.log((raw + 0.5) / (raw.sum() + 0.5 * BUCKETS))
    if not good.sum():
        ratio[:] = 0.0
    with scratch_tables() as scratch:
        chance = (F.pmod(F.xxhash64("doc_id", "form", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        weighed = scratch.table(_weigh(named, ratio).withColumn("key", F.col("weight") - F.log(-F.log(chance))), "weights")
        judged = weighed.where("quality is not null").select("quality", "weight").toPandas()
        bound = _best_bound(judged.weight[judged.quality == 1].to_numpy(), judged.weight[judged.quality == 0].to_numpy())
        least = -np.inf
        if good.sum() and np.isfinite(bound):
            k = weighed.where(F.col("weight") > float(bound)).count()
            least = _kth_largest(weighed, "key", k) if k else np.inf
        return cut_lineage(weighed.select("doc_id", "form", "weight", (F.col("key") >= float(least)).alias("kept")), "resampled")
