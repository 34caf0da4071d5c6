"""Toxicity of texts: a linear classifier over character n-grams.

Texts are lower-cased (A-Z), runs of white space become one space, and every
run of ``NGRAMS`` bytes, hashed into ``BUCKETS``, is a feature a text has or has
not. A feature's value is its naive Bayes log-count ratio: how much more often
toxic texts have it than others. A logistic regression then weighs the scaled
features, so frequent but meaningless ones cancel out. Every n-gram of the
labelled texts takes part, however rare.

The classifier is fitted in one task on at most ``MOST_LABELLED`` texts of each
label. Scoring runs over whole texts, everywhere, with one weight per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import LOWER, SEPARATOR, mix, slices, text_bytes

NGRAMS = (4, 5, 6)
BUCKETS = 1 << 20
MOST_LABELLED = 4096


def _ngrams(texts: pa.Array):
    """For each length, the buckets of all n-grams and where those of each text begin; a text begins and ends with a space."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    data = np.where(SEPARATOR[data], np.uint8(32), LOWER[data])
    doubled = np.zeros(len(data), dtype=bool)
    doubled[1:] = (data[1:] == 32) & (data[:-1] == 32)
    row = np.repeat(np.arange(n), np.diff(offsets))[~doubled]
    data = data[~doubled]
    # One space before and one after each text.
    edges = np.searchsorted(row, np.arange(n + 1))
    places = np.stack([edges[:-1], edges[1:]], axis=1).ravel()
    data = np.insert(data, places, 32).astype(np.uint64)
    row = np.insert(row, places, np.repeat(np.arange(n), 2))
    for length in NGRAMS:
        count = max(0, len(data) - length + 1)
        packed = np.full(count, length, dtype=np.uint64)
        for i in range(length):
            packed = (packed << np.uint64(8)) | data[i : i + count]
        inside = row[:count] == row[length - 1 : length - 1 + count]
        yield (mix(packed[inside]) & np.uint64(BUCKETS - 1)).astype(np.int32), np.searchsorted(row[:count][inside], np.arange(n + 1))


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct buckets of each text."""
    ngrams = list(_ngrams(texts))
    place = np.zeros(BUCKETS, dtype=np.int32)
    for i in range(len(texts)):
        own = np.concatenate([bucket[first[i] : first[i + 1]] for bucket, first in ngrams])
        order = np.arange(len(own), dtype=np.int32)
        place[own] = order
        # A repeated bucket keeps the last place it was given.
        yield own[place[own] == order]


def _fit(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """A weight per bucket, and the intercept."""
    seen = np.zeros((2, BUCKETS))
    for own, label in zip(features, toxic):
        seen[label, own] += 1
    count = np.bincount(toxic, minlength=2)
    ratio = np.log((seen[1] + 1) / (count[1] + 2)) - np.log((seen[0] + 1) / (count[0] + 2))
    # Frequent buckets lie side by side during the fit, which spares most of the waiting for memory.
    order = np.argsort(-seen.sum(axis=0), kind="stable")
    number = np.empty(BUCKETS, dtype=np.int32)
    number[order] = np.arange(BUCKETS)
    for i, own in enumerate(features):
        features[i] = np.sort(number[own])
    found, intercept = _regression(features, toxic, ratio[order] ** 2)
    weights = np.zeros(BUCKETS)
    weights[order] = found
    return weights, intercept


def _best_share(margin: float, share: float, size: float) -> float:
    """The share of a text in the weights that suits its own loss best, all other shares being fixed."""
    low, high = -60.0, 60.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        if middle + margin + (1 / (1 + math.exp(-middle)) - share) * size > 0:
            high = middle
        else:
            low = middle
    return 1 / (1 + math.exp(-low))


def _regression(features: list[np.ndarray], toxic: np.ndarray, square: np.ndarray, penalty: float = 1e-3, rounds: int = 20, settled: float = 0.01) -> tuple[np.ndarray, float]:
    """Logistic regression by dual coordinate steps, one text at a time.

    ``square`` holds the squared value of each feature. The weights returned are
    those of features that are 1 or 0, so they include the feature's value.
    It ends once a round moves no text's share by ``settled``.
    """
    scale = penalty * len(toxic)
    side = np.where(toxic == 1, 1.0, -1.0)
    size = np.array([square[own].sum() + 1 for own in features]) / scale
    weights, intercept, share = np.zeros(BUCKETS), 0.0, np.zeros(len(toxic))
    draw = np.random.default_rng(0)
    for _ in range(rounds):
        before = share.copy()
        for i in draw.permutation(len(toxic)):
            own = features[i]
            new = _best_share(side[i] * (weights[own].sum() + intercept), share[i], size[i])
            step = side[i] * (new - share[i]) / scale
            weights[own] += step * square[own]
            intercept += step
            share[i] = new
        if np.abs(share - before).max() < settled:
            break
    return weights, float(intercept)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """``text, toxic`` of at most ``most`` documents of each label: a fixed random sample.

    The sample is drawn among ids, so no other text leaves its place. Labels
    other than 0 and 1 are left out, an id with both counts as toxic, and a
    repeated id gives one text.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = cut_lineage(known.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("draw", F.xxhash64("doc_id")), "labelled")
    parts = []
    for k in (0, 1):
        own = known.where(F.col("toxic") == k)
        # Only about twice as many ids as needed are sorted.
        share = 2 * most / max(1, own.count())
        near = own.where(F.shiftrightunsigned("draw", 1) / float(1 << 63) <= share)
        parts.append(near.orderBy("draw", "doc_id").limit(most))
    chosen = parts[0].unionByName(parts[1])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return texts.coalesce(1).sortWithinPartitions("doc_id").select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weight per bucket and intercept, from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    With only one label present, every text gets the share of that label.
    """

    def fit(batches):
        features, toxic = [], []
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                features.extend(_features(batch.column("text").slice(begin, end - begin)))
                toxic.append(batch.column("toxic").slice(begin, end - begin).to_numpy())
        labels = np.concatenate(toxic) if toxic else np.zeros(0, dtype=np.int64)
        if len(np.unique(labels)) == 2:
            weights, intercept = _fit(features, labels)
        else:
            share = (labels.sum() + 0.5) / (len(labels) + 1)
            weights, intercept = np.zeros(BUCKETS), float(np.log(share / (1 - share)))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()]), pa.array([intercept])], ["weights", "intercept"])

    row = labelled_sample(docs, labels).mapInArrow(fit, "weights binary, intercept double").first()
    return (np.frombuffer(row.weights, np.float32), row.intercept) if row else (np.zeros(BUCKETS, np.float32), 0.0)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], *keep: str) -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1) for each row of ``docs``; a null text scores like an empty one."""
    weights, intercept = model

    def run(batches):
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                n = end - begin
                total = np.array([weights[own].sum(dtype=np.float64) for own in _features(batch.column("text").slice(begin, n))]) + intercept
                score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(begin, n) for c in keep), pa.array(score)], [*keep, "score"])

    kinds = dict(docs.dtypes)
    return docs.select(*keep, "text").mapInArrow(run, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "score double"]))


def fold(key: Column, folds: int) -> Column:
    """A fixed random fold of each document."""
    return F.crc32(key.cast("string").cast("binary")) % folds
