"""The toxicity classifier's features and weights against plain Python. All texts are made up for the tests."""

import re

import numpy as np
import pyarrow as pa

from clickgraph.llm.toxicity import BUCKETS, NGRAMS, _features, _fit, _regression


def test_features_are_the_distinct_ngrams():
    texts = ["Abc  abc\tabc", "", None, "é" * 4, "x", "abc"]
    found = [set(own.tolist()) for own in _features(pa.array(texts))]
    for text, own in zip(texts, found):
        padded = b" " + re.sub(rb"[\t-\r ]+", b" ", (text or "").lower().encode()) + b" "
        assert len(own) == len({padded[i : i + n] for n in NGRAMS for i in range(len(padded) - n + 1)})
    assert found[5] and found[5] <= found[0]


def test_weights_are_the_best_ones():
    rng = np.random.default_rng(3)
    features = [np.unique(rng.integers(0, 30, 8)) for _ in range(80)]
    toxic = np.array([int(3 in own or rng.random() < 0.2) for own in features])
    square = rng.random(BUCKETS) + 0.1
    weights, intercept = _regression(features, toxic, square, penalty=0.05, rounds=500, settled=1e-7)
    error = np.array([1 / (1 + np.exp(-weights[own].sum() - intercept)) for own in features]) - toxic
    # At the best weights, the slope of the loss and that of the penalty cancel out.
    slope = np.array([error[[j in own for own in features]].sum() for j in range(30)]) / len(toxic)
    assert np.allclose(slope + 0.05 * weights[:30] / square[:30], 0, atol=1e-5)
    assert abs(error.mean() + 0.05 * intercept) < 1e-5


def test_rare_words_count():
    common = [f"the weather in town {i} is fine and the road is long" for i in range(300)]
    # Every toxic text has a made-up insult of its own, in two texts each.
    insults = ["".join(chr(97 + (i * k + k) % 26) for k in range(3, 12)) for i in range(150)]
    texts = common + [f"{c} you {w}" for c, w in zip(common, insults * 2)]
    toxic = np.repeat([0, 1], 300)
    weights, intercept = _fit(list(_features(pa.array(texts))), toxic)
    score = [weights[own].sum() + intercept for own in _features(pa.array([f"fine {w}" for w in insults] + ["fine town"]))]
    assert min(score[:-1]) > score[-1]
