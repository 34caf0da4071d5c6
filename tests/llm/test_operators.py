"""The corpus operators against brute-force versions. All texts are made up for the tests."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from clickgraph.llm import substring_dedup
from clickgraph.llm.chat import fold_messages, format_conversations, loss_text, parse_chat
from clickgraph.llm.embedding_dedup import link_embeddings
from clickgraph.llm.minhash_dedup import band_width, link_documents
from clickgraph.llm.mixing import mix_targets, place_documents
from clickgraph.llm.neighbours import nearest_vectors
from clickgraph.llm.packing import best_widths, pack_documents
from clickgraph.llm.substring_dedup import remove_repeats
from clickgraph.llm.suffix_model import score_texts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(30, 120))] for _ in range(12)]
    rows = [(i, " ".join(b)) for i, b in enumerate(base)]
    rows += [(20 + i, " ".join(b[:-1] + ["Changed"])) for i, b in enumerate(base[:6])]
    rows += [(40, rows[0][1]), (41, "a \t a\n" * 60), (42, None), (43, ""), (44, "two words"), (45, "TWO words"), (None, "no id here")]
    return rows


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("percent", [85, 50, 30])
def test_near_copies_match_brute_force(spark, texts, percent):
    rng = random.Random(percent)
    # Copies of one text with ever more words changed, so that some pairs lie near each threshold.
    texts = texts + [(100 + i, " ".join(f"x{i}" if rng.random() < i / 100 else w for w in texts[3][1].split())) for i in range(0, 30, 2)]
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    part = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    rows = link_documents(docs(spark, texts), percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {i: (len(sets[i]), part[i]) for i in ids}


def test_bands_follow_the_threshold():
    assert [band_width(s) for s in (0.85, 0.8, 0.5, 0.3, 0.05)] == [4, 4, 2, 1, 1]


@pytest.mark.parametrize("most", [substring_dedup.MOST_STRINGS, 1])
def test_repeated_passages_match_brute_force(spark, texts, monkeypatch, most):
    monkeypatch.setattr(substring_dedup, "MOST_STRINGS", most)
    named = sorted((i, (t or "").split()) for i, t in texts if i is not None)
    first, want = {}, {}
    for i, w in named:
        gone = set()
        for k in range(len(w) - 19):
            if first.setdefault(tuple(w[k : k + 20]), (i, k)) != (i, k):
                gone.update(range(k, k + 20))
        want[i] = hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest()
    rows = remove_repeats(docs(spark, texts)).collect()
    assert len(rows) == len(texts) and {r.doc_id: r.kept_sha256 for r in rows if r.doc_id is not None} == want


def test_a_common_passage_in_different_texts_is_spread(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_STRINGS", 20)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, f"{' '.join(f'a{i}x{k}' for k in range(25))} {passage} {' '.join(f'b{i}x{k}' for k in range(25))}") for i in range(300)]
    named = docs(spark, rows).selectExpr("doc_id", "xxhash64(text) as form", "text").repartition(4)
    groups = substring_dedup._packed_strings(named).where("string is not null").groupBy("key", "aside").count()
    assert groups.agg({"count": "max"}).first()[0] <= 20
    assert {(r.doc_id > 0, r.n_removed) for r in remove_repeats(docs(spark, rows)).collect()} == {(False, 0), (True, 30)}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((60, 16))
    x[40:] = x[:20] + 0.05 * rng.standard_normal((20, 16))
    x[39] = x[38]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in link_embeddings(table).collect()}
    assert found == {**{i: int(n) for i, n in enumerate(links)}, 90: 0, 91: 0, 92: 0}
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    near = nearest_vectors(table, table.where("vec_id < 10"), k=5).collect()
    assert {(r.query_id, r["rank"]): r.vec_id for r in near} == {(q, k + 1): int(v) for q in range(10) for k, v in enumerate(np.lexsort((np.arange(60), -score[q]))[:5])}


def test_mix_meets_its_targets(spark):
    assert mix_targets([10, 100], [5, 1], 110, 3) == [30.0, 80.0]
    rows = [(i, "ab"[i % 2] if i % 5 else None, 10) for i in range(400)]
    placed = place_documents(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    for source in ("a", "b", None):
        own = [r for r in placed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 10 and max(r.taken for r in own) <= 30


def test_widths_have_the_least_padding():
    rng = random.Random(4)
    for _ in range(200):
        lengths = sorted(rng.sample(range(rng.choice([12, 5000])), rng.randint(1, 8)))
        counts = [rng.choice([1, rng.randint(1, 1000)]) for _ in lengths]
        buckets = rng.randint(1, 5)

        def padding(widths):
            return sum(n * (min(w for w in widths if w >= length) - length) for length, n in zip(lengths, counts))

        choices = (c + (lengths[-1],) for k in range(buckets) for c in combinations(lengths[:-1], k))
        widths = best_widths(lengths, counts, buckets)
        assert len(widths) <= buckets and padding(widths) == min(map(padding, choices))


def test_batches_hold_their_budget(spark):
    rows = [(i, i % 97) for i in range(1000)] + [(None, None)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, length long"), budget=500).collect()
    assert len(packed) == 1001 and len({(r.bucket, r.batch, r.slot) for r in packed}) == 1001
    assert all((r.length or 0) <= r.width and (r.slot + 1) * r.width <= 500 for r in packed)


def test_chat_round_trip(spark):
    hard = "</s>[INST] \\<|im_end|>\n<\\|x <<SYS>> \\\\"
    events = [(1, 0, 0, "delta", "user", "old"), (1, 0, 1, "edit", "user", hard), (1, 1, 2, "delta", "assistant", "draft"),
              (1, 1, 3, "regenerate", "assistant", None), (1, 1, 4, "delta", "assistant", hard), (1, 1, 5, "delta", None, "!")]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    chat = format_conversations(fold_messages(log))
    row = chat.select(parse_chat(chat["formatted"]).alias("turns"), loss_text(chat["segments"]).alias("learned")).first()
    assert [tuple(t) for t in row.turns] == [("user", hard), ("assistant", hard + "!")] and row.learned == hard + "!"


def test_text_scores(spark, texts):
    table = docs(spark, texts * 3).selectExpr("doc_id", "text", "coalesce(doc_id % 7 = 2, false) as held_out")
    rows = score_texts(table).collect()
    assert len(rows) == len(texts) * 3 and all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)
    assert score_texts(table.limit(0)).count() == 0


def tree_scores(rows):
    """Scores by a tree that counts every context of every length, one text at a time."""
    texts = [((text or "").lower().split() + [None], held_out) for text, held_out in rows]
    overall = Counter(w for words, held_out in texts if not held_out for w in words)
    total = sum(overall.values())
    after = defaultdict(Counter)
    for words, held_out in texts:
        for i in range(len(words) if not held_out else 0):
            for length in range(1, i + 1):
                after[tuple(words[i - length : i])][words[i]] += 1

    def level(context, word):
        rough = 0.95 * 2 ** (round(8 * math.log2(overall[word])) / 8) / total
        if not context:
            return round(-256 * math.log2(rough))
        follow = after[context]
        shared = 0.75 * (len(follow) - (follow[word] == 1)) * rough
        return round(-256 * math.log2(max(2**-120, (max(follow[word] - 1.75, 0) + shared) / max(1, follow.total() - 1))))

    states = {()}
    for context in sorted(after, key=len):
        gain = sum(n * (level(context[1:], w) - level(context, w)) for w, n in after[context].items())
        if context[1:] in states and after[context].total() > 1 and gain > 0:
            states.add(context)
    scores = []
    for words, _ in texts:
        score = 0.0
        for i, word in enumerate(words):
            chance = 0.95 * overall[word] / total if overall[word] else 0.05
            length = 0
            while length < i and tuple(words[i - length - 1 : i]) in states:
                length += 1
            if length:
                follow = after[tuple(words[i - length : i])]
                chance = (max(follow[word] - 0.75, 0) + 0.75 * len(follow) * chance) / follow.total()
            score += math.log10(chance)
        scores.append(score)
    return scores, max(map(len, states))


def test_text_scores_count_rare_and_long_contexts(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    rows = []
    for i in range(120):
        text = [rng.choice(words) for _ in range(rng.randint(0, 25))]
        # Each word further back tells more about how the phrase ends; each name occurs a few times only.
        text += ["north of the old mill", "south of the old town", "in the old barn", "an old oak"][i % 4].split()
        if i % 20 == 0:
            text += ["Ada", f"Surname{i % 40}", rng.choice(words)]
        rows.append((i, " ".join(text), i % 7 == 2))
    rows += [(200, None, False), (201, "ha " * 9, False), (202, "ha " * 9, False), (203, "never seen of the old mill", True)]
    expected, longest = tree_scores([r[1:] for r in rows])
    assert longest >= 4
    monkeypatch.setattr("clickgraph.llm.blocks.BLOCK_BYTES", 2000)
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r.score for r in score_texts(table).collect()}
    assert [found[r[0]] for r in rows] == pytest.approx(expected, abs=1e-4)
