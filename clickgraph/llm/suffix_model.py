"""A probabilistic suffix tree over words that scores whole texts.

The tree's states are contexts: the words just before a word, as many as help.
A state holds a smoothed distribution of the next word: discounted counts, and
the rest of the mass shared by overall frequency. A context becomes a state
only if it passes a divergence test: with each occurrence predicted from the
others, its own distribution must tell the next words better than that of the
context one word shorter. The tree grows length by length from the states kept,
until none passes. A text is scored word by word from the longest context that
is a state.

Counts cover all training texts and every word in them, however rare. They are
taken across the corpus by ``blocks``; the model is never gathered in one place
and grows with the corpus. Of the contexts that extend a state, only those that
cannot pass are not counted: those that occur once, those that occur wherever
the shorter one does, and those whose shorter one always has the same next word.

A word that never occurs in training is one symbol, "unseen", with a fixed
share of the mass, so the probabilities of all texts add up to 1.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_tables
from .blocks import ASKED, answer, block_count, pack, read_answers, slices_by_range, unpack
from .mixing import word_count
from .words import mix, slices, split_words, word_hashes

UNSEEN = 0.05
DISCOUNT = 0.75
# The bits of a word's number below those that tell its frequency.
COUNTER = 48
END = np.uint64(0x5EED5EED5EED5EED)
# The part of rows that hold a block itself; all others are slices of its questions.
OWN = -1


@dataclass
class Block:
    """The texts of a block while the tree grows; a text leaves its words once their chances are settled."""

    # Per text.
    doc_id: np.ndarray
    has_id: np.ndarray
    held_out: np.ndarray
    n_tokens: np.ndarray
    n_known: np.ndarray
    counted: np.ndarray
    score: np.ndarray
    left: np.ndarray  # words still here
    # Per distinct word.
    number: np.ndarray
    count: np.ndarray
    # Per word of the texts.
    word: np.ndarray
    seen: np.ndarray  # how often the longest counted run of words that ends here occurs
    open: np.ndarray  # whether a longer context is asked for
    # Per open word.
    chance: np.ndarray
    level: np.ndarray

    KINDS = (np.int64, np.bool_, np.bool_, np.int64, np.int64, np.float64, np.float64, np.int64, np.uint64, np.int64, np.uint32, np.int64, np.bool_, np.float32, np.int16)

    def row(self, block: int) -> pa.Table:
        arrays = [pack(getattr(self, f.name).astype(k)) for f, k in zip(fields(self), self.KINDS)]
        return pa.table([pa.array([OWN], pa.int32()), pa.array([block], pa.int32()), pa.array([arrays], pa.list_(pa.binary()))], ["part", "block", "arrays"])

    @classmethod
    def read(cls, arrays: list[bytes]) -> Block:
        return cls(*(unpack(a, k) for a, k in zip(arrays, cls.KINDS)))


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word and of the end of each text."""
    texts = texts.combine_chunks()
    hashes, rows = [], []
    for begin, end in slices(texts):
        words = split_words(texts.slice(begin, end - begin), lower=True)
        count = np.diff(words.first)
        row = np.repeat(np.arange(end - begin), count)
        value = np.full(len(row) + end - begin, END, dtype=np.uint64)
        value[np.arange(len(row)) + row] = word_hashes(words)
        hashes.append(value)
        rows.append(np.repeat(np.arange(begin, end), count + 1))
    return np.concatenate(hashes), np.concatenate(rows)


def _ask_words(blocks: int):
    def run(docs: pa.Table) -> pa.Table:
        token, row = _tokens(docs.column("text"))
        keys, place = np.unique(token, return_inverse=True)
        train = ~docs.column("held_out").to_numpy()[row]
        return slices_by_range(docs.column("block")[0].as_py(), blocks, keys, np.bincount(place[train], minlength=len(keys)).astype(np.int64))

    return run


def _number_words(blocks: int):
    def find(keys, total):
        """How often each word occurs, and its number, 0 if it does not occur in training.

        The upper bits of a number are the word's frequency in eighths of a
        power of two; the rest is different for every word.
        """
        part = ((int(keys[0]) + 1) * blocks - 1) >> 64
        size = np.round(8 * np.log2(np.maximum(total, 1))).astype(np.uint64)
        number = (size << np.uint64(COUNTER)) | (np.arange(len(keys)) * blocks + part + 1).astype(np.uint64)
        return [total, np.where(total > 0, number, np.uint64(0))], np.array([(total > 0).sum()], dtype=np.int64)

    return find


def _rough(number: np.ndarray, words: int) -> np.ndarray:
    """A word's overall frequency as its number tells it, which is near enough for the test."""
    return (1 - UNSEEN) * 2 ** ((number >> np.uint64(COUNTER)) / 8) / words


def _level(chance: np.ndarray) -> np.ndarray:
    """How unlikely: in 256ths of a power of two."""
    return np.round(-256 * np.log2(np.maximum(chance, 2.0**-120))).astype(np.int16)


def _foretold(times, types, total, overall) -> np.ndarray:
    """Level of a next word that a context predicts from its other occurrences.

    The word follows ``times`` of the ``total`` occurrences, ``types`` different words follow in all.
    """
    shared = DISCOUNT * (types - (times == 1)) * overall
    return _level((np.maximum(times - 1 - DISCOUNT, 0) + shared) / np.maximum(total - 1, 1))


def _pairs(b: Block, length: int):
    """The open places, the distinct pairs of context and next word in order, and the pair of each place."""
    place = np.flatnonzero(b.open)
    context = np.full(len(place), length, dtype=np.uint64)
    for i in range(1, length + 1):
        context = mix(context * np.uint64(0xD6E8FEB86659FD93) + b.number[b.word[place - i]])
    number = b.number[b.word[place]]
    order = np.lexsort((number, context))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(context[order]) != 0) | (np.diff(number[order]) != 0)
    where = np.empty(len(order), dtype=np.int64)
    where[order] = np.cumsum(new) - 1
    first = order[new]
    return place, context[first], number[first], where


def _ask(b: Block, block: int, blocks: int, length: int) -> pa.Table:
    """The block, and its questions about contexts of this length."""
    place, context, number, where = _pairs(b, length)
    train = ~np.repeat(b.held_out, b.left)[place]
    level = np.zeros(len(context), dtype=np.int16)
    level[where] = b.level
    times = np.bincount(where[train], minlength=len(context)).astype(np.int64)
    return pa.concat_tables([b.row(block), slices_by_range(block, blocks, context, times, level, number)])


def _settle(b: Block, place: np.ndarray, chance: np.ndarray, level: np.ndarray, stays: np.ndarray) -> None:
    """Add the chances of places that do not stay open to the scores, and let go of texts without open places."""
    row = np.repeat(np.arange(len(b.left)), b.left)
    b.score += np.bincount(row[place[~stays]], np.log10(chance[~stays].astype(np.float64)), len(b.left))
    b.open = np.zeros(len(b.word), dtype=bool)
    b.open[place[stays]] = True
    b.chance, b.level = chance[stays], level[stays]
    going = np.bincount(row[b.open], minlength=len(b.left)) > 0
    b.word, b.seen, b.open = (a[going[row]] for a in (b.word, b.seen, b.open))
    b.left = np.where(going, b.left, 0)


def _begin(words: int, blocks: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            types = sum(int(np.frombuffer(a[0], np.int64)[0]) for a in answers.column("arrays").to_pylist())
            return pa.table([pa.array([OWN], pa.int32()), pa.array([-1], pa.int32()), pa.array([[str(types).encode()]], pa.list_(pa.binary()))], ["part", "block", "arrays"])
        token, row = _tokens(docs.column("text"))
        _, word = np.unique(token, return_inverse=True)
        count, number = read_answers(answers, [np.int64, np.uint64])
        n, seen = docs.num_rows, count[word]
        ids = docs.column("doc_id")
        length = np.bincount(row, minlength=n)
        b = Block(
            ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(), docs.column("held_out").to_numpy(), length,
            np.bincount(row[seen > 0], minlength=n), np.bincount(row, np.log10(seen + 1), n), np.zeros(n), length,
            number, count, word, seen, np.zeros(0), np.zeros(0), np.zeros(0),
        )
        chance = np.where(count > 0, (1 - UNSEEN) * count / max(words, 1), UNSEEN)[word]
        stays = np.zeros(len(word), dtype=bool)
        stays[1:] = (row[1:] == row[:-1]) & (seen[:-1] > 1)
        _settle(b, np.arange(len(word)), chance, _level(_rough(number, max(words, 1)))[word], stays)
        return _ask(b, docs.column("block")[0].as_py(), blocks, 1)

    return run


def _find_states(words: int):
    def find(context, times, level, number):
        """How often each next word occurs, and for states how many different ones and how many in all; 0 for others."""
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        size = np.diff(np.append(first, len(context)))
        total = np.repeat(np.add.reduceat(times, first), size)
        types = np.repeat(np.add.reduceat((times > 0).astype(np.int64), first), size)
        # Each occurrence predicted from the others, against the same by the shorter context.
        better = level.astype(np.int64) - _foretold(times, types, total, _rough(number, words))
        state = (np.repeat(np.add.reduceat(times * better, first), size) > 0) & (total > 1)
        return [times, np.where(state, types, 0), np.where(state, total, 0)], np.zeros(1)

    return find


def _extend(words: int, blocks: int, length: int):
    """Take the answers for contexts one word shorter than ``length``, and ask for those of that length."""

    def run(own: pa.Table, answers: pa.Table) -> pa.Table:
        b = Block.read(own.column("arrays")[0].as_py())
        block = own.column("block")[0].as_py()
        if not len(b.word):
            return b.row(block)
        place, _, number, where = _pairs(b, length - 1)
        times, types, total = (a[where] for a in read_answers(answers, [np.int64, np.int64, np.int64]))
        count = b.count[b.word[place]]
        overall = np.where(count > 0, (1 - UNSEEN) * count / words, UNSEEN)
        state = total > 0
        chance = np.where(state, (np.maximum(times - DISCOUNT, 0) + DISCOUNT * types * overall) / np.maximum(total, 1), b.chance).astype(np.float32)
        b.seen[place] = times
        begin = np.repeat(np.cumsum(b.left) - b.left, b.left)
        # The run before a place is the longer context; if it was counted just now, it tells how often that occurs.
        same = b.open[place - 1] & (b.seen[place - 1] == total)
        stays = (types > 1) & (place - begin[place] >= length) & (b.seen[place - 1] > 1) & ~same
        _settle(b, place, chance, _foretold(times, types, total, _rough(number[where], words)), stays)
        return _ask(b, block, blocks, length)

    return run


def _read_scores(batches):
    for batch in batches:
        for arrays in batch.column("arrays"):
            b = Block.read(arrays.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.doc_id, mask=~b.has_id), *map(pa.array, (b.held_out, b.n_tokens, b.n_known, b.counted, b.score))],
                ["doc_id", "held_out", "n_tokens", "n_known", "counted", "score"],
            )


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text, held_out)``, learning from those not held out.

    Columns: ``doc_id, held_out, n_tokens`` (words and the end), ``n_known``
    (tokens seen in training), ``train_tokens, base_score`` (log10 probability
    by add-one word frequencies) and ``score`` (log10 probability by the tree).
    A null text is an empty one; a null ``held_out`` counts as true. Ids are integers.
    """
    blocks = block_count(docs)
    held = F.coalesce("held_out", F.lit(True))
    words = docs.where(~held).agg(F.sum(word_count(F.col("text")) + 1)).first()[0] or 0
    place = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int")
    dealt = docs.select(place.alias("block"), F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"), "text")
    by_block = dealt.groupBy("block")
    counts = answer(by_block.applyInArrow(_ask_words(blocks), ASKED), [np.int64], _number_words(blocks))
    step, length = by_block.cogroup(counts.groupBy("block")).applyInArrow(_begin(words, blocks), ASKED), 1
    with scratch_tables() as scratch, scratch_tables() as before:
        step = scratch.table(step, "contexts")
        figures = step.where("block = -1").first()
        types = int(figures.arrays[0]) if figures else 0
        while not step.where(F.col("part") != OWN).select("part").isEmpty():
            length += 1
            found = answer(step.where(F.col("part") != OWN), [np.int64, np.int16, np.uint64], _find_states(words), pairs=True)
            own = step.where((F.col("part") == OWN) & (F.col("block") >= 0)).groupBy("block")
            longer = own.cogroup(found.where("block >= 0").groupBy("block")).applyInArrow(_extend(words, blocks, length), ASKED)
            scratch, before = before, scratch
            step = scratch.table(longer, "contexts")
            before.clear()
        scored = step.where((F.col("part") == OWN) & (F.col("block") >= 0)).mapInArrow(
            _read_scores, "doc_id long, held_out boolean, n_tokens long, n_known long, counted double, score double"
        )
        base = F.col("counted") - F.col("n_tokens") * float(np.log10(words + types + 1))
        result = scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(words).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
        return cut_lineage(result, "text-scores")
