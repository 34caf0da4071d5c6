"""Remove passages that already stand earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. A word goes if it
lies in a window whose words also start earlier: in a document with a smaller
id, or further up in the same one. Words are compared exactly.

Every window is named by its minimiser, the least hash among its runs of
``RUN`` words. Neighbouring windows mostly share theirs, so they travel as one
packed string, a super-k-mer, to the place of that minimiser, where all equal
windows meet:

1. Super-k-mers are listed without their text. A minimiser that occurs once in
   the corpus proves its windows unique; that settles most of the text.
2. The others are packed. Of equal strings in one task only the first travels
   on, the rest repeat it and are marked at once, so a passage that stands in
   a third of all documents travels once per task.
3. Per minimiser, the windows of the strings are sorted out exactly.

Where a common passage meets the text around it, the strings differ in every
document but share their minimiser. Strings of a minimiser with more than
``MOST_STRINGS`` are therefore cut into windows before they travel, and each
window goes to a place of its own, again once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import run_hashes, slices, split_words, word_hashes

WINDOW = 20
RUN = 6
MOST_STRINGS = 10_000
# A document is named by its id and a hash of its text, as ids may repeat.
NAME = ["doc_id", "form"]
# A span of windows: the document, the first word and the number of windows.
PLACE = [("doc_id", pa.int64()), ("form", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]
SPAN = "doc_id long, form long, start int, windows int"


def super_kmers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, number of windows and minimiser of every super-k-mer,
    and whether it may hold equal windows itself."""
    words = split_words(texts)
    hashes = least = run_hashes(word_hashes(words), RUN)
    reach, span = WINDOW - RUN + 1, 1
    while span < reach:  # the least of 1, 2, 4, ... runs, then of all runs of a window
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(texts)), count)[: len(least)]
    start = np.arange(len(least)) - words.first[row]
    whole = np.flatnonzero(start + WINDOW <= count[row])
    row, start, least = row[whole], start[whole], least[whole]
    # Equal windows in one super-k-mer need its minimiser at two places.
    places = np.zeros(len(whole), dtype=np.int8)
    for i in range(reach):
        places += hashes[whole + i] == least
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (least[1:] != least[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(row)))
    inner = (windows > reach) | (np.maximum.reduceat(places, first) > 1 if len(first) else False)
    return row[first], start[first], windows, least[first], inner


def _list_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per minimiser of each slice of text: its first super-k-mer, the others as ``more``,
    and whether it is ``repeated`` in the slice."""
    for batch in batches:
        texts = batch.column("text")
        for begin, end in slices(texts):
            row, start, windows, key, inner = super_kmers(texts.slice(begin, end - begin))
            order = np.argsort(key, kind="stable")
            new = np.ones(len(key), dtype=bool)
            new[1:] = np.diff(key[order]) != 0
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(key)))
            rows = pa.array(row[order] + begin)
            place = [batch.column("doc_id").take(rows), batch.column("form").take(rows), pa.array(start[order].astype(np.int32)), pa.array(windows[order].astype(np.int32))]
            names = [name for name, _ in PLACE]
            others = pa.StructArray.from_arrays([a.filter(pa.array(~new)) for a in place], names)
            ends = np.concatenate([[0], np.cumsum(count - 1)]).astype(np.int32)
            # A null where there are no others.
            more = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(count == 1, False)), others)
            again = (count > 1) | (np.logical_or.reduceat(inner[order], first) if len(first) else False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[order][first].view(np.int64)), *(a.take(pa.array(first)) for a in place), more, pa.array(again)],
                ["key", *names, "more", "repeated"],
            )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of super-k-mers as strings; those that repeat one of this task come without."""
    seen: dict[bytes, tuple[int, int]] = {}
    for batch in batches:
        out: list[tuple] = []
        for doc, form, text, spans in zip(*(batch.column(c) for c in ("doc_id", "form", "text", "spans"))):
            doc, words = doc.as_py(), text.as_py().encode().split()
            for span in spans.as_py():
                start, windows, aside = span["start"], span["windows"], 0
                if span["cut"]:
                    out.extend(_cut(span["key"], words, doc, form.as_py(), start, windows, seen))
                    continue
                string = b" ".join(words[start : start + windows + WINDOW - 1])
                if seen.get(string, (doc, start)) < (doc, start):
                    string, aside = None, start + 1
                else:
                    seen[string] = (doc, start)
                out.append((span["key"], aside, doc, form.as_py(), start, windows, string))
        yield _batch(out, [("key", pa.int64()), ("aside", pa.int32()), *PLACE, ("string", pa.binary())])


def _cut(span_key: int, words: list[bytes], doc: int, form: int, start: int, windows: int, seen: dict[bytes, tuple[int, int]]) -> Iterator[tuple]:
    """The windows of a super-k-mer, each keyed by its own words; runs of those that repeat one of this task come without."""
    later = []
    for i in range(start, start + windows):
        window = b" ".join(words[i : i + WINDOW])
        if seen.get(window, (doc, i)) < (doc, i):
            later.append(i)
        else:
            seen[window] = (doc, i)
            key = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little", signed=True)
            yield key, 0, doc, form, i, 1, window
    for first, count in _runs(later):
        yield span_key, first + 1, doc, form, first, count, None


def _runs(places: list[int]) -> Iterator[tuple[int, int]]:
    """First place and length of every run of consecutive places."""
    for _, run in groupby(enumerate(places), key=lambda x: x[1] - x[0]):
        run = [i for _, i in run]
        yield run[0], len(run)


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each minimiser that start earlier elsewhere, as spans of windows."""

    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("key", "aside", *(name for name, _ in PLACE), "string")))

    out: list[tuple] = []
    for _, group in groupby(rows(), key=lambda r: r[:2]):
        strings = [r[2:] for r in group]
        if strings[0][-1] is None:
            out.extend(r[:-1] for r in strings)
        else:
            out.extend(_repeats(strings))
        if len(out) > 10_000:
            yield _batch(out, PLACE)
            out = []
    yield _batch(out, PLACE)


def _repeats(strings: list[tuple]) -> Iterator[tuple]:
    """Spans of windows for which an equal one starts earlier."""
    first: dict[bytes, tuple[int, int]] = {}
    cut = []
    for doc, _, start, windows, string in strings:
        words = string.split()
        cut.append([b" ".join(words[i : i + WINDOW]) for i in range(windows)])
        for i, window in enumerate(cut[-1]):
            first[window] = min(first.get(window, (doc, start + i)), (doc, start + i))
    for (doc, form, start, _, _), windows in zip(strings, cut):
        later = [i for i, window in enumerate(windows) if first[window] < (doc, start + i)]
        for i, count in _runs(later):
            yield doc, form, start + i, count


def _batch(rows: list[tuple], columns: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, (_, t) in zip(values, columns)], [name for name, _ in columns])


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text: all its text where nothing goes, else the kept words joined by spaces."""
    for batch in batches:
        total, removed, kept, digest = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, spans = text.as_py(), spans.as_py()
            words = (text or "").encode().split()
            total.append(len(words))
            if spans:
                gone = np.zeros(len(words) + 1, dtype=np.int32)
                for span in spans:
                    gone[span["start"]] += 1
                    gone[span["start"] + span["windows"] + WINDOW - 1] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            string = b" ".join(words)
            removed.append(total[-1] - len(words))
            kept.append(string.decode() if removed[-1] else text)
            digest.append(hashlib.sha256(string).hexdigest())
        arrays = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digest, pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("form"), *arrays], [*NAME, "n_words", "n_removed", "kept", "kept_sha256"])


def _packed_strings(named: DataFrame) -> DataFrame:
    """The strings that may hold repeated windows; those with the same ``key`` and ``aside`` must meet."""
    listed = named.where("text is not null").mapInArrow(_list_super_kmers, f"key long, {SPAN}, more array<struct<{SPAN}>>, repeated boolean")
    same = Window.partitionBy("key")
    strings = F.sum(1 + F.coalesce(F.array_size("more"), F.lit(0))).over(same)
    open_spans = (
        listed.select("*", F.count("*").over(same).alias("_n"), F.max("repeated").over(same).alias("_again"), (strings > MOST_STRINGS).alias("cut"))
        .where("_n > 1 or _again")
        .selectExpr("key", "cut", "inline(concat(array(struct(doc_id, form, start, windows)), coalesce(more, array())))")
    )
    # Merge joins, so that both passes over the texts read the same shuffle of them at every size.
    return named.join(_by_document(open_spans, "key", "cut").hint("merge"), NAME).mapInArrow(_pack, f"key long, aside int, {SPAN}, string binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: ``doc_id, form, n_words, n_removed, kept, kept_sha256``.

    ``kept`` is the text without its repeated passages: unchanged if nothing
    goes, else the words that stay, joined by one space; ``kept_sha256`` is
    the digest of the kept words joined by one space in either case. A null
    text has no words and stays null. Rows that share an id and a text are one
    document, and rows without an id one with the largest id.
    """
    largest = F.lit((1 << 63) - 1)
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), largest).alias("doc_id"), F.xxhash64("text").alias("form"), "text")
    repeats = _packed_strings(named).repartition("key", "aside").sortWithinPartitions("key", "aside").mapInArrow(_sort_out, SPAN)
    kept = named.join(_by_document(repeats).hint("merge"), NAME, "left").mapInArrow(
        _keep, "doc_id long, form long, n_words long, n_removed long, kept string, kept_sha256 string"
    )
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != largest, F.col("doc_id")))


def _by_document(spans: DataFrame, *more: str) -> DataFrame:
    return spans.groupBy(*NAME).agg(F.collect_set(F.struct("start", "windows", *more)).alias("spans"))
