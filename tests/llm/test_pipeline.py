"""The stages of the corpus pipeline on odd rows. All texts and labels are made up for the tests."""

import random

import pytest
from clickgraph.session import new_path

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, source string, n_chars int, _id string, id string, form string, row int, key string, n_words string, kept int"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", len(t or ""), "x", "y", "z", 1, "k", "n", 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark):
    path = new_path(spark, "labels")
    spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(20)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def texts(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_near_copies_by_id_and_text(spark, folder):
    one, two, three, four = (words(i) for i in range(4))
    near = one + " end"
    rows = [(5, one), (2, near), (2, two), (3, three), (3, three), (None, four), (None, four + " end"), (None, two), (8, None), (9, ""), (None, None)]
    kept = texts(cp.keep_one_of_near_copies(spark, docs(spark, rows), folder))
    unnamed = [t for i, t in kept if i is None and t]
    assert len(unnamed) == 1 and unnamed[0] in (four, four + " end")
    assert [x for x in kept if x[0] is not None] == sorted([(2, near), (2, two), (3, three), (8, None), (9, "")], key=str)
    assert (None, None) in kept


def test_repeated_passages_by_id_and_text(spark, folder):
    passage, tail = words(10, 30), words(11, 25)
    rows = [(1, passage), (2, f"own {passage} words"), (2, tail), (3, passage), (None, f"{tail} more"), (4, None)]
    got = cp.drop_repeated_passages(spark, docs(spark, rows), folder)
    assert texts(got) == sorted([(1, passage), (2, "own words"), (2, tail), (None, "more"), (4, None)], key=str)
    assert all(r.n_chars == len(r.text or "") for r in got.collect())


def test_columns_stay_as_they_are(spark, folder):
    frame = docs(spark, [(i, words(i % 15)) for i in range(30)] + [(None, None)])
    empty = frame.limit(0)
    for _, stage in cp.STAGES[:-1]:
        got = stage(spark, frame, folder)
        assert got.columns == frame.columns and {tuple(r)[4:] for r in got.collect()} == {("x", "y", "z", 1, "k", "n", 7)}
        assert stage(spark, empty, folder).count() == 0
    packed = cp.pack_batches(spark, frame, folder)
    assert packed.count() == 31 and {r.n_words for r in packed.collect()} == {"n"}
    assert cp.pack_batches(spark, empty, folder).count() == 0
