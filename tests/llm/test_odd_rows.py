"""Classifiers, mixing and packing on odd rows and empty tables. All texts and labels are made up for the tests."""

import random

from clickgraph.llm.mixing import mix_sources
from clickgraph.llm.packing import pack_documents
from clickgraph.llm.quality import resample_documents
from clickgraph.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity

DOCS = "doc_id long, text string, toxic string, draw int, source string, bucket string"


def made_up_docs(spark):
    """Documents of which each third has a made-up insult; columns whose names clash with inner ones; odd rows."""
    rng = random.Random(5)
    words = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(150):
        text = [rng.choice(words) for _ in range(rng.randint(5, 40))]
        if i % 3 == 0:
            text[rng.randrange(len(text))] = "Zorgface"
        rows.append((i, " ".join(text), "x", i, "a", "b"))
    rows += [(200, None, None, None, None, None), (201, "", "", 0, "", ""), (None, "no id", "x", 1, "a", "b"), (3, rows[3][1], "x", 3, "a", "b")]
    return spark.createDataFrame(rows, DOCS)


def made_up_labels(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(100)] + [(3, 0), (4, 7), (5, None), (None, 1), (999, 1), (200, 0)]
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_toxicity_of_texts_not_learned_from(spark):
    docs = made_up_docs(spark)
    model = fit_toxicity(docs, made_up_labels(spark))
    rows = score_toxicity(docs, model, "doc_id").collect()
    assert len(rows) == 154 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and 100 <= r.doc_id < 150]
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held_out)
    assert len({r.score for r in rows if r.doc_id in (200, 201)}) == 1


def test_labelled_sample_is_bounded(spark):
    docs, labels = made_up_docs(spark), made_up_labels(spark)
    some = [r.toxic for r in labelled_sample(docs, labels, most=10).collect()]
    assert sorted(some) == [0] * 10 + [1] * 10
    every = [r.toxic for r in labelled_sample(docs, labels).collect()]
    assert (every.count(1), every.count(0)) == (34, 67)


def test_empty_tables(spark):
    docs, labels = made_up_docs(spark), made_up_labels(spark)
    none = docs.limit(0)
    model = fit_toxicity(none, labels)
    assert score_toxicity(none, model, "doc_id").count() == 0
    assert {r.score for r in score_toxicity(docs, model, "doc_id").collect()} == {0.5}
    assert resample_documents(none, labels.withColumnRenamed("toxic", "quality")).count() == 0
    assert mix_sources(none).count() == 0
    assert pack_documents(none, length="draw").count() == 0


def test_without_good_labels_all_documents_stay(spark):
    docs = made_up_docs(spark)
    rows = resample_documents(docs, spark.createDataFrame([(1, 0), (None, 1)], "doc_id long, quality int")).collect()
    assert len(rows) == 154 and all(r.kept for r in rows)


def test_one_good_label_tells_good_from_bad(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{'good' if i % 2 else 'bad'}{rng.randrange(20)}" for _ in range(40))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)] + [(i, 0) for i in range(0, 40, 2)], "doc_id long, quality int")
    for seed in range(3):
        kept = [r.doc_id % 2 for r in resample_documents(docs, labels, seed).collect() if r.kept]
        # The bound comes from twenty bad texts, which a few of the others may exceed.
        assert kept.count(1) >= 27 and kept.count(0) <= 3


def test_packing_replaces_columns_of_its_own_names(spark):
    packed = pack_documents(made_up_docs(spark), length="draw")
    assert packed.columns == ["doc_id", "text", "toxic", "draw", "source", "bucket", "width", "batch", "slot"]
    assert dict(packed.dtypes)["bucket"] == "int" and packed.count() == 154
