"""From raw documents to training batches, stage by stage.

``STAGES`` lists the stages in order. Each function takes the session, the
documents that are left and the folder of the tables; its result is written as
Parquet and read again as the next one's documents. All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.llm.minhash_dedup import link_documents
from clickgraph.llm.mixing import mix_sources, word_count
from clickgraph.llm.packing import pack_documents
from clickgraph.llm.quality import resample_documents
from clickgraph.llm.substring_dedup import remove_repeats
from clickgraph.session import cut_lineage
from clickgraph.sources.readers import table_path


def _named(docs: DataFrame) -> DataFrame:
    """Each document as one struct ``row``, so that no column of its own meets those of a stage, with its ``id`` and ``form``, a hash of its text."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("form"))


def _columns(docs: DataFrame, **replaced: Column) -> list[Column]:
    """The columns of ``docs`` again, out of ``row``, but for those ``replaced``."""
    return [replaced.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "quality")
    chosen = resample_documents(docs.select("doc_id", "text"), labels)
    lost = chosen.where("not kept").select(F.col("doc_id").alias("lost_id"), F.col("form").alias("lost_form")).distinct()
    return _named(docs).join(lost, F.col("id").eqNullSafe(F.col("lost_id")) & (F.col("form") == F.col("lost_form")), "left_anti").select(*_columns(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, or any if none has one.

    Documents are told apart by id and text together: different texts under one
    id, or without an id, are judged each on its own. Of rows that repeat both,
    one stays.
    """
    key = F.xxhash64("doc_id", "text")
    linked = link_documents(docs.select(key.alias("doc_id"), "text"), percent=80)
    ids = docs.select(key.alias("key"), "doc_id").distinct()
    groups = ids.join(linked.select(F.col("doc_id").alias("key"), "component_id").distinct(), "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.key")
    named = _named(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    return named.join(kept, "key", "left_semi").dropDuplicates(["key", "id", "form"]).select(*_columns(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of 20 words or more that stand earlier; documents of which nothing is left go."""
    cleaned = remove_repeats(docs.select("doc_id", "text")).where("n_removed > 0")
    changed = cleaned.select(F.col("doc_id").alias("old_id"), F.col("form").alias("old_form"), F.col("kept").alias("left_over")).distinct()
    joined = _named(docs).join(changed, F.col("id").eqNullSafe(F.col("old_id")) & (F.col("form") == F.col("old_form")), "left")
    unchanged = F.col("old_form").isNull()
    replaced = {"text": F.when(unchanged, F.col("row.text")).otherwise(F.col("left_over"))}
    if "n_chars" in docs.columns:
        replaced["n_chars"] = F.when(unchanged, F.col("row.n_chars")).otherwise(F.length("left_over").cast(dict(docs.dtypes)["n_chars"]))
    return joined.where(unchanged | (F.col("left_over") != "")).select(*_columns(docs, **replaced))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in the shares of the mix; those taken more than once repeat."""
    return mix_sources(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their number of words, and the length bucket, batch and slot each fills."""
    length = "n_words"
    while length in docs.columns:
        length = f"{length}_packed"
    return pack_documents(docs.withColumn(length, word_count(F.col("text"))), length=length)


STAGES = [
    ("quality classifier", keep_good_text),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
