"""The operators applied to whole tables of a folder.

Each function takes a session and the folder of the tables, and returns one
row per document, vector or conversation with the figures named in its
docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, delete_at_exit, new_path
from ..sources.readers import table_path
from .embedding_dedup import link_embeddings
from .minhash_dedup import link_documents
from .mixing import place_documents, word_count
from .neighbours import nearest_vectors
from .packing import pack_documents
from .quality import resample_documents
from .secret_scan import SecretLedger, count_spans, find_secrets, written_spans
from .substring_dedup import remove_repeats
from .suffix_model import score_texts
from .toxicity import fit_toxicity, fold, score_toxicity
from .whitening import whitened_coordinates


def _read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    docs = _read(spark, folder, "documents", "doc_id", "source", "text")
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "sizes")
    return place_documents(sizes).select("doc_id", "source", "size", "source_size", "target", "taken", "shards")


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The length bucket and batch of every document, with lengths in words."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    sizes = cut_lineage(docs.select("doc_id", word_count(docs["text"]).alias("n_words")), "sizes")
    return pack_documents(sizes, length="n_words")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector, how many others have a cosine of 0.9 or more with it, and its group."""
    return link_embeddings(_read(spark, folder, "embeddings", "vec_id", "embedding"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents (five-word runs, similarity 0.85) each document is in."""
    return link_documents(_read(spark, folder, "documents", "doc_id", "text"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of 20 words that start earlier in the corpus."""
    cleaned = remove_repeats(_read(spark, folder, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = _read(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def resampled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents importance resampling towards texts labelled good keeps, and their log weights."""
    labels = _read(spark, folder, "labels", "doc_id", "quality")
    return resample_documents(_read(spark, folder, "documents", "doc_id", "text"), labels).select("doc_id", "weight", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fifth."""
    docs = _read(spark, folder, "documents", "doc_id", "text").withColumn("held_out", fold(F.col("doc_id"), 5).eqNullSafe(F.lit(0)))
    model = fit_toxicity(docs.where("not held_out"), _read(spark, folder, "labels", "doc_id", "toxic"))
    scores = score_toxicity(docs, model, "doc_id", "held_out")
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document by a suffix tree learned from six sevenths of them."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    return score_texts(docs.withColumn("held_out", fold(F.col("doc_id"), 7).eqNullSafe(F.lit(2))))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinates of every vector along the 32 strongest principal components, each with variance 1."""
    rows = whitened_coordinates(_read(spark, folder, "embeddings", "vec_id", "embedding"), most=32)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens, by a ledger that starts empty.

    ``base_sha256`` digests the spans of the three general rules; ``spans``
    lists those of all rules.
    """
    path = new_path(spark, "secret-ledger")
    found = find_secrets(_read(spark, folder, "documents", "doc_id", "text"), SecretLedger(spark, path))
    delete_at_exit(spark, path)
    counts = [count_spans(F.col("spans"), name).alias(f"n_{name}") for name in ("assign", "access", "hex")]
    digest = F.sha2(written_spans(F.col("spans"), "assign", "access", "hex"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), written_spans(F.col("spans")).alias("spans"))
