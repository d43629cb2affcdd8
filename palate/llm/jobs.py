"""Jobs that run each corpus operator on a full table with its production settings.

Jobs return hashes of rewritten text. Call the operators directly to get the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from palate.llm.chat import format_chats
from palate.llm.decontamination import find_contamination
from palate.llm.embedding_dedup import group_similar_vectors
from palate.llm.line_dedup import drop_common_lines
from palate.llm.mixing import mix_sources, compute_sampling_rates
from palate.llm.pitman_yor import score_documents
from palate.llm.sharding import assign_shards, rendezvous_shard
from palate.llm.simhash import group_near_duplicates
from palate.llm.suffix_dedup import remove_repeats
from palate.llm.toxicity import ToxicityModel
from palate.sources.tables import read_table

SHARD_WEIGHTS = (1.0,) * 40


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents", "doc_id", "text")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds`` hash-based folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 2


def fit_toxicity(docs: DataFrame, source: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, holding out a quarter of the labels for evaluation."""
    labels = read_table(docs.sparkSession, source, "labels", "doc_id", "toxic")
    return ToxicityModel.fit(docs, labels.filter(~held_out(4)))


def score_fluency(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a Pitman-Yor trigram model trained on six sevenths of them."""
    scores = score_documents(_read_documents(spark, source), learn_from=~held_out(7))
    return scores.select("doc_id", held_out(7).alias("held_out"), *scores.columns[1:])


def render_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Render logged conversations as ChatML, skipping any that are a prefix of another."""
    turns = read_table(
        spark, source, "conversations", "conv_id", "turn", "role", "text"
    )
    return format_chats(turns)


def group_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group documents transitively linked by a SimHash Hamming distance of at most 3."""
    groups = group_near_duplicates(
        _read_documents(spark, source), shingle=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def mix_documents(spark: SparkSession, source: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, source, "documents")
    return mix_sources(docs, compute_sampling_rates(docs, temperature=2.0, epochs=1.0))


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    benchmark = read_table(spark, source, "benchmark", "item_id", "text")
    return find_contamination(
        _read_documents(spark, source), benchmark, window=10, slop=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join(col("items").cast("array<string>"), ","), 256).alias(
            "items_sha256"
        ),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 40 shards by key, and report their assignment if a shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = _read_documents(spark, source).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records, "doc_id", SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_resize
    )


def group_similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings transitively linked by a cosine similarity of at least 0.9."""
    embeddings = read_table(spark, source, "embeddings", "vec_id", "embedding")
    return group_similar_vectors(embeddings, threshold=0.9)


def remove_common_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping them only in the last."""
    cleaned = drop_common_lines(
        _read_documents(spark, source), min_length=20, min_documents=3
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents for toxicity, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, source)
    scores = fit_toxicity(docs, source).score(docs, threshold=0.3)
    predicted = col("rejected").cast("int").alias("predicted")
    return scores.select("doc_id", held_out(4).alias("held_out"), "score", predicted)


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove every 100-byte substring that also occurs at an earlier position in the corpus."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(_read_documents(spark, source), length=100).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
