"""Term counts and TF-IDF, using a fitted vocabulary or feature hashing.

Fitting is a single aggregation that keeps a fixed number of terms. Transforming is a projection
with Spark ML's transformers, so the corpus itself is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    log,
    row_number,
    sort_array,
)

from palate.functions.vectors import stored_entries, stored_indices
from palate.sources.artifacts import read_artifact, write_artifact
from palate.sources.workspace import checkpoint


def term_statistics(df: DataFrame, tokens: str, *group_cols: str) -> DataFrame:
    """Count each ``term``'s ``occurrences`` and ``documents`` in one pass. Supports streaming.

    The row with a null ``term`` holds the total document count, including documents with no tokens.
    """
    sorted_df = df.select(*group_cols, sort_array(tokens).alias("ordered"))
    # The shifted array is one element longer, so zipping gives each document exactly one null term.
    adjacent_pairs = arrays_zip("ordered", array_prepend("ordered", lit(None)))
    is_duplicate = coalesce(col("term") == col("previous"), lit(False))
    return (
        sorted_df.select(*group_cols, inline(adjacent_pairs).alias("term", "previous"))
        .groupBy(*group_cols, "term")
        .agg(
            count("*").alias("occurrences"), count_if(~is_duplicate).alias("documents")
        )
    )


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Return the smoothed IDF, ``ln((num_docs + 1) / (doc_freq + 1))``."""
    return log((num_docs + 1) / (doc_freq + 1))


def _compute_top_terms(
    df: DataFrame, tokens: str, size: int, min_doc_freq: int = 1
) -> pa.Table:
    is_total = col("term").isNull()
    ranked = (
        term_statistics(df, tokens)
        .filter(is_total | (col("documents") >= min_doc_freq))
        .orderBy(is_total.desc(), desc("occurrences"), "term")
        .limit(size + 1)
        .toArrow()
    )
    doc_counts = ranked["documents"].to_numpy()
    idf = np.log((doc_counts[:1] + 1) / (doc_counts[1:] + 1))
    return ranked.slice(1).append_column("idf", pa.array(idf))


def tf_idf(df: DataFrame, counts: str, out: str, idf: np.ndarray) -> DataFrame:
    """Scale term count vectors by their IDF weights, without normalisation."""
    return ElementwiseProduct(scalingVec=idf, inputCol=counts, outputCol=out).transform(
        df
    )


def hashing_tf(
    df: DataFrame, tokens: str, out: str, num_buckets: int = 4000
) -> DataFrame:
    """Count tokens per MurmurHash3 bucket. No fitting is required."""
    return HashingTF(numFeatures=num_buckets, inputCol=tokens, outputCol=out).transform(
        df
    )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms: ``term``, ``occurrences``, ``documents``, ``idf`` and ``slot``."""

    terms: pa.Table

    @classmethod
    def fit(
        cls, df: DataFrame, tokens: str, size: int = 4000, min_doc_freq: int = 1
    ) -> Vocabulary:
        """Keep the ``size`` most frequent terms that appear in at least ``min_doc_freq`` documents.

        Ties are broken by code point order; in ``CountVectorizer.fit`` they depend on partitioning.
        """
        terms = _compute_top_terms(df, tokens, size, min_doc_freq)
        return cls(
            terms.append_column("slot", pa.array(range(terms.num_rows), pa.int32()))
        )

    @property
    def width(self) -> int:
        return self.terms.num_rows

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # Spark has no zero-length vectors, so an empty vocabulary uses a dummy term that never occurs.
        return CountVectorizerModel.from_vocabulary(
            self.terms["term"].to_pylist() or [" "], ""
        )

    def count_vectorize(
        self, df: DataFrame, tokens: str, out: str, min_count: int = 1
    ) -> DataFrame:
        """Add each row's sparse vector of term counts, omitting counts below ``min_count``."""
        vectorizer = (
            self._counter.copy()
            .setInputCol(tokens)
            .setOutputCol(out)
            .setMinTF(min_count)
        )
        return vectorizer.transform(df)

    def transform(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        """Add each row's sparse TF-IDF vector. Out-of-vocabulary tokens are ignored."""
        counts_df = self.count_vectorize(df, tokens, "_counts")
        return tf_idf(counts_df, "_counts", out, self.terms["idf"].to_numpy()).drop(
            "_counts"
        )

    def entries(
        self, df: DataFrame, key: str, tokens: str, min_count: int = 1
    ) -> DataFrame:
        """Return TF-IDF in long format: ``key``, ``slot``, ``occurrences``, ``term`` and ``weight``."""
        counts_df = self.count_vectorize(df, tokens, "_counts", min_count)
        return _explode_term_counts(
            counts_df, key, self.terms.select(["slot", "term", "idf"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_artifact(spark, self.terms, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        return cls(read_artifact(spark, path, "slot"))


@dataclass(frozen=True)
class HashedTerms:
    """IDF weights per hash bucket: ``slot`` and ``idf``. Buckets unseen in fitting have weight 0."""

    buckets: pa.Table

    @classmethod
    def fit(cls, df: DataFrame, tokens: str, size: int = 4000) -> HashedTerms:
        hashed_df = hashing_tf(df, tokens, "_counts", size)
        bucket_stats = _compute_top_terms(
            hashed_df.select(stored_indices(col("_counts")).alias("slots")),
            "slots",
            size,
        )
        idf = np.zeros(size)
        idf[bucket_stats["term"].to_numpy()] = bucket_stats["idf"].to_numpy()
        return cls(pa.table({"slot": pa.array(range(size), pa.int32()), "idf": idf}))

    @property
    def width(self) -> int:
        return self.buckets.num_rows

    def transform(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        """Add each row's sparse TF-IDF vector."""
        counts_df = hashing_tf(df, tokens, "_counts", self.width)
        return tf_idf(counts_df, "_counts", out, self.buckets["idf"].to_numpy()).drop(
            "_counts"
        )

    def entries(self, df: DataFrame, key: str, tokens: str) -> DataFrame:
        """Return TF-IDF in long format: ``key``, ``slot``, ``occurrences`` and ``weight``."""
        return _explode_term_counts(
            hashing_tf(df, tokens, "_counts", self.width), key, self.buckets
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_artifact(spark, self.buckets, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HashedTerms:
        return cls(read_artifact(spark, path, "slot"))


def _explode_term_counts(
    counts_df: DataFrame, key: str, idf_table: pa.Table
) -> DataFrame:
    return (
        counts_df.select(key, inline(stored_entries(col("_counts"))))
        .join(broadcast(counts_df.sparkSession.createDataFrame(idf_table)), "slot")
        .withColumns(
            {
                "occurrences": col("value").cast("int"),
                "weight": col("value") * col("idf"),
            }
        )
        .drop("value", "idf")
    )


def top_terms_per_class(
    df: DataFrame, tokens: str, label: str, n: int = 20
) -> DataFrame:
    """Return each class's top ``n`` terms by ``mean_weight`` (TF-IDF), with a 1-based ``term_rank``.

    The vocabulary size is unbounded. Spark applies the rank filter within each task before the
    final shuffle, so no task receives all terms of a class.
    """
    term_stats = checkpoint(term_statistics(df, tokens, label))
    class_counts = term_stats.filter(col("term").isNull()).select(
        label, col("documents").alias("class_rows")
    )
    idf = inverse_document_frequency(
        F.sum("documents").over(Window.partitionBy("term")),
        class_counts.agg(F.sum("class_rows")).scalar(),
    )
    rank_window = Window.partitionBy(label).orderBy(desc("weight"), "term")
    mean_weight = col("weight") / col("class_rows")
    return (
        term_stats.filter(col("term").isNotNull())
        .withColumn("weight", col("occurrences") * idf)
        .withColumn("term_rank", row_number().over(rank_window))
        .filter(col("term_rank") <= n)
        .join(class_counts, label)
        .select(label, "term_rank", "term", mean_weight.alias("mean_weight"))
    )
