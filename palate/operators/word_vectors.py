"""Train skip-gram word vectors and average them per document.

Every word that meets the minimum count is trained on the full corpus, with the same number of
passes regardless of corpus size. Training uses Spark ML's ``Word2Vec``, or ``skip_gram`` for large
corpora. Both send the model to every task, so its size is checked first, and an oversized model
raises an error rather than being truncated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, octet_length

from palate.errors import SizeLimitExceededError
from palate.operators.skip_gram import WINDOW, train_in_batches
from palate.operators.sparse_rows import (
    matrix_to_lists,
    lists_to_matrix,
    tokens_to_indices,
    multiply,
)
from palate.settings import SEED
from palate.sources.artifacts import read_manifest, write_manifest
from palate.sources.workspace import checkpoint, temporary_checkpoints

# Enough for about 900,000 words with 100 dimensions.
MAX_MODEL_BYTES = 1 << 30

# Training stores each word's hierarchical softmax path in addition to its text and two float vectors.
_PATH_BYTES = 400

# Each task trains on one partition, and the results are averaged after each pass. Averaging
# shuffles every vector that each task updated, so past ``max_tasks`` the partitions grow instead.
_WORDS_PER_TASK = 250_000

# Spark ML takes one gradient step per word pair. Corpora with more tokens are trained in batches.
_MAX_WORDS_PAIR_BY_PAIR = 3_000_000


def _validate_size_and_count_tokens(
    words: DataFrame, width: int, max_bytes: int
) -> int:
    """Check that the model fits in ``max_bytes`` and return the total occurrences of ``words``."""
    word_bytes = octet_length("word").cast("long") + (8 * width + _PATH_BYTES)
    token_count, model_bytes = words.agg(
        F.sum("occurrences"), F.sum(word_bytes)
    ).first()
    if (model_bytes or 0) > max_bytes:
        raise SizeLimitExceededError(
            f"the word vectors would take {model_bytes} bytes, over {max_bytes}; "
            "raise min_word_occurrences or lower word_vector_size"
        )
    return token_count or 0


def _fit_in_batches(
    sentences: DataFrame,
    counts: DataFrame,
    size: int,
    passes: int,
    seed: int,
    num_tasks: int,
) -> DataFrame:
    """Train in batches and return a ``word`` and ``vector`` for each row of ``counts``."""
    spark = sentences.sparkSession
    vocab = counts.toArrow().sort_by("word")
    words_broadcast = spark.sparkContext.broadcast(vocab["word"])

    @arrow_udf("array<int>")
    def encode(token_lists: pa.Array) -> pa.Array:
        return tokens_to_indices(token_lists, words_broadcast.value)

    with temporary_checkpoints():
        encoded_df = checkpoint(
            sentences.dropna().select(encode("tokens")).repartition(num_tasks)
        )
        vectors = train_in_batches(
            encoded_df, vocab["occurrences"].to_numpy(), size, passes, seed
        )
    return spark.createDataFrame(
        pa.table({"word": vocab["word"], "vector": matrix_to_lists(vectors)})
    )


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of ``word``, ``occurrences`` and ``vector`` (``width`` values each)."""

    table: DataFrame
    width: int
    max_bytes: int = MAX_MODEL_BYTES

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        tokens: str,
        size: int = 100,
        min_occurrences: int = 5,
        passes: int = 5,
        seed: int = SEED,
        max_bytes: int = MAX_MODEL_BYTES,
        max_tasks: int = 12,
    ) -> WordVectors:
        """Train a vector for every word that occurs at least ``min_occurrences`` times.

        ``df`` is scanned several times, so it should be a materialized table or a checkpoint. Each
        pass shuffles at most ``max_tasks`` copies of the model, regardless of corpus size.

        Raises:
            SizeLimitExceededError: The model would exceed ``max_bytes``.
        """
        sentences = df.select(col(tokens).alias("tokens"))
        counts = checkpoint(
            sentences.select(explode("tokens").alias("word"))
            .groupBy("word")
            .agg(count("*").alias("occurrences"))
            .filter(col("occurrences") >= min_occurrences)
        )
        token_count = _validate_size_and_count_tokens(counts, size, max_bytes)
        if not token_count:
            return cls(counts.withColumn("vector", lit([0.0] * size)), size, max_bytes)
        num_tasks = min(math.ceil(token_count / _WORDS_PER_TASK), max_tasks)
        if token_count > _MAX_WORDS_PAIR_BY_PAIR:
            vectors = _fit_in_batches(sentences, counts, size, passes, seed, num_tasks)
        else:
            word2vec = Word2Vec(
                vectorSize=size,
                minCount=min_occurrences,
                windowSize=WINDOW,
                maxSentenceLength=2**31 - 1,
                numPartitions=num_tasks,
                maxIter=passes,
                seed=seed,
                inputCol="tokens",
            )
            vectors = word2vec.fit(sentences).getVectors()
            vectors = vectors.withColumn("vector", vector_to_array(col("vector")))
        return cls(checkpoint(counts.join(vectors, "word")), size, max_bytes)

    @cached_property
    def _broadcast(self) -> Broadcast:
        _validate_size_and_count_tokens(self.table, self.width, self.max_bytes)
        vocab = self.table.select("word", "vector").toArrow()
        matrix = lists_to_matrix(vocab["vector"].combine_chunks(), self.width)
        return self.table.sparkSession.sparkContext.broadcast((vocab["word"], matrix))

    def average(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        """Add the in-vocabulary token count as ``known_count`` and the mean word vector as ``out``.

        Out-of-vocabulary tokens add nothing to the sum but still count in the denominator.
        """
        model_broadcast = self._broadcast

        @arrow_udf("struct<known_count:int,mean:array<double>>")
        def average_vectors(token_lists: pa.Array) -> pa.Array:
            words, vectors = model_broadcast.value
            indices = tokens_to_indices(token_lists, words)
            ones = pa.ListArray.from_arrays(
                indices.offsets, np.ones(len(indices.values))
            )
            lengths = token_lists.value_lengths().to_numpy().clip(1)
            means = matrix_to_lists(multiply(indices, ones, vectors) / lengths[:, None])
            return pa.StructArray.from_arrays(
                [indices.value_lengths(), means], ["known_count", "mean"]
            )

        averaged_df = df.withColumn("_average", average_vectors(tokens))
        return averaged_df.select(
            *df.columns, "_average.known_count", col("_average.mean").alias(out)
        )

    def transform(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        """Add each row's mean word vector as the Spark ML vector column ``out``."""
        averaged_df = self.average(df, tokens, out).drop("known_count")
        metadata = {"ml_attr": {"num_attrs": self.width}}
        return averaged_df.withColumn(out, array_to_vector(col(out))).withMetadata(
            out, metadata
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.table.write.parquet(f"{path}/vectors")
        write_manifest(spark, {"width": self.width, "max_bytes": self.max_bytes}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordVectors:
        return cls(spark.read.parquet(f"{path}/vectors"), **read_manifest(spark, path))
