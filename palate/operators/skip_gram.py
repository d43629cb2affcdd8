"""Skip-gram training in batches, for texts that are too long to be trained pair by pair.

As in Spark ML, each task trains on a share of the text, and the results are averaged after a pass.
But the loss is that of negative sampling, and neighbouring words share their noise words, so that
the pairs of thousands of words make a few matrix products (Ji et al., 2016). The steps are
AdaGrad's, which keeps them short for the words that come many times in a batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from palate.operators.sparse_rows import matrix_to_lists, lists_to_matrix
from palate.sources.scratch import collect_with_shuffle_cleanup

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 5

# Each chunk of consecutive words shares its negative samples, and each step trains on many chunks.
_WORDS_PER_CHUNK = 32
_NEGATIVES_PER_CHUNK = 10
_NEGATIVES_PER_PAIR = 5
_CHUNKS_PER_STEP = 128
_LEARNING_RATE = 0.2

_ROWS_PER_GROUP = 1024
_ROW_SCHEMA = "row long, values array<float>"


def _iter_minibatches(sentences: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word chunks with ``WINDOW`` context words on each side, and their pair weights.

    A pair's weight is its probability of falling in a window whose size is drawn from 1 to WINDOW.
    """
    words = sentences.flatten().to_numpy()
    lengths = sentences.value_lengths().to_numpy()
    if not len(words):
        return
    span = _WORDS_PER_CHUNK + 2 * WINDOW
    padding = (WINDOW, WINDOW + -len(words) % _WORDS_PER_CHUNK)
    sentence_ids = np.pad(
        np.repeat(np.arange(1, len(lengths) + 1, dtype=np.int32), lengths), padding
    )
    sentence_ids = sliding_window_view(sentence_ids, span)[::_WORDS_PER_CHUNK]
    chunks = sliding_window_view(np.pad(words, padding), span)[::_WORDS_PER_CHUNK]
    distance = abs(np.arange(span) - np.arange(WINDOW, span - WINDOW)[:, None])
    weights = ((distance > 0) * (WINDOW + 1 - distance).clip(0) / WINDOW).astype(
        np.float32
    )
    for start in range(0, len(chunks), _CHUNKS_PER_STEP):
        batch = slice(start, start + _CHUNKS_PER_STEP)
        target_sentence = sentence_ids[batch, WINDOW:-WINDOW, None]
        yield chunks[batch], weights * (
            (target_sentence == sentence_ids[batch, None]) & (target_sentence > 0)
        )


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group ``values`` by row index and return the unique ``rows``, their counts and their sums."""
    unique_rows, counts = np.unique(rows, return_counts=True)
    order = np.argsort(rows, axis=None)
    starts = np.cumsum(counts) - counts
    values = values.reshape(rows.size, -1)
    sums = values.take(order[starts], axis=0)
    # Pad group sizes to powers of two so that repeated rows can be summed in a few dense blocks.
    powers = np.ceil(np.log2(counts))
    for power in range(1, int(powers.max()) + 1):
        groups = np.flatnonzero(powers == power)
        offsets = np.arange(2**power)
        padded = values.take(
            order.take(starts[groups, None] + offsets, mode="clip"), axis=0
        )
        sums[groups] = (
            (offsets < counts[groups, None, None]).astype(np.float32) @ padded
        )[:, 0]
    return unique_rows, counts, sums


def _apply_gradients(
    model: np.ndarray, rows: np.ndarray, gradients: np.ndarray
) -> None:
    rows, _, gradients = _sum_by_row(rows, gradients)
    model[rows, -1] += np.einsum("rc,rc->r", gradients, gradients) / gradients.shape[1]
    gradients *= _LEARNING_RATE / np.sqrt(model[rows, -1:])
    model[rows, :-1] -= gradients


def _compute_gradients(
    input_vectors: np.ndarray, output_vectors: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Return the loss gradients for the input (target) and output (context and negative) vectors."""
    # Compute sigmoid(x) as (tanh(x / 2) + 1) / 2 to avoid overflow.
    errors = input_vectors @ output_vectors.mT
    errors *= 0.5
    context_errors, negative_errors = np.split(
        np.tanh(errors, out=errors), [weights.shape[2]], axis=2
    )
    context_errors -= 1
    context_errors *= weights
    negative_errors += 1
    negative_errors *= np.einsum("rwc->rw", weights)[..., None] * (
        _NEGATIVES_PER_PAIR / _NEGATIVES_PER_CHUNK
    )
    errors *= 0.5
    return [errors @ output_vectors, errors.mT @ input_vectors]


def _to_row_table(rows: np.ndarray, values: np.ndarray) -> pa.Table:
    return pa.table(
        {"row": rows, "values": matrix_to_lists(values.astype(np.float32, copy=False))}
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    values = copies["values"].combine_chunks().flatten().to_numpy()
    rows, counts, sums = _sum_by_row(copies["row"].to_numpy(), values)
    return _to_row_table(rows, sums / counts[:, None])


def _train_local_epoch(
    sentences_df: DataFrame, model: np.ndarray, noise_cdf: np.ndarray, seed: int
) -> pa.Table:
    """Train one epoch and return the updated rows, each averaged over the partitions that updated it."""
    broadcast_state = sentences_df.sparkSession.sparkContext.broadcast(
        (model, noise_cdf)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        replica = broadcast_state.value[0].copy()
        cdf = broadcast_state.value[1]
        is_updated = np.zeros(len(replica), bool)
        for chunks, weights in (
            minibatch
            for batch in batches
            for minibatch in _iter_minibatches(batch.column(0))
        ):
            negatives = cdf.searchsorted(
                rng.random((len(chunks), _NEGATIVES_PER_CHUNK)) * cdf[-1]
            )
            row_ids = chunks[:, WINDOW:-WINDOW], np.hstack([chunks, negatives]) + len(
                cdf
            )
            for rows, gradients in zip(
                row_ids,
                _compute_gradients(*(replica[ids, :-1] for ids in row_ids), weights),
            ):
                _apply_gradients(replica, rows, gradients)
                is_updated[rows] = True
        for start in range(0, len(replica), _ROWS_PER_GROUP):
            rows = start + np.flatnonzero(is_updated[start : start + _ROWS_PER_GROUP])
            yield from _to_row_table(rows, replica[rows]).to_batches()

    replicas_df = sentences_df.mapInArrow(train_partition, _ROW_SCHEMA)
    groups = replicas_df.withColumn(
        "group", floor(col("row") / _ROWS_PER_GROUP)
    ).groupBy("group")
    try:
        return collect_with_shuffle_cleanup(
            groups.applyInArrow(_average_replicas, _ROW_SCHEMA)
        )
    finally:
        broadcast_state.destroy()


def train_in_batches(
    sentences_df: DataFrame,
    word_counts: np.ndarray,
    vector_size: int,
    epochs: int,
    seed: int,
) -> np.ndarray:
    """Train an embedding for each word. Every epoch covers all word pairs within the context window.

    ``sentences_df`` has one partition per task and a single column of sentences, encoded as indices
    into ``word_counts``. It is read once per epoch, so it should be checkpointed.
    """
    rng = np.random.default_rng(seed % 2**64)
    vocab_size = len(word_counts)
    # Input vectors, then output (context) vectors. The last column is the AdaGrad accumulator.
    model = np.zeros((2 * vocab_size, vector_size + 1), np.float32)
    model[:vocab_size, :-1], model[:, -1] = (
        rng.random((vocab_size, vector_size), np.float32) - 0.5
    ) / vector_size, 1
    noise_cdf = np.cumsum(word_counts**0.75)
    for epoch_seed in rng.integers(2**63, size=epochs).tolist():
        for batch in _train_local_epoch(
            sentences_df, model, noise_cdf, epoch_seed
        ).to_batches():
            model[batch["row"].to_numpy()] = lists_to_matrix(
                batch["values"], vector_size + 1
            )
    return model[:vocab_size, :-1].astype(np.float64)
