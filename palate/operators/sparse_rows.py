"""NumPy operations on Arrow batches of sparse rows, run inside Spark tasks."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_CHUNK = 1 << 16
_MAX_BLOCK_ELEMENTS = 1 << 18


def _iter_row_blocks(
    indices: pa.Array, values: pa.Array, elements_per_entry: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row numbers, indices, values) in cache-sized blocks of equal-length rows."""
    lengths = indices.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    flat_indices = indices.flatten().to_numpy()
    flat_values = values.flatten().to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        rows_per_block = max(
            1, _MAX_BLOCK_ELEMENTS // (length * (elements_per_entry or length))
        )
        for offset in range(0, len(rows), rows_per_block):
            block = rows[offset : offset + rows_per_block]
            positions = starts[block, None] + np.arange(length)
            yield block, flat_indices[positions].astype(np.int64), flat_values[
                positions
            ]


def accumulate_gram_matrix(
    gram: np.ndarray, indices: pa.Array, values: pa.Array
) -> None:
    """Add ``X.T @ X`` to the upper triangle of ``gram`` in place; each row's indices must be sorted."""
    for _, block_indices, block_values in _iter_row_blocks(indices, values):
        left, right = np.triu_indices(block_indices.shape[1])
        flat_indices = block_indices[:, left] * len(gram) + block_indices[:, right]
        np.add.at(
            gram.reshape(-1),
            flat_indices.ravel(),
            (block_values[:, left] * block_values[:, right]).ravel(),
        )


def encode_sparse_chunks(
    flat_matrix: np.ndarray, first_chunk_id: int = 0
) -> Iterator[pa.RecordBatch]:
    """Encode a flattened matrix as one row per chunk: its id, non-zero bitmask and non-zero values."""
    for start in range(0, len(flat_matrix), CELLS_PER_CHUNK):
        chunk = flat_matrix[start : start + CELLS_PER_CHUNK]
        is_nonzero = chunk != 0
        chunk_id = pa.array([first_chunk_id + start // CELLS_PER_CHUNK], pa.int32())
        bitmask = pa.array([np.packbits(is_nonzero).tobytes()])
        columns = [chunk_id, bitmask, matrix_to_lists(chunk[is_nonzero][None])]
        yield pa.record_batch(columns, ["stripe", "cells", "totals"])


def decode_nonzero_indices(bitmask: pa.Scalar) -> np.ndarray:
    """Decode a bitmask from ``encode_sparse_chunks`` into the non-zero indices within its chunk."""
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(bitmask.as_py(), np.uint8)).view(bool)
    )


def add_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum rows from ``encode_sparse_chunks`` by chunk id. The input must be sorted by ``stripe``."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for chunk_id, partials in itertools.groupby(rows, lambda row: row[0].as_py()):
        chunk = np.zeros(CELLS_PER_CHUNK)
        for _, bitmask, totals in partials:
            chunk[decode_nonzero_indices(bitmask)] += totals.values.to_numpy()
        yield from encode_sparse_chunks(chunk, chunk_id)


def multiply(indices: pa.Array, values: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Compute ``X @ matrix``. Each row's result is independent of the other rows in the batch."""
    result = np.zeros((len(indices), matrix.shape[1]))
    for rows, block_indices, block_values in _iter_row_blocks(
        indices, values, matrix.shape[1]
    ):
        result[rows] = np.einsum("re,rec->rc", block_values, matrix[block_indices])
    return result


def _to_column_major(indices: pa.Array, values: pa.Array, width: int) -> list[pa.Array]:
    """Convert CSR to CSC layout: the row indices and values for each of ``width`` columns."""
    flat_indices = indices.flatten().to_numpy()
    order = np.argsort(flat_indices.astype(np.min_scalar_type(width)), kind="stable")
    offsets = np.append(
        0, np.cumsum(np.bincount(flat_indices, minlength=width))
    ).astype(np.int32)
    rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
    entries = rows, values.flatten().to_numpy()
    return [pa.ListArray.from_arrays(offsets, array[order]) for array in entries]


def softmax_loss_and_gradients(
    indices: pa.Array,
    values: pa.Array,
    labels: pa.Array,
    weights: np.ndarray,
    intercepts: np.ndarray,
) -> list[np.ndarray]:
    """Return the summed log loss and its gradients with respect to ``weights`` and ``intercepts``."""
    label_indices = np.arange(len(labels)), labels.to_numpy()
    logits = multiply(indices, values, weights) + intercepts
    logits -= logits.max(axis=1, keepdims=True)
    errors = np.exp(logits)
    exp_sums = errors.sum(axis=1)
    errors /= exp_sums[:, None]
    errors[label_indices] -= 1
    weight_gradients = multiply(
        *_to_column_major(indices, values, len(weights)), errors
    )
    return [
        (np.log(exp_sums) - logits[label_indices]).sum(),
        weight_gradients,
        errors.sum(axis=0),
    ]


def filter_list_entries(lists: pa.Array, entries: pa.Array, mask: pa.Array) -> pa.Array:
    """Group flat ``entries`` by the offsets of ``lists``, keeping those where ``mask`` is true."""
    ends = np.cumsum(lists.value_lengths().to_numpy())
    mask_cumsum = np.concatenate([[0], np.cumsum(mask.to_numpy(zero_copy_only=False))])
    offsets = np.concatenate([[0], mask_cumsum[ends]]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries.filter(mask))


def tokens_to_indices(token_lists: pa.Array, vocabulary: pa.ChunkedArray) -> pa.Array:
    """Map tokens to their indices in ``vocabulary``, dropping out-of-vocabulary tokens."""
    indices = pc.index_in(token_lists.flatten(), vocabulary)
    return filter_list_entries(token_lists, indices, indices.is_valid())


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of lists of length ``width`` to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
