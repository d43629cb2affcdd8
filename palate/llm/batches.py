"""Helpers for tasks that process Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from palate.sources.scratch import session_setting


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to 8 MB, since each has several copies off-heap."""
    return session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def slice_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes of ``column``."""
    for batch in filter(len, batches):
        slice_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1) // size
        for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts on ASCII whitespace and dictionary-encode the words.

    Returns each word's row index, each word's index in the dictionary, and the dictionary.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[word_ids] > 0
    row_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    return row_indices[non_empty], word_ids[non_empty], encoded.dictionary


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    for multiplier, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        values *= multiplier
        values ^= values >> shift
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(run_start_mask(values))


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted integers and their original indices.

    A direct sort is several times faster than ``argsort``, so the indices are packed into the low
    bits of the sort keys.
    """
    index_bits = len(values).bit_length()
    min_value = values.min(initial=np.iinfo(np.int64).max)
    keys = (values - min_value).view(np.uint64)
    truncated_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    if truncated_bits:
        keys >>= truncated_bits
    keys <<= index_bits
    order = np.arange(len(keys))
    keys |= order.view(np.uint64)
    keys.sort()
    np.bitwise_and(keys, (1 << index_bits) - 1, out=order.view(np.uint64))
    sorted_values = keys.view(values.dtype)
    if not truncated_bits:
        keys >>= index_bits
        sorted_values += min_value
        return sorted_values, order
    values.take(order, out=sorted_values, mode="clip")
    if (sorted_values[1:] < sorted_values[:-1]).any():
        permutation = np.argsort(sorted_values, kind="stable")
        return sorted_values[permutation], order[permutation]
    return sorted_values, order


def _assign_run_ids(is_run_start: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Assign zero-based run ids and use ``order`` to restore the original, unsorted order."""
    is_run_start[:1] = False
    run_ids = np.empty(len(is_run_start), np.min_scalar_type(len(is_run_start)))
    run_ids[order] = np.cumsum(is_run_start, dtype=run_ids.dtype)
    return run_ids.astype(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique integers and the inverse indices, faster than ``np.unique``."""
    sorted_values, order = _sort_with_indices(values)
    is_run_start = run_start_mask(sorted_values)
    return sorted_values.compress(is_run_start), _assign_run_ids(is_run_start, order)


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based dense rank, equal to the inverse indices of ``factorize``."""
    sorted_values, order = _sort_with_indices(values)
    return _assign_run_ids(run_start_mask(sorted_values), order)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each word in the dictionary from ``split_words``."""
    lengths = pc.binary_length(words).to_numpy()
    word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
    indexed_bytes = (
        concat_ranges(np.ones(len(words), np.int64), lengths) << 8 | word_bytes
    )
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(splitmix64(indexed_bytes.view(np.uint64)))
    )
    return splitmix64(np.diff(prefix_sums[np.append(0, np.cumsum(lengths))]))
