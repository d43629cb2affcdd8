"""Distributed suffix sorting with the difference cover (DC3) algorithm (Kärkkäinen et al., 2006).

Positions 1 and 2 modulo 3 form the sample. The triples at those positions are sorted and replaced
by their ranks, giving a string two thirds as long, which is sorted recursively to rank the sample
suffixes. Any two suffixes both land on sample positions after a common shift of at most two
symbols, so the sample ranks are enough to merge all suffixes.

Suffixes are compared on their first ``depth`` symbols only, which limits the recursion to a few
levels and lets the corpus be stored as independent blocks. Each sort is a sample sort across all
blocks. Blocks deduplicate their keys before shuffling them to range partitions, so even a hot key
that covers a third of the corpus is sent only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from palate.llm.batches import dense_ranks
from palate.llm.parcels import (
    Inbox,
    Message,
    partition_records,
    pack,
    shuffle_to_rows,
    shuffle_to_messages,
    unpack,
)
from palate.settings import SEED
from palate.sources.scratch import Scratch

# Cap the range count so the splitters stay small enough to send to every task. Beyond the cap,
# the ranges get larger instead.
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 40

# Merge keys are many times larger than the text, so they are shuffled in several waves.
_MERGE_WAVES = 3
_MIN_RANGES_PER_WAVE = 3

# Recursion base case: a prefix this short is barely larger than a merge key, so sort it directly.
_DIRECT_DEPTH = 10

# Amortise Python task startup, which costs about as much as running one step on one range.
_RANGES_PER_TASK = 16

ColumnArrays = list[np.ndarray]
StepFn = Callable[[Inbox], Iterator[Message]]

# Takes the first symbol at each candidate position of a block and returns the selected indices,
# which must exclude padding.
SelectorFn = Callable[[np.ndarray], np.ndarray]


def _count_ranks(ranks: np.ndarray) -> int:
    return int(ranks.max(initial=-1)) + 1


def _representative_indices(ranks: np.ndarray) -> np.ndarray:
    """Return the index of one record per rank, or -1 for unused ranks."""
    representatives = np.full(_count_ranks(ranks), -1)
    representatives[ranks] = np.arange(len(ranks))
    return representatives


def _compact_ranks(ranks: np.ndarray) -> np.ndarray:
    is_used = np.zeros(_count_ranks(ranks), bool)
    is_used[ranks] = True
    if is_used.all():
        return ranks
    used_ranks = np.flatnonzero(is_used)
    rank_map = np.empty(len(is_used), np.int64)
    rank_map[used_ranks] = np.arange(len(used_ranks))
    return rank_map[ranks]


def _rank_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute zero-based dense ranks of records ordered by multiple columns.

    As many leading columns as fit are packed into a single integer sort key. The remaining columns
    are only used to break ties.
    """
    keys, *remaining = columns
    key_space, *radixes = map(_count_ranks, columns)
    if remaining and key_space * radixes[0] >> 63:
        keys, remaining[0] = dense_ranks(keys), dense_ranks(remaining[0])
        key_space, radixes[0] = _count_ranks(keys), _count_ranks(remaining[0])
    while remaining and not (key_space := key_space * radixes[0]) >> 63:
        keys = keys * radixes.pop(0)
        keys += remaining.pop(0)
    ranks = dense_ranks(keys)
    if not remaining:
        return ranks

    representatives = _representative_indices(ranks)
    is_tied = np.ones(len(ranks), bool)
    needs_split = np.zeros(len(representatives), bool)
    is_tied[representatives] = False
    tied = np.flatnonzero(is_tied)
    peers = representatives[ranks[tied]]
    for column in remaining:
        needs_split[ranks[tied.compress(column[tied] != column[peers])]] = True
    unresolved = np.flatnonzero(needs_split[ranks])
    subranks = _rank_tuples([column[unresolved] for column in (ranks, *remaining)])

    # Splitting a rank into n subranks shifts all later ranks up by n - 1.
    split_ranks, n_subranks = np.unique(
        ranks[unresolved[_representative_indices(subranks)]], return_counts=True
    )
    offsets = np.append(0, np.cumsum(n_subranks - 1))
    refined = (
        ranks
        + np.repeat(offsets, np.diff(split_ranks, prepend=0, append=len(needs_split)))[
            ranks
        ]
    )
    refined[unresolved] = (
        np.repeat(split_ranks - np.arange(len(split_ranks)), n_subranks)[subranks]
        + subranks
    )
    return refined


def _num_tasks(spark: SparkSession, n_ranges: int) -> int:
    """Return the task count for ``n_ranges`` ranges, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_ranges / (n_cores * _RANGES_PER_TASK))


def _pad_symbols(block: Inbox, depth: int) -> np.ndarray:
    return np.pad(block.columns("symbols")[0], (0, depth + 3))


def _sample_positions(length: int) -> np.ndarray:
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


@dataclass(frozen=True)
class TupleOrder:
    """Lexicographic ordering of the sample triples, or of all suffixes if ``depth`` is small."""

    depth: int

    @property
    def whole(self) -> bool:
        return self.depth <= _DIRECT_DEPTH

    def records(
        self, block: Inbox, selector: SelectorFn
    ) -> tuple[int, np.ndarray, ColumnArrays]:
        """Return the number of positions to rank, the selected indices and their key columns.

        Key columns are in symbol order, starting with the first symbol.
        """
        symbols = _pad_symbols(block, self.depth)
        positions = (
            np.arange(len(symbols)) if self.whole else _sample_positions(len(symbols))
        )
        selected = selector(symbols[positions])
        starts = positions[selected]
        keys = [
            symbols[offset:][starts]
            for offset in range(self.depth if self.whole else 3)
        ]
        return len(positions), selected, keys

    def ranks(self, keys: ColumnArrays) -> np.ndarray:
        """Return ranks that preserve key order and ties, each less than the record count."""
        return _rank_tuples(keys)


@dataclass(frozen=True)
class DifferenceCoverOrder:
    """Ordering of all suffixes, derived from sample suffixes ranked to a depth of ``triples``."""

    depth: int

    @property
    def triples(self) -> int:
        return (self.depth - 2) // 3

    def records(
        self, block: Inbox, selector: SelectorFn
    ) -> tuple[int, np.ndarray, ColumnArrays]:
        """Build merge keys, returned in the same format as ``TupleOrder.records``.

        A key holds the leading and trailing symbols, two sample ranks and the position modulo 3.
        """
        symbols = _pad_symbols(block, self.depth)
        mod1_ranks, mod2_ranks = np.split(
            block.columns("ranks")[0], [len(symbols[1::3])]
        )
        positions = selector(symbols)
        boundary_symbols = [
            symbols[offset:][positions]
            for offset in (0, 1, *range(3 * self.triples, self.depth))
        ]
        triple_idx = positions // 3
        next_ranks = mod1_ranks[(positions + 1) // 3], mod2_ranks[triple_idx]
        return (
            len(symbols),
            positions,
            [*boundary_symbols, *next_ranks, positions - 3 * triple_idx],
        )

    def ranks(self, keys: ColumnArrays) -> np.ndarray:
        """Rank each suffix by counting smaller ones, merging the three residue classes pairwise."""
        *symbols, mod1_ranks, mod2_ranks, residues = keys
        class_indices = [np.flatnonzero(residues == residue) for residue in range(3)]
        counts = [0, 0, 0]
        for shift in range(3):
            mod1_idx = class_indices[1 - shift]
            mod2_idx = class_indices[2 - shift]
            pair_idx = np.concatenate([mod1_idx, mod2_idx])
            sample_ranks = np.concatenate([mod1_ranks[mod1_idx], mod2_ranks[mod2_idx]])
            leading = [column[pair_idx] for column in symbols[:shift]]
            trailing = [column[pair_idx] for column in symbols[2 + shift :]]
            merged = _rank_tuples([*leading, sample_ranks, *trailing])
            merged_mod1, merged_mod2 = np.split(merged, [len(mod1_idx)])
            # Pack two counters into one prefix sum: the low 32 bits count both classes, and the
            # high 32 bits count only the class shifted to residue 1.
            packed_counts = np.zeros(_count_ranks(merged) + 1, np.int64)
            np.add.at(packed_counts[1:], merged_mod1, 1 << 32 | 1)
            np.add.at(packed_counts[1:], merged_mod2, 1)
            packed_counts = packed_counts.cumsum()
            # Each class is shifted to residue 1 exactly once, and only then counts its own
            # suffixes, which avoids double counting.
            counts[1 - shift] += packed_counts[merged_mod1] & 0xFFFFFFFF
            counts[2 - shift] += packed_counts[merged_mod2] >> 32
        n_smaller = np.empty(len(residues), np.int64)
        for indices, count in zip(class_indices, counts):
            n_smaller[indices] = count
        return n_smaller


SuffixOrder = TupleOrder | DifferenceCoverOrder


@dataclass(frozen=True)
class RangeSort:
    """A sort by ``order``, range-partitioned on ``splitters`` and run across ``tasks`` tasks.

    Each ``wave`` sorts the records whose first symbol is in the half-open interval ``firsts``, and
    uses its own range IDs.
    """

    order: SuffixOrder
    splitters: ColumnArrays
    tasks: int
    wave: int = 0
    firsts: tuple[int, int] = (1, np.iinfo(np.int64).max)

    def waves(self) -> list[RangeSort]:
        """Split the sort into waves of roughly equal size. Narrow keys need only one wave."""
        if len(self.splitters) <= 4:
            return [self]
        first_symbols = self.splitters[0]
        n_waves = min(_MERGE_WAVES, len(first_symbols) // _MIN_RANGES_PER_WAVE)
        boundaries = sorted(
            {
                *self.firsts,
                *(
                    first_symbols[i * len(first_symbols) // n_waves]
                    for i in range(1, n_waves)
                ),
            }
        )
        return [
            replace(self, wave=wave, firsts=bounds)
            for wave, bounds in enumerate(pairwise(boundaries))
        ]

    def exchange(
        self, blocks: DataFrame, block_fn: StepFn, range_fn: StepFn
    ) -> DataFrame:
        """Apply ``block_fn`` to each block, shuffle its output by range and apply ``range_fn``."""
        return shuffle_to_messages(
            shuffle_to_messages(blocks, block_fn, self.tasks), range_fn, self.tasks
        )

    def choose(self, symbols: np.ndarray) -> np.ndarray:
        """Return the indices of the symbols that belong to this wave."""
        return np.flatnonzero((symbols >= self.firsts[0]) & (symbols < self.firsts[1]))

    def locate(self, keys: ColumnArrays) -> tuple[np.ndarray, np.ndarray]:
        """Return the records' local ranks and a lookup table from local rank to range ID."""
        if not self.splitters:
            return self.order.ranks(keys), np.zeros(len(keys[0]), np.int64)
        ranks = self.order.ranks(
            [np.concatenate(pair) for pair in zip(self.splitters, keys)]
        )
        splitter_ranks, record_ranks = np.split(ranks, [len(self.splitters[0])])
        range_sizes = np.diff(np.sort(splitter_ranks), prepend=0, append=len(ranks))
        return record_ranks, np.repeat(
            self.wave + np.arange(len(range_sizes), dtype=np.int32), range_sizes
        )

    def ask(self, block: Inbox) -> Iterator[Message]:
        """Send a block's sorted distinct keys to their ranges, and emit its position-to-key map."""
        n_positions, selected, keys = self.order.records(block, self.choose)
        ranks, rank_to_range = self.locate(keys)
        representatives = _representative_indices(ranks)
        used_ranks = np.flatnonzero(representatives >= 0)
        key_ids = _compact_ranks(ranks)
        yield Message(
            block.part,
            f"numbers {self.wave}",
            pack(np.array([n_positions]), selected, key_ids),
        )
        representatives = representatives[used_ranks]
        yield from partition_records(
            rank_to_range[used_ranks],
            "keys",
            *(column[representatives] for column in keys),
        )

    def answer(self, inbox: Inbox) -> Iterator[Message]:
        """Rank a range's keys, and forward the position-to-key map of the block with its ID."""
        yield from inbox.forward(f"numbers {self.wave}")
        if "keys" in inbox:
            ranks = _compact_ranks(self.order.ranks(inbox.columns("keys")))
            yield Message(inbox.part, "size", pack(np.array([_count_ranks(ranks)])))
            yield from inbox.answer("keys", f"answers {self.wave}", ranks)


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts the suffixes of stored blocks, given as one message of positive ``symbols`` per part.

    In all methods, ``n_symbols`` is the approximate total number of symbols across the blocks.
    """

    scratch: Scratch
    range_size: int

    def suffix_ranks(
        self, blocks: DataFrame, depth: int, n_symbols: float
    ) -> DataFrame:
        """Rank all suffixes by their first ``depth`` symbols and return each block's ``ranks``."""
        with Scratch(blocks.sparkSession) as local_scratch:
            prepared, range_sort = SuffixSorter(local_scratch, self.range_size).prepare(
                blocks, depth, n_symbols
            )
            return self._rank(prepared, range_sort, "ranks")

    def prepare(
        self, blocks: DataFrame, depth: int, n_symbols: float
    ) -> tuple[DataFrame, RangeSort]:
        """Run every step except the final merge.

        Returns the blocks with their sample ranks, and the ``RangeSort`` that completes the sort.
        """
        merge_order = DifferenceCoverOrder(depth)
        tuple_order = TupleOrder(depth)
        if tuple_order.whole:
            return blocks, self._split(blocks, tuple_order, n_symbols)
        with Scratch(blocks.sparkSession) as local_scratch:
            triple_sort = self._split(blocks, tuple_order, 2 * n_symbols / 3)
            reduced_blocks = SuffixSorter(local_scratch, self.range_size)._rank(
                blocks, triple_sort, "symbols"
            )
            blocks = blocks.union(
                self.suffix_ranks(
                    reduced_blocks, merge_order.triples, 2 * n_symbols / 3
                )
            )
        return blocks, self._split(blocks, merge_order, n_symbols)

    def _split(
        self, blocks: DataFrame, order: SuffixOrder, n_symbols: float
    ) -> RangeSort:
        """Choose range splitters from a random sample that stays small for any input size."""
        target_ranges = math.ceil(n_symbols / self.range_size) or 1
        n_ranges = min(target_ranges, _MAX_RANGES)
        n_tasks = _num_tasks(blocks.sparkSession, target_ranges)
        if n_ranges < 2:
            return RangeSort(order, [], n_tasks)

        def sample_keys(block: Inbox) -> pa.Table:
            rng = np.random.default_rng([SEED, block.part])

            def select_random_positions(symbols: np.ndarray) -> np.ndarray:
                positions = np.flatnonzero(symbols)
                n_samples = rng.poisson(
                    _SAMPLES_PER_RANGE * n_ranges * len(positions) / n_symbols
                )
                return rng.choice(positions, n_samples)

            rows = list(
                np.column_stack(order.records(block, select_random_positions)[2])
            )
            return pa.table({"key": pa.array(rows, pa.list_(pa.int64()))})

        sample_df = shuffle_to_rows(blocks, sample_keys, "key array<long>", n_tasks)
        sample = np.stack(sample_df.toArrow()["key"].to_numpy())
        sorted_idx = np.argsort(order.ranks(list(sample.T)))
        splitters = sample[sorted_idx[np.arange(1, n_ranges) * len(sample) // n_ranges]]
        return RangeSort(order, list(splitters.T), n_tasks)

    def _rank(self, blocks: DataFrame, range_sort: RangeSort, kind: str) -> DataFrame:
        """Rank keys within each range, then add the range's global offset. Padding gets rank 0."""
        waves = range_sort.waves()
        n_waves = len(waves)

        def assign_global_ranks(block: Inbox) -> Iterator[Message]:
            key_maps = [block.columns(f"numbers {wave}") for wave in range(n_waves)]
            ranks = np.zeros(key_maps[0][0], np.int64)
            for wave, (_, selected, key_ids) in enumerate(key_maps):
                if len(selected):
                    (local_ranks,) = block.columns(f"answers {wave}")
                    ranks[selected] = (
                        range_offsets[block.senders(f"answers {wave}")] + local_ranks
                    )[key_ids]
            yield Message(block.part, kind, pack(ranks))

        with Scratch(blocks.sparkSession) as local_scratch:
            wave_responses = (
                wave.exchange(blocks, wave.ask, wave.answer) for wave in waves
            )
            responses = reduce(
                DataFrame.union, map(local_scratch.store, wave_responses)
            )
            range_sizes = np.zeros(_MAX_RANGES + _MERGE_WAVES, np.int64)
            for row in responses.filter("kind = 'size'").collect():
                (range_sizes[row.part],) = unpack(row.content)[0]
            range_offsets = np.cumsum(range_sizes) - range_sizes + 1
            ranked = shuffle_to_messages(
                responses.filter("kind != 'size'"),
                assign_global_ranks,
                range_sort.tasks,
            )
            return self.scratch.store(ranked)
