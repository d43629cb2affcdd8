"""Exact substring deduplication with a distributed suffix array.

The suffixes of the corpus are sorted with the difference cover algorithm. When adjacent suffixes
share a prefix of the given length, all but the earliest occurrence are marked as duplicates.

Most text has no duplicates and does not need sorting, so a winnowing prefilter first assigns each
substring an *anchor*, a shorter substring selected by content alone. Equal substrings have equal
anchors, so a substring whose anchor occurs once is guaranteed to be unique. The remaining candidates
are sorted in passages clustered by anchor, so that each block can deduplicate the copies of a
passage locally before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    xxhash64,
    zip_with,
)

from palate.llm.batches import (
    slice_by_bytes,
    run_start_mask,
    factorize,
    splitmix64,
    concat_ranges,
    small_arrow_batches,
)
from palate.llm.difference_cover import RangeSort, SuffixSorter
from palate.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Message,
    to_record_batch,
    partition_records,
    pack,
    shuffle_to_rows,
    shuffle_to_messages,
)
from palate.llm.rows import texts_by_id
from palate.operators.sizing import broadcast_if_small
from palate.sources.scratch import Scratch, eager_shuffle_cleanup, store

_SLICE_BYTES = 1 << 17
_BATCH_BYTES = 9 << 20
_OFFSET_BITS = 32
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1


def _winnow(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Return the anchor hash, id, start and count of each run of substrings sharing an anchor.

    The result has one row per field and one column per run.
    """
    sizes = pc.binary_length(batch["bytes"]).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    total_bytes = int(sizes.sum())
    data = b"".join([*batch["bytes"].to_pylist(), bytes(length + 8)])
    anchor_size = length - length // 3
    word_size = min(anchor_size, 8)
    window_size = length - anchor_size + 1
    words = np.ndarray(total_bytes + length, "<u8", data, strides=(1,)) & (
        (1 << 8 * word_size) - 1
    )

    # Keys pack (hash, position), so a sliding window's minimum key is its leftmost minimum hash.
    min_keys = words * 0x9E3779B97F4A7C15
    min_keys &= _OFFSET_MASK << _OFFSET_BITS
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step

    is_run_start = run_start_mask(min_keys[:total_bytes])
    is_run_start[ends[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(ends, starts, "right")
    counts = (
        np.minimum(np.append(starts[1:], total_bytes), ends[rows] - length + 1) - starts
    )
    starts = starts[counts > 0]
    rows = rows[counts > 0]
    counts = counts[counts > 0]
    positions = (min_keys[starts] & _OFFSET_MASK).view(np.int64)
    hashes = 0
    for offset in range(0, anchor_size, word_size):
        hashes = splitmix64(
            hashes + words[positions + min(offset, anchor_size - word_size)]
        )
    ids = batch["id"].to_numpy()[rows]
    return np.stack([hashes.view(np.int64), ids, starts - (ends - sizes)[rows], counts])


def _merge_spans(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent or overlapping spans within each document.

    Returns the ids, starts and ends of the merged spans, followed by the sort order of the input
    and the index in that order at which each merged span begins.
    """
    doc_offsets = factorize(ids)[1] << _OFFSET_BITS
    order = np.argsort(doc_offsets + starts, kind="stable")
    doc_offsets = doc_offsets[order]
    ids = ids[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(doc_offsets + ends[order])
    first_idx = np.flatnonzero(doc_offsets + starts > np.append(-1, max_ends)[:-1])
    return [
        ids[first_idx],
        starts[first_idx],
        np.maximum.reduceat(ends[order], first_idx),
        order,
        first_idx,
    ]


@dataclass(frozen=True)
class _CandidateFilter:
    """Tasks that find passages which may contain duplicate substrings of ``length`` bytes."""

    length: int
    parts: int

    def to_documents(self, ids: np.ndarray, *columns: np.ndarray) -> Iterator[Message]:
        """Hash-partition spans by document id.

        There are several times fewer spans than anchors, so they use fewer partitions.
        """
        return partition_records(
            splitmix64(ids.view(np.uint64)) % math.ceil(self.parts / 4),
            "spans",
            ids,
            *columns,
        )

    def deal_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition one representative run per anchor and batch by its anchor hash.

        The other runs are already known to share an anchor, so they are partitioned by document id
        to avoid skew.
        """
        for batch in slice_by_bytes(batches, "bytes", _BATCH_BYTES):
            chunks = slice_by_bytes([batch], "bytes", _SLICE_BYTES)
            runs = np.hstack([_winnow(chunk, self.length) for chunk in chunks])
            anchor_codes = factorize(runs[0])[1]
            counts = np.bincount(anchor_codes)
            representatives = np.empty(len(counts), np.int64)
            representatives[anchor_codes] = np.arange(len(anchor_codes))
            partition_keys = runs[1].copy()
            partition_keys[representatives] = runs[0][representatives]
            partition_ids = splitmix64(partition_keys.view(np.uint64)) % self.parts
            yield to_record_batch(
                partition_records(
                    partition_ids, "runs", *runs, counts[anchor_codes] > 1
                )
            )

    def keep_shared(self, inbox: Inbox) -> Iterator[Message]:
        anchors, ids, starts, counts, shared_in_batch = inbox.columns("runs")
        anchor_codes = factorize(anchors)[1]
        is_shared = (shared_in_batch > 0) | (
            np.bincount(anchor_codes)[anchor_codes] > 1
        )
        clusters = anchors & 0xFFFFFFFF
        return self.to_documents(
            *(column[is_shared] for column in (ids, starts, counts, clusters))
        )

    def join_runs(self, inbox: Inbox) -> pa.Table:
        """Merge adjacent runs into passages, clustered by their minimum anchor hash.

        Similar passages are likely to have the same minimum.
        """
        ids, starts, counts, clusters = inbox.columns("spans")
        ids, starts, ends, order, first_idx = _merge_spans(ids, starts, starts + counts)
        clusters = np.minimum.reduceat(clusters[order], first_idx)
        return pa.table({"id": ids, "start": starts, "end": ends, "cluster": clusters})


def _build_candidate_blocks(
    texts: DataFrame, prefilter: _CandidateFilter, block_size: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return blocks of ``symbols`` and ``origins`` for all candidates, and their total text size."""
    # A run's partition depends on its batch, so sort to give a retried task the same batches.
    runs = texts.sortWithinPartitions("id").mapInArrow(
        prefilter.deal_anchors, MESSAGE_SCHEMA
    )
    shared_runs = shuffle_to_messages(runs, prefilter.keep_shared)
    chunk_size = max(block_size // 16, 1)
    overlap = prefilter.length - 1
    passages = scratch.store(
        shuffle_to_rows(
            shared_runs,
            prefilter.join_runs,
            "id long, start long, end long, cluster long",
        )
        .withColumn(
            "skip", explode(expr(f"sequence(0, end - start - 1, {chunk_size})"))
        )
        .select(
            "id",
            expr("start + skip").alias("start"),
            expr(f"least(end - start - skip, {chunk_size}) + {overlap}").alias("size"),
            xxhash64("cluster", "skip").alias("cluster"),
        )
    )
    total_bytes = passages.agg(F.sum("size")).first()[0] or 0
    n_salts = ceil(4 * F.sum("size") / block_size).alias("shares")
    skewed_clusters = scratch.store(
        passages.groupBy("cluster").agg(n_salts).filter(col("shares") > 1)
    )
    salt = pmod(xxhash64("id", "start"), coalesce("shares", lit(1)))
    block_id = pmod(xxhash64("cluster", salt), lit(total_bytes // block_size + 1)).cast(
        "int"
    )
    passages_by_doc = (
        passages.join(broadcast_if_small(skewed_clusters), "cluster", "left")
        .groupBy("id")
        .agg(
            collect_list(struct(block_id.alias("block"), "start", "size")).alias(
                "passages"
            )
        )
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        rows, block_number = (
            rows.sort_by([("id", "ascending"), ("start", "ascending")]),
            rows["block"][0],
        )
        symbols = np.frombuffer(
            b"".join(rows["bytes"].to_pylist()), np.uint8
        ) + np.int16(1)
        origins = pack(*(rows[name].to_numpy() for name in ("id", "start", "size")))
        payloads = {"symbols": pack(symbols), "origins": origins}
        return pa.table(
            to_record_batch(
                Message(block_number.as_py(), *item) for item in payloads.items()
            )
        )

    blocks = (
        texts.join(passages_by_doc.hint("merge"), "id")
        .select("id", "bytes", inline("passages"))
        .withColumn("bytes", expr("substring(bytes, int(start) + 1, int(size))"))
        .groupBy("block")
        .applyInArrow(pack_block, MESSAGE_SCHEMA)
    )
    return scratch.store(blocks), total_bytes


@dataclass(frozen=True)
class _SuffixArrayScan:
    """Tasks for the final merge, which compare adjacent entries of the suffix array."""

    sort: RangeSort
    sieve: _CandidateFilter

    def _remove(self, ids: np.ndarray, starts: np.ndarray) -> Iterator[Message]:
        return self.sieve.to_documents(
            *_merge_spans(ids, starts, starts + self.sieve.length)[:3]
        )

    def in_block(self, block: Inbox) -> Iterator[Message]:
        """Emit duplicate spans within a block, and range-partition the first suffix per prefix."""
        ids, starts, sizes = block.columns("origins")
        counts = sizes - self.sieve.length + 1
        positions = concat_ranges(np.cumsum(sizes) - sizes, counts)
        selected = self.sort.choose(block.columns("symbols")[0][positions])
        ids, starts = (
            np.repeat(ids, counts)[selected],
            concat_ranges(starts, counts)[selected],
        )
        keys = self.sort.order.records(block, lambda _: positions[selected])[2]
        ranks, range_by_rank = self.sort.locate(keys)
        suffix_array = (
            np.sort(ranks << _OFFSET_BITS | np.arange(len(ranks))) & _OFFSET_MASK
        )
        is_first = run_start_mask(ranks[suffix_array])
        first_idx = suffix_array.compress(is_first)
        duplicate_idx = np.sort(suffix_array.compress(~is_first))
        yield from self._remove(ids[duplicate_idx], starts[duplicate_idx])
        columns = (column[first_idx] for column in (ids, starts, *keys))
        yield from partition_records(
            range_by_rank[ranks[first_idx]], "suffixes", *columns
        )

    def in_range(self, inbox: Inbox) -> Iterator[Message]:
        """Emit duplicate spans across blocks, and forward the spans found within blocks."""
        yield from inbox.forward("spans")
        if "suffixes" in inbox:
            ids, starts, *keys = inbox.columns("suffixes")
            ranks = self.sort.order.ranks(keys)
            tied_idx = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
            suffix_array = tied_idx[
                np.lexsort((starts[tied_idx], ids[tied_idx], ranks[tied_idx]))
            ]
            duplicate_idx = suffix_array[~run_start_mask(ranks[suffix_array])]
            yield from self._remove(ids[duplicate_idx], starts[duplicate_idx])


def _to_span_table(inbox: Inbox) -> pa.Table:
    return pa.table(_merge_spans(*inbox.columns("spans"))[:3], ["id", "start", "end"])


def _find_repeated_spans(texts: DataFrame, length: int, block_size: int) -> DataFrame:
    """Return the sorted, maximal duplicate ``spans`` in ``bytes`` for each ``id`` that has any."""
    spark = texts.sparkSession
    texts = texts.filter(F.length("bytes") >= length)
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark), small_arrow_batches(
        spark
    ):
        digests = scratch.store(
            texts.select(
                "id", sha2("bytes", 256).alias("digest"), F.length("bytes").alias("end")
            )
        )
        groups = digests.groupBy("digest").agg(
            F.min("id").alias("id"), F.max("end").alias("end")
        )
        originals = scratch.store(groups.drop("digest"))
        exact_duplicates = scratch.store(
            digests.join(originals, "id", "left_anti").drop("digest")
        )
        distinct_texts = texts.join(
            broadcast_if_small(exact_duplicates.select("id")), "id", "left_anti"
        )

        estimated_anchors = (
            2 * (originals.agg(F.sum("end")).first()[0] or 0) / (length // 3 + 2)
        )
        prefilter = _CandidateFilter(
            length, math.ceil(estimated_anchors / block_size) or 1
        )
        blocks, total_bytes = _build_candidate_blocks(
            distinct_texts, prefilter, block_size, scratch
        )
        # A range can cover more suffixes than a block, since blocks deduplicate before the shuffle.
        blocks, range_sort = SuffixSorter(scratch, 3 * block_size // 2).prepare(
            blocks, length, total_bytes
        )
        scans = (_SuffixArrayScan(wave, prefilter) for wave in range_sort.waves())
        scan_results = (
            range_sort.exchange(blocks, scan.in_block, scan.in_range) for scan in scans
        )
        span_messages = reduce(DataFrame.union, map(scratch.store, scan_results))
        spans = shuffle_to_rows(
            span_messages, _to_span_table, "id long, start long, end long"
        )
        return store(
            spans.unionByName(exact_duplicates.withColumn("start", lit(0)))
            .groupBy("id")
            .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        )


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    key: str = "doc_id",
    text: str = "text",
    block_size: int = 700_000,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document key, then by start offset. They may overlap, never cross
    document boundaries, and are matched against the original input. Each block holds about
    ``block_size`` suffixes.

    Returns ``key``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, half-open),
    ``kept_bytes`` (the remaining bytes) and ``text`` (the remaining bytes without any partial UTF-8
    characters). Other input columns are ignored.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    searched in full. Only the first of several identical texts is suffix-sorted, since the others
    are duplicates in their entirety. Rows with a null key are dropped, and duplicate keys are
    deduplicated by keeping the maximum text. Empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = texts_by_id(docs, key, text).select(
        "id", col("text").cast("binary").alias("bytes")
    )
    repeated_spans = _find_repeated_spans(texts, length, block_size)

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(
            "bytes", start.cast("int") + 1, (end - start).cast("int")
        ).cast("string")

    def trim_partial_chars(segment: Column) -> Column:
        trimmed = btrim(make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}"))
        return coalesce(try_validate_utf8(segment), trimmed)

    spans = coalesce("spans", array().cast(repeated_spans.schema["spans"].dataType))
    n_bytes = F.length("bytes").cast("long")
    kept_segments = zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], n_bytes),
        slice_bytes,
    )
    return texts.join(repeated_spans.hint("merge"), "id", "left").select(
        col("id").alias(key),
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        array_join(kept_segments, "").cast("binary").alias("kept_bytes"),
        array_join(transform(kept_segments, trim_partial_chars), "").alias(text),
    )
