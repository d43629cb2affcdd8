"""Near-duplicate detection with SimHash, using a grid join on segment popcounts.

Each fingerprint is split into segments and embedded as a vector of per-segment popcounts. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two embeddings is a lower
bound on the Hamming distance between their fingerprints. The dimensions are assigned round-robin to
a few grids. Points within distance ``d`` are within ``d // grids`` on at least one grid, so joining
each cell with its neighbours in that radius has no false negatives. Candidate pairs are filtered by
the lower bound over all dimensions, then verified by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from palate.llm.batches import concat_ranges, run_starts
from palate.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    contract_edges,
)
from palate.llm.rows import ascii_lower, texts_by_id
from palate.operators.sizing import broadcast_if_small, shuffle_partitions
from palate.sources.scratch import Scratch, eager_shuffle_cleanup, store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PAIRS_PER_BATCH = 1 << 17


def compute_fingerprints(texts: DataFrame, shingle: int = 3) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` per ``id`` from a DataFrame of ``id`` and ``text``.

    A bit is set if it is set in the XXH64 of more than half the text's shingles, counting
    duplicates. A text with fewer than ``shingle`` words is treated as a single shingle, and a text
    with no words has fingerprint zero.
    """
    words = col("words")
    starts = sequence(lit(1), greatest(F.size(words) - shingle + 1, lit(1)))
    hashes = transform(
        starts, lambda i: xxhash64(concat_ws(" ", F.slice(words, i, shingle)))
    )
    hashes = when(F.size(words) > 0, hashes).otherwise(array(lit(0).cast("long")))

    # Each 64-bit sum packs the counters for two bit positions, one in each 32-bit half.
    sums = [
        f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}L)" for bit in range(32)
    ]
    counts = [f"({s} & {(1 << 32) - 1}L)" for s in sums] + [
        f"({s} >> 32)" for s in sums
    ]
    bits = (
        f"if(2 * {n} > count(*), shiftleft(1L, {bit}), 0L)"
        for bit, n in enumerate(counts)
    )
    return (
        texts.withColumn(
            "words", regexp_extract_all(ascii_lower(col("text")), lit(_WORD_PATTERN), 0)
        )
        .select("id", explode(hashes).alias("hash"))
        .groupBy("id")
        .agg(expr(" | ".join(bits)).alias("fingerprint"))
    )


@dataclass(frozen=True)
class PopcountGrid:
    """Bucketing configuration for the fingerprint join. It affects performance, not results.

    Attributes:
        segments: Number of embedding dimensions. More segments give a tighter lower bound.
        grids: Number of grids the dimensions are split across. Fewer grids give sparser cells,
            which a larger corpus needs, but more neighbouring cells to probe.
        tile_size: Cells with more fingerprints than this are split into tiles, which are joined
            separately.
    """

    segments: int = 32
    grids: int = 2
    tile_size: int = 512

    def __post_init__(self) -> None:
        if self.segments not in (8, 16, 32) or self.segments % self.grids:
            raise ValueError("segments must be 8, 16 or 32, and a multiple of grids")

    @property
    def _bits(self) -> int:
        return 64 // self.segments

    @property
    def _strides(self) -> list[int]:
        return [(self._bits + 1) ** dim for dim in range(self.segments // self.grids)]

    def embed(self, values: np.ndarray) -> np.ndarray:
        """Return a matrix of segment popcounts with one row per fingerprint."""
        shifted = values.view(np.uint64)[:, None] >> np.arange(
            0, 64, self._bits, dtype=np.uint64
        )
        return np.bitwise_count(
            shifted.astype(np.uint8) & ((1 << self._bits) - 1)
        ).view(np.int8)

    def cells(self, fingerprint: str) -> Column:
        """Return a fingerprint's cell ID in each grid, encoding its popcounts as the ID's digits."""
        mask = (1 << self._bits) - 1
        strides = self._strides
        popcounts = [
            bit_count(shiftrightunsigned(fingerprint, shift).bitwiseAND(mask)).cast(
                "long"
            )
            for shift in range(0, 64, self._bits)
        ]
        grid_digits = (
            zip(popcounts[grid :: self.grids], strides) for grid in range(self.grids)
        )
        return array(
            *(sum(count * stride for count, stride in digits) for digits in grid_digits)
        )

    def steps(self, max_distance: int) -> list[int]:
        """Return the ID offsets from a cell to itself and to higher-numbered cells in range."""
        deltas = [0, *self._strides, *(-stride for stride in self._strides)]
        offsets = {0}
        for _ in range(max_distance // self.grids):
            offsets = {offset + delta for offset in offsets for delta in deltas}
        return sorted(offset for offset in offsets if offset >= 0)


def _build_tiles(points: DataFrame, grid: PopcountGrid, scratch: Scratch) -> DataFrame:
    """Collect points into ``members`` by ``grid``, ``cell`` and ``tile``, salting skewed cells."""
    point_cells = points.select(
        "*", posexplode(grid.cells("fingerprint")).alias("grid", "cell")
    )
    skewed_cells = (
        point_cells.groupBy("grid", "cell")
        .count()
        .filter(col("count") > grid.tile_size)
    )
    n_tiles = coalesce(ceil(col("count") / grid.tile_size), lit(1))
    return (
        point_cells.join(
            broadcast_if_small(scratch.store(skewed_cells)), ["grid", "cell"], "left"
        )
        .groupBy("grid", "cell", pmod(xxhash64("fingerprint"), n_tiles).alias("tile"))
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
    )


def _find_close_pairs(
    batch: pa.RecordBatch, grid: PopcountGrid, max_distance: int
) -> Iterator[Edges]:
    """Yield edges between each row's ``members`` and ``others`` within ``max_distance`` bits."""
    sizes = [
        column.value_lengths().to_numpy().astype(np.int64) for column in batch.columns
    ]
    chunk_starts = run_starts(np.cumsum(sizes[0] * sizes[1]) // _PAIRS_PER_BATCH)
    for start, end in pairwise([*chunk_starts, len(batch)]):
        left_nodes, left_fps = (
            x.to_numpy() for x in batch["members"][start:end].flatten().flatten()
        )
        right_nodes, right_fps = (
            x.to_numpy() for x in batch["others"][start:end].flatten().flatten()
        )
        n_members, n_others = (size[start:end] for size in sizes)
        n_candidates = np.repeat(n_others, n_members)
        i = np.repeat(np.arange(len(left_nodes)), n_candidates)
        j = concat_ranges(
            np.repeat(np.cumsum(n_others) - n_others, n_members), n_candidates
        )

        within_bound = (
            np.abs(grid.embed(left_fps)[i] - grid.embed(right_fps)[j]).sum(axis=1)
            <= max_distance
        )
        i, j = i[within_bound], j[within_bound]
        is_match = (
            np.bitwise_count((left_fps[i] ^ right_fps[j]).view(np.uint64))
            <= max_distance
        )
        yield left_nodes[i[is_match]], right_nodes[j[is_match]]


def _links(tiles: DataFrame, grid: PopcountGrid, max_distance: int) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matches = (
            edges
            for batch in batches
            for edges in _find_close_pairs(batch, grid, max_distance)
        )
        for star_edges in contract_edges(matches):
            yield pa.record_batch(list(star_edges), ["node", "parent"])

    probes = (
        tiles.withColumn("step", explode(lit(grid.steps(max_distance))))
        .select(
            "grid", (col("cell") + col("step")).alias("cell"), "step", "tile", "members"
        )
        .withColumnsRenamed({"tile": "other_tile", "members": "others"})
    )
    within_tile = (col("other_tile") == col("tile")) & (F.size("members") > 1)
    # Force a sort-merge join. Spark estimates the probes' size from the compressed tiles, ignoring
    # the explode, and would otherwise broadcast them.
    return (
        tiles.join(probes.hint("merge"), ["grid", "cell"])
        .filter((col("step") > 0) | (col("other_tile") < col("tile")) | within_tile)
        .repartition(
            shuffle_partitions(tiles.sparkSession), "cell", "step", "tile", "other_tile"
        )
        .select("members", "others")
        .mapInArrow(verify_candidates, EDGE_SCHEMA)
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, grid: PopcountGrid = PopcountGrid()
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``id`` and ``fingerprint``.

    The ``component_id`` is the smallest id in the row's connected component. Fingerprints are
    deduplicated before the join, so a large group of exact duplicates costs the same as one document.
    """
    spark = fingerprints.sparkSession
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        fingerprints = scratch.store(fingerprints)
        by_fingerprint = fingerprints.groupBy("fingerprint")
        points = scratch.store(
            by_fingerprint.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        )
        tiles = scratch.store(_build_tiles(points.drop("copies"), grid, scratch))
        components = connected_components(
            scratch.store(_links(tiles, grid, max_distance)), scratch
        )
        duplicates = (
            points.join(broadcast_if_small(components), "node", "left")
            .filter(col("component").isNotNull() | (col("copies") > 1))
            .select("fingerprint", coalesce("component", "node").alias("component"))
        )
        joined = fingerprints.join(
            broadcast_if_small(scratch.store(duplicates)), "fingerprint", "left"
        )
        component_id = coalesce("component", "id").alias("component_id")
        return store(joined.select("id", "fingerprint", component_id))


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    max_distance: int = 3,
    grid: PopcountGrid = PopcountGrid(),
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns ``key``, ``fingerprint``, ``component_id`` (the group's smallest key) and ``kept``,
    which is true only for the document with that key. Other input columns are ignored.

    Texts are tokenized on ASCII whitespace, with A to Z lower-cased, and are never truncated.
    Null, empty and blank texts have fingerprint zero and so form one group. Rows with a null key
    are dropped, and duplicate keys are deduplicated by keeping the maximum text. Empty input gives
    an empty result.
    """
    fingerprints = compute_fingerprints(texts_by_id(docs, key, text), shingle)
    groups = group_fingerprints(fingerprints, max_distance, grid)
    return groups.withColumn(
        "kept", col("id") == col("component_id")
    ).withColumnRenamed("id", key)
