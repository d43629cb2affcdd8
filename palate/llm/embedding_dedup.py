"""Near-duplicate vector detection with an epsilon grid order join (Böhm et al., 2001).

Two unit vectors have cosine similarity of at least ``t`` if and only if their distance is at most
``epsilon = sqrt(2 - 2t)``. Vectors are sorted by their cell in a grid of that width on the leading
principal axes, so each interval of the sorted sequence has a small bounding box. Projection never
increases distances, so interval pairs whose boxes are more than epsilon apart can be pruned. The
remaining pairs are split recursively: with Spark joins down to blocks, then within a task down to
chunks that are compared by matrix multiplication.

The join is exact. Pruning depends on the variance along the leading axes: if the vectors are spread
evenly over many dimensions, little is pruned and compute grows quadratically. Disk usage does not:
each task joins a *tile* (a pair of *bands* of consecutive blocks), and tiles are shuffled in waves
that each hold only a few replicas of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    size,
    transform,
    when,
)

from palate.llm.batches import run_starts
from palate.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    contract_edges,
)
from palate.llm.rows import select_unique_by_id
from palate.operators.ordering import number_rows
from palate.operators.pca import MAX_WIDTH, PrincipalAxes
from palate.operators.sizing import (
    broadcast_if_small,
    collect_bounded,
    shuffle_partitions,
)
from palate.operators.sparse_rows import matrix_to_lists, lists_to_matrix
from palate.sources.scratch import Scratch, eager_shuffle_cleanup, store
from palate.sources.workspace import temporary_checkpoints

_EDGE_COUNT_SCHEMA = f"{EDGE_SCHEMA}, n_links long"
_MEMBER_COLUMNS = ("node", "copies", "unit", "place")
_FAN_OUT = 32
_CHUNK_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9

# Each vector is shuffled once per band, so bands are as large as task memory and _MIN_BANDS allow.
_MIN_BANDS = 8
_BAND_BYTES = 32 << 20
_REPLICAS_PER_WAVE = 4


class _Interval(NamedTuple):
    """A contiguous slice of the sorted vectors.

    ``halves`` returns views, so updates to their ``n_links`` are visible in the parent interval.
    """

    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    places: np.ndarray
    n_links: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Interval:
        nodes, copies, *list_columns = (
            table[name].combine_chunks() for name in _MEMBER_COLUMNS
        )
        unit_vectors, projections = (
            lists_to_matrix(column, len(column[0])) for column in list_columns
        )
        return cls(
            nodes.to_numpy(),
            copies.to_numpy(),
            unit_vectors,
            projections,
            np.zeros(len(nodes), int),
        )

    def halves(self) -> list[_Interval]:
        if len(self.nodes) <= _CHUNK_SIZE:
            return [self]
        middle = math.ceil(len(self.nodes) / (2 * _CHUNK_SIZE)) * _CHUNK_SIZE
        return [
            _Interval(*half)
            for half in zip(*(np.split(field, [middle]) for field in self))
        ]

    def gap_to(self, other: _Interval) -> float:
        """Return the minimum distance between the two intervals' bounding boxes."""
        gap_below = other.places.min(axis=0) - self.places.max(axis=0)
        gap_above = self.places.min(axis=0) - other.places.max(axis=0)
        return float(np.linalg.norm(np.maximum(gap_below, gap_above).clip(0)))


def _cosine_to_distance(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)


def _join_intervals(
    left: _Interval, right: _Interval, threshold: float
) -> Iterator[Edges]:
    """Yield the similarity edges between two intervals and update their ``n_links`` in place.

    Pass the same interval twice for a self-join.
    """
    if left.gap_to(right) > _cosine_to_distance(threshold):
        return
    if max(len(left.nodes), len(right.nodes)) > _CHUNK_SIZE:
        left_halves = left.halves()
        for index, left_half in enumerate(left_halves):
            for right_half in left_halves[index:] if left is right else right.halves():
                yield from _join_intervals(left_half, right_half, threshold)
        return
    adjacency = left.units @ right.units.T >= threshold
    if adjacency.any():
        adjacency = np.triu(adjacency, 1) if left is right else adjacency
        left.n_links[:] += adjacency @ right.copies
        right.n_links[:] += left.copies @ adjacency
        i, j = np.nonzero(adjacency)
        yield left.nodes[i], right.nodes[j]


def _merge_bounding_boxes(
    boxes: DataFrame, group_size: int, dimensions: int
) -> DataFrame:
    """Merge every ``group_size`` consecutive boxes (``interval``, ``low``, ``high``) into one."""
    return boxes.groupBy(expr(f"`interval` div {group_size}").alias("interval")).agg(
        array(*(F.min(col("low")[axis]) for axis in range(dimensions))).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in range(dimensions))).alias("high"),
    )


def find_close_interval_pairs(
    boxes: DataFrame, dimensions: int, epsilon: float, scratch: Scratch
) -> DataFrame:
    """Return the interval pairs ``left <= right`` whose bounding boxes are within ``epsilon``.

    The search is hierarchical: intervals are compared only if their parent intervals are close.
    """
    if boxes.count() == 1:
        return boxes.select(
            col("interval").alias("left"), col("interval").alias("right")
        )
    parent_boxes = scratch.store(_merge_bounding_boxes(boxes, _FAN_OUT, dimensions))
    pairs = find_close_interval_pairs(parent_boxes, dimensions, epsilon, scratch)
    pairs = pairs.toDF("left_parent", "right_parent")
    for side in ("left", "right"):
        children = boxes.select(
            expr(f"`interval` div {_FAN_OUT}"), "interval", "low", "high"
        )
        children = children.toDF(f"{side}_parent", side, f"{side}_low", f"{side}_high")
        pairs = pairs.join(children, f"{side}_parent")
    squared_distance = " + ".join(
        f"pow(greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0), 2)"
        for i in range(dimensions)
    )
    is_close = (col("left") <= col("right")) & (expr(squared_distance) <= epsilon**2)
    return scratch.store(pairs.filter(is_close).select("left", "right"))


def _rank_by_grid_cell(
    points: DataFrame,
    vector_size: int,
    dimensions: int,
    epsilon: float,
    scratch: Scratch,
) -> DataFrame:
    """Return each point's ``unit`` vector, PCA projection (``place``) and ``rank`` by grid cell."""

    @arrow_udf("array<double>")
    def normalise(vectors: pa.Array) -> pa.Array:
        matrix = lists_to_matrix(vectors, vector_size)
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return matrix_to_lists(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))

    unit_vectors = scratch.store(
        points.select("node", "copies", normalise("vector").alias("unit"))
    )
    projected = PrincipalAxes.fit(unit_vectors, "unit", dimensions).transform(
        unit_vectors, "unit", "place"
    )
    projected = projected.withColumn(
        "cell", transform("place", lambda x: floor(x / epsilon))
    )
    ranked = number_rows(projected, ["cell", "node"], "rank")
    scratch.discard(unit_vectors)
    return ranked


def _assign_tiles(pairs: DataFrame, blocks_per_band: int) -> DataFrame:
    """Assign close block ``pairs`` to tiles and return the distinct (``tile``, ``block``) rows."""
    left_band = f"(`left` div {blocks_per_band})"
    right_band = f"(`right` div {blocks_per_band})"
    tile = expr(f"{right_band} * ({right_band} + 1) div 2 + {left_band}").alias("tile")
    return pairs.select(tile, explode(array("left", "right")).alias("block")).distinct()


def _find_similarity_edges(
    points: DataFrame,
    vector_size: int,
    threshold: float,
    dimensions: int,
    block_size: int,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield one DataFrame of edges and partial link counts per wave.

    Each row connects ``node`` to ``parent`` and contributes ``n_links`` to the degree of ``node``.
    """

    def join_bands(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        band_starts = run_starts(
            tile["rank"].to_numpy() // (blocks_per_band * block_size)
        )
        bands = [
            _Interval.of(tile[start:end])
            for start, end in pairwise([*band_starts, len(tile)])
        ]
        star_edges = contract_edges(_join_intervals(bands[0], bands[-1], threshold))
        rows = [
            np.stack([nodes, parents, np.zeros_like(nodes)])
            for nodes, parents in star_edges
        ]
        rows += [
            np.stack([x.nodes, x.nodes, x.n_links])[:, x.n_links > 0] for x in bands
        ]
        return pa.table(list(np.hstack(rows)), ["node", "parent", "n_links"])

    dimensions = min(dimensions, vector_size)
    epsilon = _cosine_to_distance(threshold)
    ranked = _rank_by_grid_cell(points, vector_size, dimensions, epsilon, scratch)
    point_boxes = ranked.select("rank", "place", "place").toDF(
        "interval", "low", "high"
    )
    boxes = scratch.store(_merge_bounding_boxes(point_boxes, block_size, dimensions))
    n_blocks = boxes.count()
    block_bytes = 8 * (vector_size + dimensions) * block_size
    blocks_per_band = max(
        min(math.ceil(n_blocks / _MIN_BANDS), _BAND_BYTES // block_bytes), 1
    )
    tiles = scratch.store(
        _assign_tiles(
            find_close_interval_pairs(boxes, dimensions, epsilon, scratch),
            blocks_per_band,
        )
    )
    n_waves = math.ceil(tiles.count() / (_REPLICAS_PER_WAVE * n_blocks))

    n_tasks = shuffle_partitions(points.sparkSession)
    task_id = expr(f"int(tile div {n_waves} % {n_tasks})").alias("task")
    members = ranked.withColumn("block", expr(f"rank div {block_size}"))
    for wave in range(n_waves):
        yield scratch.store(
            members.join(
                broadcast_if_small(tiles.filter(col("tile") % n_waves == wave)), "block"
            )
            .select(task_id, "tile", "rank", *_MEMBER_COLUMNS)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "tile")
            .applyInArrow(join_bands, _EDGE_COUNT_SCHEMA)
        )


@temporary_checkpoints()
def group_similar_vectors(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    dimensions: int = 8,
    block_size: int = 4096,
) -> DataFrame:
    """Group vectors into connected components by cosine similarity.

    Two vectors are linked if their similarity, in double precision, is at least ``threshold``.
    Returns ``key``, ``n_links`` (the number of direct neighbours), ``component_id`` (the smallest
    key in the component) and ``kept`` (true only for the vector with that key). Other input columns
    are ignored. The grid's ``dimensions`` and ``block_size`` (vectors per block) affect only
    performance.

    Identical vectors are deduplicated before the join and are all linked to each other. Vectors
    that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of
    different lengths are never linked. Rows with a null key are dropped, and rows with the same key
    are merged into one record with the maximum vector. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    spark = embeddings.sparkSession
    values = col(vector).cast("array<double>")
    is_valid = forall(values, lambda x: F.abs(x) < math.inf) & exists(
        values, lambda x: x != 0
    )
    rows = select_unique_by_id(embeddings, key, vector=when(is_valid, values))

    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        by_vector = rows.dropna().groupBy("vector")
        points = scratch.store(
            by_vector.agg(F.min("id").alias("node"), count("*").alias("copies"))
        )
        vector_sizes = collect_bounded(
            points.select(size("vector")).distinct(), MAX_WIDTH, "lengths"
        )
        edge_dfs = [spark.createDataFrame([], _EDGE_COUNT_SCHEMA).limit(0)]
        for vector_size in vector_sizes.column(0).to_pylist():
            same_size_points = points.filter(size("vector") == vector_size)
            edge_dfs += _find_similarity_edges(
                same_size_points,
                vector_size,
                threshold,
                dimensions,
                block_size,
                scratch,
            )
        edges = scratch.store(reduce(DataFrame.unionByName, edge_dfs))
        components = connected_components(
            edges.filter("n_links = 0").drop("n_links"), scratch
        )
        degrees = scratch.store(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        )

        duplicates = broadcast_if_small(points.filter(col("copies") > 1))
        members = (
            rows.dropna()
            .join(duplicates, "vector", "left")
            .unionByName(rows.filter(col("vector").isNull()), allowMissingColumns=True)
            .withColumn("node", coalesce("node", "id"))
            .join(broadcast_if_small(degrees), "node", "left")
            .join(broadcast_if_small(components), "node", "left")
            .fillna({"copies": 1, "n_links": 0})
        )
        component_id = coalesce("component", "node")
        return store(
            members.select(
                col("id").alias(key),
                (col("n_links") + col("copies") - 1).alias("n_links"),
                component_id.alias("component_id"),
                (col("id") == component_id).alias("kept"),
            )
        )
