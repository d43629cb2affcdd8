"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from palate.operators.sizing import broadcast_if_small
from palate.sources.scratch import Scratch

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def _contract_to_stars(edge_batches: list[Edges]) -> Edges:
    """Connect each node to the smallest node in its component by hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.hstack(edge_batches), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[root]
    return nodes[is_child], nodes[root[is_child]]


def contract_edges(
    batches: Iterable[Edges], buffer_size: int = EDGES_PER_TASK
) -> Iterator[Edges]:
    """Contract a task's edge stream into star graphs in bounded memory, preserving connectivity.

    For a group of near-duplicates, the task emits about one edge per member instead of per pair.
    """
    buffer, count = [], 0
    for edges in batches:
        buffer.append(edges)
        count += len(edges[0]) + 1
        if count >= buffer_size:
            yield _contract_to_stars(buffer)
            buffer, count = [], 0
    if buffer:
        yield _contract_to_stars(buffer)


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )
        for stars in contract_edges(edge_batches, 2 * edges_per_task):
            yield pa.record_batch(list(stars), ["node", "parent"])

    num_partitions = edges.count() // edges_per_task + 1
    return edges.repartition(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    nodes = edges.select(posexplode(array("parent", "node")).alias("is_child", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).count() == 0


def _run_star_round(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Run a large-star and a small-star step (Kiveris et al., 2014) without adjacency lists."""

    def join_min_parent(df: DataFrame, key: str) -> DataFrame:
        min_parents = scratch.store(
            df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        return df.join(
            broadcast_if_small(min_parents.withColumnRenamed("node", key)), key, "left"
        )

    new_parent = coalesce("least", "parent").alias("parent")
    large = scratch.store(
        join_min_parent(edges, "parent").select("node", new_parent).distinct()
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    small = join_min_parent(large, "node").select(
        child.alias("node"), col("least").alias("parent")
    )
    return small.distinct()


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` is a materialized table of undirected ``node`` and ``parent`` pairs. The smallest node
    of each component is omitted from the result, which is valid only while ``scratch`` is open.
    """
    stars = scratch.store(_contract_partitions(edges, edges_per_task))
    while not _is_star_forest(stars):
        with Scratch(scratch.spark) as round_scratch:
            next_edges = round_scratch.store(_run_star_round(stars, round_scratch))
            scratch.discard(stars)
            stars = scratch.store(_contract_partitions(next_edges, edges_per_task))
    return stars.withColumnRenamed("parent", "component")
