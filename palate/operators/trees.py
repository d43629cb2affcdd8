"""Inspect fitted tree and forest models, whose size is bounded by tree depth and count."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, struct

from palate.sources.scratch import Scratch


@dataclass(frozen=True)
class Node:
    """A tree node with its per-class training row counts and, unless it is a leaf, its split."""

    class_rows: np.ndarray
    slot: int | None = None
    threshold: float | None = None


# Nodes keyed by id, in pre-order. The root is 1, and node n has children 2n and 2n + 1.
Tree = dict[int, Node]


def read_trees(spark: SparkSession, model: Transformer) -> list[Tree]:
    """Extract the trees of a tree or forest model.

    The model is saved and read back, because Python can only access the nodes in serialized form.
    """
    with Scratch(spark) as scratch:
        model_path = scratch.new_folder()
        model.save(model_path)
        nodes_df = spark.read.parquet(f"{model_path}/data")
        if "treeID" not in nodes_df.columns:
            nodes_df = nodes_df.select(
                lit(0).alias("treeID"), struct("*").alias("nodeData")
            )
        nodes = nodes_df.select("treeID", "nodeData.*").toArrow()

    trees: list[Tree] = []
    for row in nodes.sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    ).to_pylist():
        if row["id"] == 0:
            trees.append({})
            node_ids = {0: 1}
        node_id, split = node_ids[row["id"]], ()
        if row["leftChild"] >= 0:
            node_ids |= {
                row["leftChild"]: 2 * node_id,
                row["rightChild"]: 2 * node_id + 1,
            }
            split = (
                row["split"]["featureIndex"],
                row["split"]["leftCategoriesOrThreshold"][0],
            )
        trees[-1][node_id] = Node(np.array(row["impurityStats"]), *split)
    return trees
