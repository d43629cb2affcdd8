"""Read and write fixed-size model artifacts on any file system supported by Spark."""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession


def write_artifact(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write a small Arrow table as a single Parquet file. ``path`` must not already exist."""
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def read_artifact(spark: SparkSession, path: str, sort_col: str) -> pa.Table:
    """Read a table written by ``write_artifact``, sorted by ``sort_col``."""
    return spark.read.parquet(path).toArrow().sort_by(sort_col)


def write_manifest(
    spark: SparkSession, manifest: dict[str, Any], model_dir: str
) -> None:
    """Write model metadata as a JSON manifest under ``model_dir``."""
    manifest_table = pa.table({"value": [json.dumps(manifest)]})
    spark.createDataFrame(manifest_table).write.text(f"{model_dir}/manifest")


def read_manifest(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Read the model metadata written by ``write_manifest``."""
    return json.loads(spark.read.text(f"{model_dir}/manifest").first().value)
