"""Intermediate tables materialized as Parquet in the shared directory.

Like a checkpoint, a scratch table truncates lineage and survives executor loss. Unlike a
checkpoint, it supports column pruning and gives the optimizer size statistics.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from palate.sources import files
from palate.sources.workspace import register_cleanup, get_shared_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_lock = threading.Lock()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files on completion instead of waiting for garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def collect_with_shuffle_cleanup(df: DataFrame) -> pa.Table:
    """Collect a bounded-size result as an Arrow table and delete its shuffle files. Thread-safe."""
    # The config is captured when the query is created, so the lock need not be held while it runs.
    with _shuffle_cleanup_lock, eager_shuffle_cleanup(df.sparkSession):
        query = df.select("*")
    return query.toArrow()


def clean_up_unused_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files, such as those left by an earlier model fit.

    Spark only detects them during driver garbage collection, which may not run for 30 minutes.
    """
    spark._jvm.System.gc()


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4()}"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that is deleted when the application exits."""
    path = _new_scratch_path(df.sparkSession)
    try:
        return _write(df, path)
    finally:
        files.delete_on_exit(df.sparkSession, path)


def checkpoint_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a scratch table with the same lifetime as a checkpoint."""
    path = _new_scratch_path(df.sparkSession)
    try:
        df.write.partitionBy(*partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        register_cleanup(df.sparkSession, path)


class Scratch:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._root = _new_scratch_path(spark)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        files.delete(self.spark, self._root)

    def new_folder(self) -> str:
        """Return a unique path that is cleaned up when the context exits."""
        return f"{self._root}/{uuid.uuid4()}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame backed by the written files."""
        path = self.new_folder()
        table = _write(df, path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables without waiting for the context to exit."""
        for table in tables:
            files.delete(self.spark, self._paths.pop(table))
