"""Helpers for reading tables as streams and running queries with the available-now trigger."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from palate.sources.tables import is_database
from palate.sources.workspace import Workspace

# These jobs never drop late data, so state grows without bound. Use RocksDB to keep it off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_stream_workspace(
    spark: SparkSession, name: str, stream_dir: str | None
) -> Workspace:
    """Return a workspace for a stream's checkpoint and output, at ``stream_dir`` or a new path."""
    return Workspace(spark, stream_dir or Workspace(spark).new_folder(name))


def read_stream(
    spark: SparkSession,
    source: str,
    name: str,
    schema: StructType,
    files_per_batch: int,
) -> DataFrame:
    """Read a table as a file stream with an explicit schema."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if is_database(spark, source):
        return reader.table(f"{source}.{name}").to(schema)
    # A glob pattern lets the path be either a single file or a directory. Raise maxFileAge so that
    # old files are never skipped; Spark's default is one week.
    pattern = f"{source}/{{{name}.parquet}}"
    return reader.option("maxFileAge", "36500d").schema(schema).parquet(pattern)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(writer: DataStreamWriter, workspace: Workspace) -> None:
    """Process all data that arrived since the last checkpoint in ``workspace``, then stop."""
    writer = writer.option("checkpointLocation", f"{workspace.root}/progress").trigger(
        availableNow=True
    )
    with _use_state_store_defaults(workspace.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
