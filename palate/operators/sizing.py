"""Size-aware helpers for collecting, broadcasting and repartitioning."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from palate.errors import SizeLimitExceededError

# Limits on key count and key length, which cap a broadcast lookup table at about 50 MB.
MAX_BROADCAST_KEYS = 200_000
_BROADCAST_KEY_BYTES = 256

MAX_BROADCAST_BYTES = 16 << 20


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame to the driver as an Arrow table.

    Raises:
        SizeLimitExceededError: If ``df`` has more than ``limit`` rows.
    """
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise SizeLimitExceededError(f"there are more than {limit} {description}")
    return table


def _estimate_value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, ArrayType):
        return 16 + 8 * coalesce(array_size(field.name), lit(0))
    return lit(8)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the estimated size fits in ``max_bytes``, else a sort-merge join.

    Columns must be numeric, string, binary or numeric arrays, and ``df`` must be cheap to read twice.
    """
    row_bytes = sum(map(_estimate_value_bytes, df.schema), lit(16).cast("long"))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    # Without a hint, Spark relies on the compressed file size and may broadcast either side.
    return broadcast(df) if total_bytes <= max_bytes else df.hint("merge")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_underpartitioned(scan: DataFrame) -> bool:
    """Return whether the scan has so few partitions that at least half the cores would be idle."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_splits = scan.rdd.getNumPartitions()
    if num_cores / 2 < num_splits <= num_cores:
        # Spark creates one split per core for a small file, but splits with no row group are empty.
        num_splits = scan.select(spark_partition_id()).distinct().count()
    return num_splits <= num_cores / 2


def repartition_if_needed(
    df: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` across all cores if ``scan`` (default: ``df``) has too few partitions.

    ``key`` should be evenly distributed. Large tables have enough splits and are never shuffled.
    """
    if _is_underpartitioned(df if scan is None else scan):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    return df


class SkewAwareLookup:
    """A lookup table with one row per string key, for joining to data with skewed join keys.

    The hot keys (the top keys by ``weight``, up to a size limit) are broadcast, so their rows are
    never shuffled. Usually this covers the whole table. Otherwise only rows with the remaining keys
    are shuffled, and none of those keys exceeds ``1 / max_broadcast_keys`` of the total weight.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        weight: str,
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> None:
        broadcastable_key = when(octet_length(key) <= _BROADCAST_KEY_BYTES, col(key))
        top_rows = (
            table.withColumn(key, broadcastable_key)
            .orderBy(desc(weight), key)
            .limit(max_broadcast_keys + 1)
            .toArrow()
        )
        hot_rows = top_rows.slice(0, max_broadcast_keys)
        hot_rows = hot_rows.filter(hot_rows[key].is_valid())
        self.table = table
        self.key = key
        self.head = hot_rows
        self.is_whole = hot_rows.num_rows == top_rows.num_rows

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the lookup table by key; ``how`` is ``inner``, ``left`` or ``left_semi``."""
        hot_lookup = broadcast(df.sparkSession.createDataFrame(self.head))
        if self.is_whole:
            joined_df = df.join(hot_lookup, self.key, how)
        else:
            flagged_df = df.join(
                hot_lookup.select(self.key, lit(True).alias("_hit")), self.key, "left"
            )
            is_hot_or_null = col("_hit").isNotNull() | col(self.key).isNull()
            broadcast_joined_df = (
                flagged_df.filter(is_hot_or_null)
                .drop("_hit")
                .join(hot_lookup, self.key, how)
            )
            shuffle_joined_df = (
                flagged_df.filter(~is_hot_or_null)
                .drop("_hit")
                .join(self.table, self.key, how)
            )
            joined_df = broadcast_joined_df.unionByName(shuffle_joined_df)
        return joined_df.select(
            *df.columns, *(c for c in joined_df.columns if c not in df.columns)
        )
