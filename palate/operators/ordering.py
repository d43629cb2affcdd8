"""Distributed row numbers and running sums that avoid sending a whole group to one task.

A window function sorts each window partition in a single task. These operators range-partition
the data instead, process each range independently and add an offset from the preceding ranges.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from palate.operators.sizing import shuffle_partitions
from palate.settings import SEED
from palate.sources.workspace import checkpoint

RANGE_COLUMN = "_range"
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 100


def number_rows(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    out: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each group, ordered by ``order_cols``.

    ``order_cols`` must define a total order. The number of groups should be small, because one row
    per partition and group is collected to the driver to compute the offsets.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {RANGE_COLUMN: spark_partition_id(), out: monotonically_increasing_id()}
        )
    )
    range_stats = (
        partitioned_df.groupBy(RANGE_COLUMN, *group_cols)
        .agg(F.min(out).alias("first_id"), count("*").alias("rows"))
        .toArrow()
        .sort_by(RANGE_COLUMN)
    )
    cumulative_counts, offsets = Counter(), []
    for stats in range_stats.to_pylist():
        group_key = tuple(stats[column] for column in group_cols)
        offsets.append(cumulative_counts[group_key] - stats["first_id"])
        cumulative_counts[group_key] += stats["rows"]
    offset_table = range_stats.select([RANGE_COLUMN, *group_cols]).append_column(
        "_shift", pa.array(offsets, pa.int64())
    )
    joined_df = partitioned_df.join(
        broadcast(df.sparkSession.createDataFrame(offset_table)),
        [RANGE_COLUMN, *group_cols],
    )
    return joined_df.select(*df.columns, (col(out) + col("_shift")).alias(out))


def range_count(spark: SparkSession) -> int:
    """Return the number of ranges needed to fill the session's shuffle partitions evenly."""
    return _RANGES_PER_PARTITION * shuffle_partitions(spark)


def with_quantile_ranges(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``RANGE_COLUMN``, bucketing ``value_col`` into ascending ranges of similar row count.

    As in Spark's sort, the boundaries are estimated from a sample and no rows are dropped. Unlike
    in Spark's sort, a row's range depends only on its value, so task retries are deterministic.
    """
    num_ranges = range_count(df.sparkSession)
    sample_df = df.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1)), SEED
    )
    quantiles = sample_df.approxQuantile(
        value_col, [i / num_ranges for i in range(1, num_ranges)], 0.5 / num_ranges
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=RANGE_COLUMN
    ).transform(df)
    return bucketed_df.select(
        *df.columns, col(RANGE_COLUMN).cast("int").alias(RANGE_COLUMN, metadata={})
    )


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    lead_cols: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add running sums and lead values within each group, ordered by ``order_col``.

    ``df`` needs a ``RANGE_COLUMN`` that increases with ``order_col``, which must be unique within
    a group. Group columns must not be null. Each column ``c`` in ``sum_cols`` produces
    ``c_so_far``, which includes the current row, and ``c_total``. Each column in ``lead_cols``
    produces ``next_c``, which is null in the last row.
    """
    sort_order, first_by = (desc, max_by) if descending else (asc, min_by)
    range_keys = [RANGE_COLUMN, *group_cols]

    group_window = Window.partitionBy(*group_cols).orderBy(sort_order(RANGE_COLUMN))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_stats_df = df.groupBy(*range_keys).agg(
        *(F.sum(c).alias(f"_sum_{c}") for c in sum_cols),
        *(first_by(c, order_col).alias(f"_first_{c}") for c in lead_cols),
    )
    offsets_df = range_stats_df.select(
        *range_keys,
        *(
            coalesce(F.sum(f"_sum_{c}").over(preceding_window), lit(0)).alias(
                f"_base_{c}"
            )
            for c in sum_cols
        ),
        *(F.sum(f"_sum_{c}").over(full_window).alias(f"{c}_total") for c in sum_cols),
        *(
            lead(f"_first_{c}").over(group_window).alias(f"_after_{c}")
            for c in lead_cols
        ),
    )

    range_window = Window.partitionBy(*range_keys).orderBy(sort_order(order_col))
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The join keys match the window's partition keys, so both share a single shuffle.
    return df.join(offsets_df.hint("shuffle_hash"), range_keys).select(
        *df.columns,
        *(
            (col(f"_base_{c}") + F.sum(c).over(running_window)).alias(f"{c}_so_far")
            for c in sum_cols
        ),
        *(f"{c}_total" for c in sum_cols),
        *(
            coalesce(lead(c).over(range_window), f"_after_{c}").alias(f"next_{c}")
            for c in lead_cols
        ),
    )
