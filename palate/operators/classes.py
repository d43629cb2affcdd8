"""Class frequencies: counting them, joining them to rows and filtering to frequent classes.

Frequencies are aggregated and joined back. A window partitioned by label would sort all rows of
the largest class, text included, in one task.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from palate.operators.ordering import number_rows
from palate.operators.sizing import SkewAwareLookup


def dataset_counts(
    df: DataFrame, label: str, stage_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute ``row_count`` and ``class_count`` after each cumulative filter stage, in one scan."""
    cumulative_filters = itertools.accumulate(stage_filters.values(), operator.and_)
    per_class_df = df.groupBy(label).agg(
        array(*map(count_if, cumulative_filters)).alias("rows")
    )
    totals = [
        struct(
            lit(name).alias("stage"),
            coalesce(F.sum(col("rows")[index]), lit(0)).alias("row_count"),
            count(when(col("rows")[index] > 0, col(label))).alias("class_count"),
        )
        for index, name in enumerate(stage_filters)
    ]
    return per_class_df.agg(array(*totals).alias("stages")).select(inline("stages"))


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    """Return each distinct non-null label with its row count as ``frequency``."""
    return (
        df.filter(col(label).isNotNull())
        .groupBy(label)
        .agg(count("*").alias("frequency"))
    )


def is_frequent(
    frequency: Column, total: Column, threshold: Column | int, share: float | None
) -> Column:
    """Check whether ``frequency`` exceeds the smaller of ``threshold`` and ``share * total``."""
    if share is None:
        return frequency > threshold
    # Use decimal arithmetic so that a class exactly at the share cutoff is always excluded.
    return (frequency > threshold) | (frequency > total * lit(Decimal(str(share))))


def frequent_classes(
    df: DataFrame, label: str, threshold: int = 3000, share: float | None = None
) -> DataFrame:
    """Return labels that pass ``is_frequent``, with ``frequency`` and ``share`` of all rows."""
    total = df.agg(count("*")).scalar()
    return (
        class_sizes(df, label)
        .filter(is_frequent(col("frequency"), total, threshold, share))
        .withColumn("share", col("frequency") / total)
    )


def threshold_sweep(
    df: DataFrame, label: str, thresholds: Sequence[int], share: float | None = None
) -> DataFrame:
    """Count frequent classes, their rows and their ``share`` of labelled rows per ``threshold``."""
    sizes_df = class_sizes(df, label).withColumn(
        "threshold", explode(lit(list(thresholds)))
    )
    total = df.agg(count("*")).scalar()
    sizes_df = sizes_df.withColumn(
        "kept", is_frequent(col("frequency"), total, sizes_df.threshold, share)
    )
    is_retained = col("kept")
    retained_count = F.sum(when(is_retained, col("frequency")).otherwise(0))
    return sizes_df.groupBy("threshold").agg(
        count_if(is_retained).alias("class_count"),
        retained_count.alias("row_count"),
        (retained_count / F.sum("frequency")).alias("share"),
    )


def keep_frequent_classes(
    df: DataFrame, label: str, threshold: int = 3000, share: float | None = None
) -> DataFrame:
    """Filter to rows in ``frequent_classes`` and add the class ``frequency``."""
    classes_df = frequent_classes(df, label, threshold, share).drop("share")
    return SkewAwareLookup(classes_df, label, "frequency").join(df, "inner")


def add_class_frequency(df: DataFrame, label: str) -> DataFrame:
    """Add each row's class size as ``frequency``; rows with a null label get 0."""
    joined_df = SkewAwareLookup(class_sizes(df, label), label, "frequency").join(
        df, "left"
    )
    return joined_df.withColumn("frequency", coalesce("frequency", lit(0)))


def sort_by_frequency(
    df: DataFrame, label: str, key: str, out: str = "sort_position"
) -> DataFrame:
    """Number rows from 1 by descending ``frequency``, then by label, then by their unique key."""
    numbered_df = number_rows(df, [desc("frequency"), label, key], out)
    return numbered_df.withColumn(out, col(out) + 1)
