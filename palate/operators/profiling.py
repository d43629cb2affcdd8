"""Column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, when


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row, null, empty-string and exact distinct counts and maximum length.

    All columns are profiled in one scan, and values are pre-aggregated before the shuffle.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    # Placeholder rows ensure that every column is reported even if the table is empty.
    placeholder_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("rows")
    )
    value, row_count = col("value"), col("rows")
    return (
        value_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
