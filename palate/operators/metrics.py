"""Accuracy, precision, recall and F1.

``scored_df`` is any DataFrame with the class index columns ``label`` and ``prediction``; rows
without a label are ignored. ``group_cols`` lists the columns to group by, such as the model and
the split. Counts are partially aggregated in each task, so very little data is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    try_divide,
    when,
)

from palate.functions.numbers import ratio_or_zero
from palate.operators.selection import TEST, TRAIN


def filter_labelled(scored_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``label``."""
    return scored_df.filter(col("label").isNotNull())


def _is_correct() -> Column:
    return col("prediction") == col("label")


def accuracy_error(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``correct_rows``, ``accuracy`` and ``error`` per group."""
    row_count = F.count("*")
    correct_count = count_if(_is_correct())
    return (
        filter_labelled(scored_df)
        .groupBy(*group_cols)
        .agg(
            row_count.alias("row_count"),
            correct_count.alias("correct_rows"),
            try_divide(correct_count, row_count).alias("accuracy"),
            try_divide(row_count - correct_count, row_count).alias("error"),
        )
    )


def overfit_check(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pivot row count and error by ``split_name`` and add ``gap``, test minus training error."""
    row_counts, errors = {}, {}
    for name in (TRAIN, TEST):
        in_split = col("split_name") == name
        row_counts[name] = count_if(in_split)
        errors[name] = try_divide(count_if(in_split & ~_is_correct()), row_counts[name])
    return (
        filter_labelled(scored_df)
        .groupBy(*group_cols)
        .agg(
            *(count.alias(f"{name}_rows") for name, count in row_counts.items()),
            *(error.alias(f"{name}_error") for name, error in errors.items()),
            (errors[TEST] - errors[TRAIN]).alias("gap"),
        )
    )


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``share_of_class`` per observed ``label`` and ``prediction``."""
    grouped = filter_labelled(scored_df).groupBy(*group_cols, "label", "prediction")
    counts_df = grouped.agg(F.count("*").alias("row_count"))
    class_total = F.sum("row_count").over(Window.partitionBy(*group_cols, "label"))
    return counts_df.withColumn("share_of_class", col("row_count") / class_total)


def f1_score(
    true_positives: Column, support: Column, predicted_count: Column
) -> Column:
    """Compute a class's F1 score, the harmonic mean of precision and recall, from its counts."""
    return ratio_or_zero(2 * true_positives, support + predicted_count)


def class_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each actual or predicted ``class_index``."""
    confusion_df = confusion_matrix(scored_df, group_cols).withColumn(
        "class_index", explode(array_distinct(array("label", "prediction")))
    )
    is_actual = col("label") == col("class_index")
    is_predicted = col("prediction") == col("class_index")
    support, predicted_count, true_positives = (
        F.sum(when(condition, col("row_count")).otherwise(0))
        for condition in (is_actual, is_predicted, _is_correct())
    )
    return confusion_df.groupBy(*group_cols, "class_index").agg(
        support.alias("true_rows"),
        predicted_count.alias("predicted_rows"),
        true_positives.alias("correct_rows"),
        ratio_or_zero(true_positives, predicted_count).alias("class_precision"),
        ratio_or_zero(true_positives, support).alias("class_recall"),
        f1_score(true_positives, support, predicted_count).alias("class_f1"),
    )


def weighted_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``accuracy`` and support-weighted precision, recall and F1."""
    support = col("true_rows")
    row_count = F.sum("true_rows")
    return (
        class_metrics(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            row_count.alias("row_count"),
            (F.sum("correct_rows") / row_count).alias("accuracy"),
            *(
                (F.sum(col(f"class_{name}") * support) / row_count).alias(
                    f"weighted_{name}"
                )
                for name in ("precision", "recall", "f1")
            ),
        )
    )


def prediction_preview(
    scored_df: DataFrame, key: str, group_cols: Sequence[str], n: int = 20
) -> DataFrame:
    """Return the ``n`` rows with the smallest ``key`` in each group, including unlabelled rows.

    Spark applies the per-group limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(key))
    return (
        scored_df.withColumn("_position", row_number)
        .filter(col("_position") <= n)
        .drop("_position")
    )
