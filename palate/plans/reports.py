"""Evaluation reports for an experiment's predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from palate.functions.vectors import array_literal
from palate.operators import roc
from palate.operators.metrics import confusion_matrix, overfit_check, weighted_metrics
from palate.operators.selection import TEST, filter_split
from palate.sources.scratch import checkpoint_table, eager_shuffle_cleanup
from palate.sources.workspace import Workspace


def report_metrics(name: str, predictions_df: DataFrame) -> DataFrame:
    """Report each model's train and test errors and its test metrics as ``<name>_metrics``."""
    group_cols = ["model_name"]
    test_metrics_df = weighted_metrics(
        filter_split(predictions_df, TEST), group_cols
    ).drop("row_count")
    metrics_df = overfit_check(predictions_df, group_cols).join(
        test_metrics_df, group_cols, "left"
    )
    return Workspace(predictions_df.sparkSession).report(f"{name}_metrics", metrics_df)


def publish_test_predictions(predictions_df: DataFrame, model_name: str) -> DataFrame:
    """Publish a model's test predictions and probabilities as ``<model_name>_test_predictions``."""
    test_df = filter_split(predictions_df, TEST).filter(col("model_name") == model_name)
    return Workspace(predictions_df.sparkSession).publish(
        f"{model_name}_test_predictions", test_df
    )


def report_confusion(
    name: str, predictions_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Report each model's test confusion matrix, labelled by variety, as ``<name>_confusion``."""
    label_array = array_literal(labels, "string")
    confusion_df = confusion_matrix(
        filter_split(predictions_df, TEST), ["model_name"]
    ).select(
        "model_name",
        get(label_array, "label").alias("variety"),
        get(label_array, "prediction").alias("predicted_variety"),
        "row_count",
        "share_of_class",
    )
    return Workspace(predictions_df.sparkSession).report(
        f"{name}_confusion", confusion_df
    )


def build_roc_report(test_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Union one model's per-class, micro-averaged and macro-averaged ROC curves.

    ``labels`` maps class indices to the names of the per-class curves.
    """
    group_cols = ["model_name"]
    class_name = get(array_literal(labels, "string"), "class_index")
    with eager_shuffle_cleanup(test_df.sparkSession):
        class_curves_df = checkpoint_table(roc.roc_per_class(test_df, group_cols))
        curves = [
            (
                "class",
                class_name,
                roc.with_auc(class_curves_df, [*group_cols, "class_index"]),
            ),
            (
                "micro",
                lit("micro"),
                roc.with_auc(roc.roc_micro(test_df, group_cols), group_cols),
            ),
            ("macro", lit("macro"), roc.roc_macro(class_curves_df, group_cols)),
        ]
    curve_dfs = (
        curve_df.withColumns({"curve_kind": lit(kind), "curve_name": name}).select(
            "curve_kind", "curve_name", "point_index", "fpr", "tpr", "auc"
        )
        for kind, name, curve_df in curves
    )
    return reduce(DataFrame.unionByName, curve_dfs)
