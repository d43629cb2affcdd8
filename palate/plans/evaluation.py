"""Jobs that evaluate models from their logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from palate.operators import ensemble, metrics, roc, sketches
from palate.operators.categories import decode_labels
from palate.operators.selection import TEST, drop_null_rows, filter_split
from palate.operators.sizing import repartition_if_needed
from palate.plans import inputs
from palate.sources.workspace import checkpoint

MODEL_AND_SPLIT = ("model_name", "split_name")
_POINT_COLUMNS = ("point_index", "threshold", "fpr", "tpr")


def _add_variety_names(
    spark: SparkSession, source: str, scores: DataFrame
) -> DataFrame:
    labels = inputs.class_labels(spark, source)
    decoded_df = decode_labels(scores, "label", labels, "variety")
    return decode_labels(decoded_df, "prediction", labels, "predicted_variety")


def _read_repartitioned_scores(spark: SparkSession, source: str) -> DataFrame:
    return repartition_if_needed(inputs.read_logged_scores(spark, source), "review_id")


def decode_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Map the logged class indices back to variety names."""
    decoded_df = _add_variety_names(
        spark, source, inputs.read_logged_scores(spark, source)
    )
    confidence = get("probability", "prediction").alias("confidence")
    return decoded_df.select(
        "review_id", "model_name", "variety", "predicted_variety", confidence
    )


def prediction_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return 20 test predictions per model for manual inspection."""
    test_df = filter_split(inputs.read_logged_scores(spark, source), TEST)
    preview_df = metrics.prediction_preview(test_df, "review_id", ["model_name"])
    return _add_variety_names(spark, source, preview_df).select(
        "model_name",
        "review_id",
        "variety",
        col("label").alias("variety_index"),
        "probability",
        "prediction",
        "predicted_variety",
    )


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count rows by true and predicted class, per model and split."""
    matrix_df = metrics.confusion_matrix(
        inputs.read_logged_scores(spark, source), MODEL_AND_SPLIT
    )
    return matrix_df.withColumnRenamed("label", "variety_index")


def per_class_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-class precision, recall and F1 to find the varieties a model misclassifies."""
    return metrics.class_metrics(
        inputs.read_logged_scores(spark, source), MODEL_AND_SPLIT
    )


def weighted_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute accuracy and class-weighted precision, recall and F1 per model and split."""
    return metrics.weighted_metrics(
        inputs.read_logged_scores(spark, source), MODEL_AND_SPLIT
    )


def overfit_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare each model's training error with its test error."""
    return metrics.overfit_check(
        inputs.read_logged_scores(spark, source), ["model_name"]
    )


def accuracy_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's test accuracy by country to show where it underperforms."""
    countries = drop_null_rows(
        inputs.read_reviews(spark, source, "country"), ["country"]
    )
    test_df = filter_split(inputs.read_logged_scores(spark, source), TEST).join(
        countries, "review_id"
    )
    return metrics.accuracy_error(test_df, ["model_name", "country"]).drop("error")


def confidence_ensemble(spark: SparkSession, source: str) -> DataFrame:
    """Select the logged prediction of the most confident model for each review."""
    scores = inputs.read_logged_scores(spark, source)
    return ensemble.confidence_ensemble(
        scores, "review_id", ["split_name", "label"]
    ).select(
        "review_id",
        *MODEL_AND_SPLIT,
        col("label").alias("variety_index"),
        "prediction",
        "confidence",
        "member_count",
        "agreeing_count",
    )


def ensemble_gain(spark: SparkSession, source: str) -> DataFrame:
    """Measure the ensemble's accuracy gain over each member model on the same test reviews."""
    scores = inputs.read_logged_scores(spark, source)
    return ensemble.ensemble_gain(scores, "review_id", judged=col("split_name") == TEST)


def confidence_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare each model's confidence with its observed accuracy on the test split."""
    return ensemble.calibration(
        filter_split(inputs.read_logged_scores(spark, source), TEST)
    )


def compare_models(spark: SparkSession, source: str) -> DataFrame:
    """Compare the logged models and their ensemble on the test split."""
    all_scores = ensemble.with_ensemble(
        inputs.read_logged_scores(spark, source), "review_id"
    )
    return ensemble.compare_models(checkpoint(filter_split(all_scores, TEST)))


def one_vs_rest_scores(spark: SparkSession, source: str) -> DataFrame:
    """Explode each probability array into one labelled score per class."""
    scores = inputs.read_logged_scores(spark, source)
    return roc.one_vs_rest_scores(scores, ["review_id", *MODEL_AND_SPLIT])


def roc_per_class(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC curve of each class, per model and split."""
    points = roc.roc_per_class(
        _read_repartitioned_scores(spark, source), MODEL_AND_SPLIT
    )
    return points.select(*MODEL_AND_SPLIT, "class_index", *_POINT_COLUMNS)


def auc_per_class(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC AUC of each class, per model and split."""
    return roc.auc_per_class(_read_repartitioned_scores(spark, source), MODEL_AND_SPLIT)


def roc_micro(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact micro-averaged ROC curve and its AUC, per model and split."""
    points = roc.roc_micro(_read_repartitioned_scores(spark, source), MODEL_AND_SPLIT)
    return roc.with_auc(points, MODEL_AND_SPLIT).select(
        *MODEL_AND_SPLIT, *_POINT_COLUMNS, "auc"
    )


def roc_macro(spark: SparkSession, source: str) -> DataFrame:
    """Compute the macro-averaged ROC curve and its AUC, per model and split."""
    class_curves = roc.roc_per_class(
        _read_repartitioned_scores(spark, source), MODEL_AND_SPLIT
    )
    return roc.roc_macro(class_curves, MODEL_AND_SPLIT)


def approx_auc_per_class(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per-class AUC in a single pass, accurately enough to report two decimal places."""
    return sketches.approx_auc_per_class(
        _read_repartitioned_scores(spark, source), MODEL_AND_SPLIT
    )


def approx_roc_curves(spark: SparkSession, source: str) -> DataFrame:
    """Approximate each class's ROC curve with 101 points for plotting."""
    return sketches.approx_roc_curves(
        _read_repartitioned_scores(spark, source), MODEL_AND_SPLIT
    )
