"""Build the training corpus from raw reviews, with a standalone job for each preprocessing step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from palate.operators.classes import (
    add_class_frequency,
    dataset_counts,
    frequent_classes,
    keep_frequent_classes,
    sort_by_frequency,
    threshold_sweep,
)
from palate.operators.selection import cast_to_int, drop_null_rows, train_test_split
from palate.operators.sizing import SkewAwareLookup, repartition_if_needed
from palate.operators.text import concat_text, prepare_text, strip_special_chars
from palate.plans import inputs
from palate.settings import DEFAULTS, Settings
from palate.sources.scratch import checkpoint_table
from palate.sources.workspace import Lineage, Workspace

# Reviews with a null in any of these columns are dropped, even though price is not a feature.
MODEL_COLUMNS = ("country", "description", "points", "price", "variety")
NUMERIC_COLUMNS = ("points", "price")
TASTER_COLUMNS = ("taster_name", "taster_twitter_handle")


def build_corpus(
    reviews_df: DataFrame, stop_words: Sequence[str], settings: Settings
) -> DataFrame:
    """Filter to complete reviews of frequent varieties and stem them, keeping extra columns."""
    extra_cols = [
        name for name in reviews_df.columns if name not in ("review_id", *MODEL_COLUMNS)
    ]
    return (
        inputs.filter_frequent_classes(
            repartition_if_needed(reviews_df, "review_id"), "variety", settings
        )
        .transform(drop_null_rows, MODEL_COLUMNS)
        .transform(cast_to_int, NUMERIC_COLUMNS)
        .transform(prepare_text, "description", "stems", stop_words)
        .select(
            "review_id", "variety", "country", *NUMERIC_COLUMNS, "stems", *extra_cols
        )
    )


def _build_review_corpus(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    reviews_df = inputs.read_reviews(spark, source, *MODEL_COLUMNS, *TASTER_COLUMNS)
    return build_corpus(reviews_df, inputs.stop_words(spark, source), settings)


def get_stage_lineage(
    source: str, settings: Settings, *extra_setting_names: str
) -> Lineage:
    """Return a stage's lineage: its source, the class filter and any extra named settings."""
    names = ("class_rows", "class_share", *extra_setting_names)
    return {
        "source": source.rstrip("/"),
        **{name: getattr(settings, name) for name in names},
    }


def prepare_review_corpus(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the stemmed, complete reviews of frequent varieties as ``review_corpus``.

    Only the description is cleaned: stripping punctuation elsewhere would merge labels and turn a
    price of 15.0 into 150. The published table keeps the taster columns for models that use them.
    """
    corpus_df = _build_review_corpus(spark, source, settings)
    lineage = get_stage_lineage(source, settings)
    return (
        Workspace(spark)
        .publish("review_corpus", corpus_df, lineage)
        .drop(*TASTER_COLUMNS)
    )


def load_or_build_corpus(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    """Build and checkpoint the corpus if ``start_from`` is ``raw``, or read the published one.

    Raises:
        StaleStageError: If the published corpus was built with a different source or class filter.
    """
    if settings.start_from == "raw":
        return checkpoint_table(_build_review_corpus(spark, source, settings))
    return Workspace(spark).read("review_corpus", get_stage_lineage(source, settings))


def rated(corpus_df: DataFrame) -> DataFrame:
    """Filter to reviews with non-null ``points``. Only these get a feature vector."""
    return drop_null_rows(corpus_df, ["points"])


def assign_splits(df: DataFrame, key: str, settings: Settings) -> DataFrame:
    """Add ``split_name`` and ``fold`` columns using the configured split settings."""
    return train_test_split(
        df, key, settings.train_share, settings.folds, settings.seed
    )


def preparation_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and varieties remaining after each preparation stage."""
    reviews_df = inputs.read_reviews(spark, source, *MODEL_COLUMNS)
    classes_df = frequent_classes(
        reviews_df, "variety", settings.class_rows, settings.class_share
    )
    joined_df = SkewAwareLookup(classes_df, "variety", "frequency").join(
        reviews_df, "left"
    )
    parsed_df = cast_to_int(joined_df.withColumn("rating", col("points")), ["rating"])
    stage_filters = {
        "raw": lit(True),
        "frequent": col("frequency").isNotNull(),
        "complete": least(*(col(column).isNotNull() for column in MODEL_COLUMNS)),
        "numeric": col("rating").isNotNull(),
    }
    counts_df = dataset_counts(parsed_df, "variety", stage_filters)
    return counts_df.withColumnRenamed("class_count", "variety_count")


def list_frequent_varieties(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the varieties with enough reviews to be used as classes."""
    reviews_df = inputs.read_reviews(spark, source, "variety")
    return frequent_classes(
        reviews_df, "variety", settings.class_rows, settings.class_share
    )


def sweep_class_threshold(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = (10, 100, 300, 1000, 2000, 3000),
) -> DataFrame:
    """Count the varieties and reviews retained at each candidate class threshold.

    Each threshold replaces only ``class_rows``, so a variety above ``class_share`` is always kept.
    """
    reviews_df = inputs.read_reviews(spark, source, "variety")
    sweep_df = threshold_sweep(reviews_df, "variety", thresholds, settings.class_share)
    return sweep_df.withColumnRenamed("class_count", "variety_count")


def attach_variety_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Add the review count of its variety to each review."""
    return add_class_frequency(
        inputs.read_reviews(spark, source, "variety", "description"), "variety"
    )


def sort_by_variety_frequency(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Globally sort the reviews of frequent varieties by descending variety frequency."""
    reviews_df = inputs.read_reviews(spark, source, "variety", "title")
    frequent_df = keep_frequent_classes(
        reviews_df, "variety", settings.class_rows, settings.class_share
    )
    return sort_by_frequency(frequent_df, "variety", "review_id")


def drop_incomplete_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Select the model columns and drop reviews with a null in any of them."""
    return drop_null_rows(
        inputs.read_reviews(spark, source, *MODEL_COLUMNS), MODEL_COLUMNS
    )


def split_train_test(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each review's train/test split and validation fold, as used by all model jobs."""
    return assign_splits(
        inputs.read_reviews(spark, source, "variety"), "review_id", settings
    )


def strip_special_characters(spark: SparkSession, source: str) -> DataFrame:
    """Remove punctuation and non-ASCII characters from all model columns."""
    return strip_special_chars(
        inputs.read_reviews(spark, source, *MODEL_COLUMNS), MODEL_COLUMNS
    )


def append_metadata_to_text(spark: SparkSession, source: str) -> DataFrame:
    """Append the taster name and country to each description for use as text features."""
    text_cols = ("description", "taster_name", "country")
    full_text_df = concat_text(
        inputs.read_reviews(spark, source, *text_cols), text_cols, "full_text"
    )
    return full_text_df.select("review_id", "full_text")


def cast_points_and_price(spark: SparkSession, source: str) -> DataFrame:
    """Cast ``points`` and ``price`` to integers; malformed values become null."""
    return cast_to_int(
        inputs.read_reviews(spark, source, *NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )
