"""The inputs that several jobs start from."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from palate.errors import NothingToFitError
from palate.operators.classes import keep_frequent_classes
from palate.operators.classifiers import MAX_CLASSES
from palate.operators.selection import drop_null_rows, project_columns
from palate.operators.sizing import collect_bounded, repartition_if_needed
from palate.operators.text import prepare_text
from palate.settings import Settings
from palate.sources.tables import read_table

log = logging.getLogger(__name__)

# A stop list becomes part of the query plan.
MAX_STOP_WORDS = 100_000

Job = Callable[..., DataFrame]


def stop_words(spark: SparkSession, source: str) -> list[str]:
    """The entries of the stop list."""
    words = read_table(spark, source, "stop_words", "word")
    return collect_bounded(words, MAX_STOP_WORDS, "stop words")["word"].to_pylist()


def read_reviews(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """``review_id`` and ``columns`` of all reviews."""
    return read_table(spark, source, "tasting_reviews", "review_id", *columns)


def filter_frequent_classes(df: DataFrame, label: str, settings: Settings) -> DataFrame:
    """The rows whose label is frequent enough in ``df`` to be a class."""
    kept = keep_frequent_classes(df, label, settings.class_rows, settings.class_share)
    return kept.drop("frequency")


def tokenize_text_column(
    spark: SparkSession, source: str, df: DataFrame, text: str
) -> DataFrame:
    """The rows that have a ``text``, which is replaced by its unstemmed ``words``."""
    written = drop_null_rows(df, [text])
    return prepare_text(
        written, text, "words", stop_words(spark, source), stemmed=False
    ).drop(text)


def read_review_words(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """``review_id``, ``columns`` and ``words`` of the reviews that have a description."""
    rows = repartition_if_needed(
        read_reviews(spark, source, "description", *columns), "review_id"
    )
    return tokenize_text_column(spark, source, rows, "description")


def read_class_words(spark: SparkSession, source: str, settings: Settings) -> DataFrame:
    """``review_id``, ``variety`` and ``words`` of the described reviews of frequent varieties."""
    rows = repartition_if_needed(
        read_reviews(spark, source, "variety", "description"), "review_id"
    )
    return tokenize_text_column(
        spark, source, filter_frequent_classes(rows, "variety", settings), "description"
    )


def read_feed_messages(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """``message_id``, ``review_id`` and ``columns`` of each message, however often it came."""
    feed = read_table(spark, source, "review_feed", "message_id", "review_id", *columns)
    return repartition_if_needed(feed.distinct(), "message_id", scan=feed)


def read_stored_features(spark: SparkSession, source: str) -> DataFrame:
    """The stored feature vectors that are not null, labelled or not."""
    rows = read_table(
        spark, source, "review_features", "review_id", "variety", "features"
    )
    return drop_null_rows(rows, ["features"])


def read_logged_scores(spark: SparkSession, source: str) -> DataFrame:
    """The logged predictions, with the true class as ``label``."""
    columns = ("model_name", "split_name", "variety_index", "prediction", "probability")
    scores = read_table(spark, source, "model_scores", "review_id", *columns)
    return project_columns(scores, rename={"variety_index": "label"})


def class_labels(spark: SparkSession, source: str) -> dict[int, str]:
    """The logged models' dictionary from class index to variety."""
    table = read_table(spark, source, "class_labels", "class_index", "variety")
    labels = collect_bounded(table, MAX_CLASSES, "class labels")
    return dict(zip(labels["class_index"].to_pylist(), labels["variety"].to_pylist()))


def return_empty_if_no_rows(schema: str) -> Callable[[Job], Job]:
    """Let a job that finds no rows to fit on return no rows, in the given ``schema``."""

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def run(spark: SparkSession, source: str, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, source, *args, **kwargs)
            except NothingToFitError as reason:
                log.warning("%s is empty: %s", job.__name__, reason)
                return spark.createDataFrame([], schema)

        return run

    return decorate
