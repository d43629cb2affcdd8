"""Training and scoring of Spark ML classifiers with string labels."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, struct, when, xxhash64

from palate.errors import NothingToFitError
from palate.functions.vectors import array_literal, array_argmax, array_gather
from palate.operators.categories import decode_labels
from palate.operators.classes import class_sizes
from palate.operators.concurrency import max_concurrent_fits
from palate.operators.logistic import fit_with_projection
from palate.operators.pca import PrincipalAxes
from palate.operators.sizing import collect_bounded
from palate.operators.vectors import to_vector_column
from palate.settings import SEED
from palate.sources.artifacts import read_manifest, write_manifest
from palate.sources.scratch import clean_up_unused_shuffles
from palate.sources.workspace import checkpoint

# A model has parameters for every class and is sent to every task.
MAX_CLASSES = 10_000

# Training makes many passes. Below this row count, a task costs more to launch than to run.
_MIN_ROWS_PER_TASK = 3000
_MAX_ROWS_PER_TASK = 30_000
_TARGET_TASKS = 8

# Dense features up to this size are checkpointed to avoid recomputing the projection for every fit.
MAX_DENSE_BYTES = 2 << 30

# Information gain below this value is just rounding error.
_MIN_GAIN = 1e-12

Preparation = Callable[[DataFrame, str, str], Transformer]


class Projection(Protocol):
    """Maps sparse vectors or tokens to much larger dense vectors of length ``width``."""

    width: int
    axes: PrincipalAxes | None

    def project(self, df: DataFrame, column: str) -> DataFrame: ...


def max_dense_copies(row_count: int, width: int) -> int:
    """Return how many dense tables of the given shape fit within ``MAX_DENSE_BYTES``."""
    return MAX_DENSE_BYTES // max(8 * row_count * width, 1)


def logistic_regression(
    penalty: float = 0.0, l1_share: float = 0.0, max_iterations: int = 100
) -> Estimator:
    """Build a multinomial logistic regression estimator with intercepts.

    The elastic net penalty applies to standardised coefficients.
    """
    return LogisticRegression(
        family="multinomial",
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
    )


def decision_tree(
    max_depth: int = 5, impurity: str = "gini", max_bins: int = 32, seed: int = SEED
) -> Estimator:
    """Build a decision tree estimator."""
    return DecisionTreeClassifier(
        maxDepth=max_depth,
        impurity=impurity,
        maxBins=max_bins,
        minInfoGain=_MIN_GAIN,
        seed=seed,
    )


def random_forest(
    max_depth: int = 5,
    impurity: str = "gini",
    max_bins: int = 32,
    trees: int = 20,
    seed: int = SEED,
) -> Estimator:
    """Build a random forest estimator that uses bootstrap samples and random feature subsets."""
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        impurity=impurity,
        maxBins=max_bins,
        minInfoGain=_MIN_GAIN,
        seed=seed,
    )


def naive_bayes(smoothing: float = 1.0) -> Estimator:
    """Build a multinomial naive Bayes estimator for non-negative features.

    Smoothing also applies to the priors.
    """
    return NaiveBayes(smoothing=smoothing)


def _count_rows_by_class(df: DataFrame, label: str) -> dict[str, int]:
    sizes = collect_bounded(class_sizes(df, label), MAX_CLASSES, "classes").sort_by(
        label
    )
    return dict(zip(sizes[label].to_pylist(), sizes["frequency"].to_pylist()))


def labels_by_size(df: DataFrame, label: str) -> list[str]:
    """Return the labels by descending row count, breaking ties in code point order."""
    class_counts = _count_rows_by_class(df, label)
    return sorted(class_counts, key=class_counts.get, reverse=True)


def label_index(label: str, labels: Sequence[str]) -> Column:
    """Return the zero-based index of a row's label in ``labels``, or null if it is absent."""
    position = array_position(array_literal(labels, "string"), col(label))
    return when(position > 0, position - 1).cast("int")


def probability_array(df: DataFrame, column: str) -> DataFrame:
    """Convert a vector of class probabilities to an array of doubles."""
    return df.withColumn(column, vector_to_array(col(column)))


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its feature preprocessing and labels.

    Attributes:
        stages: The preprocessing stage, if any, and the model.
        trained_labels: The model's classes, i.e. the training labels in code point order.
        labels: The order in which probabilities are reported. A label with no training rows
            has probability 0.
    """

    stages: PipelineModel
    trained_labels: Sequence[str]
    labels: Sequence[str]

    @property
    def model(self) -> Transformer:
        return self.stages.stages[-1]

    def predict(self, df: DataFrame, features: str) -> DataFrame:
        """Add ``probability``, ``prediction``, ``predicted_label`` and ``confidence`` columns.

        ``prediction`` is the argmax of ``probability`` as an index into ``labels``. Ties resolve
        to the lowest index.
        """
        input_df = df.select(
            struct(*df.columns).alias("_row"), col(features).alias("_input")
        )
        scored_df = self.stages.transform(
            to_vector_column(input_df, "_input", "_input")
        )
        label_to_index = {
            label: index for index, label in enumerate(self.trained_labels)
        }
        indices = [label_to_index.get(label, -1) for label in self.labels]
        return (
            probability_array(scored_df, "probability")
            .select(
                "_row.*", array_gather(col("probability"), indices).alias("probability")
            )
            .withColumn("prediction", array_argmax(col("probability")))
            .transform(
                decode_labels,
                "prediction",
                dict(enumerate(self.labels)),
                "predicted_label",
            )
            .withColumn("confidence", array_max("probability"))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.stages.save(f"{folder}/stages")
        manifest = {"trained_labels": self.trained_labels, "labels": self.labels}
        write_manifest(spark, manifest, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        return cls(
            PipelineModel.load(f"{folder}/stages"), **read_manifest(spark, folder)
        )


def _identity_transformer(df: DataFrame, features: str, out: str) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, {features} AS {out} FROM __THIS__")


def _is_noop_indexer(preprocessor: Transformer) -> bool:
    return (
        isinstance(preprocessor, VectorIndexerModel) and not preprocessor.categoryMaps
    )


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed, checkpointed training data that can be reused to fit multiple models.

    If ``axes`` is set, only the ``sparse`` vectors are checkpointed, and are projected on read.
    """

    rows: DataFrame
    preparation: Transformer
    class_rows: Mapping[str, int]
    labels: Sequence[str]
    axes: PrincipalAxes | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: str,
        label: str,
        prepare: Preparation | None = None,
        labels: Sequence[str] | None = None,
        key: str | None = None,
        projection: Projection | None = None,
    ) -> TrainingSet:
        """Index the labels, preprocess the features and checkpoint the result.

        Checkpointing truncates the lineage, which would otherwise be serialized on every pass.

        Spark ML seeds its sampling per partition, so partitioning and sort order depend only on
        the row keys and the row count. This makes models reproducible on any cluster and for any
        input partitioning.

        Args:
            df: The training rows only. A ``fold`` column is kept for cross-validation.
            features: A vector or array column.
            label: A string column without nulls.
            prepare: Fits a feature preprocessor, such as ``index_vector`` or ``min_max_scale``.
            labels: The order in which to report probabilities. Defaults to code point order.
            key: A column that identifies each row. Defaults to the features and label.
            projection: Maps ``features`` to the model input. Rows are shuffled before projection
                and, above ``MAX_DENSE_BYTES``, also checkpointed before it. The model is the same
                either way (for logistic regression, to within the convergence tolerance).

        Raises:
            NothingToFitError: ``df`` is empty.
        """
        class_counts = _count_rows_by_class(df, label)
        if not class_counts:
            raise NothingToFitError("there are no training rows")
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(class_counts))}
        }
        indexed_df = df.select(
            col(features).alias("_input"),
            label_index(label, list(class_counts))
            .cast("double")
            .alias("label", metadata=label_metadata),
            *(column for column in df.columns if column == "fold"),
            xxhash64(*([key] if key else [features, label])).alias("_place"),
        )

        def vectorize(input_df: DataFrame) -> DataFrame:
            projected_df = (
                projection.project(input_df, "_input") if projection else input_df
            )
            return to_vector_column(projected_df, "_input", "_input")

        preprocessor = (prepare or _identity_transformer)(
            vectorize(indexed_df), "_input", "features"
        )
        row_count = sum(class_counts.values())
        num_tasks = max(
            2,
            row_count / _MAX_ROWS_PER_TASK,
            min(row_count / _MIN_ROWS_PER_TASK, _TARGET_TASKS),
        )
        partitioned_df = indexed_df.repartition(
            math.ceil(num_tasks), "_place"
        ).sortWithinPartitions("_place")
        labels = list(labels or class_counts)
        if projection and not max_dense_copies(row_count, projection.width):
            checkpointed_df = checkpoint(partitioned_df).withColumn(
                "sparse", col("_input")
            )
            train_df = preprocessor.transform(vectorize(checkpointed_df)).drop(
                "_input", "_place"
            )
            return cls(train_df, preprocessor, class_counts, labels, projection.axes)
        train_df = checkpoint(
            preprocessor.transform(vectorize(partitioned_df)).drop("_input", "_place")
        )
        return cls(train_df, preprocessor, class_counts, labels)

    @property
    def fits_at_once(self) -> int:
        """The maximum number of concurrent fits.

        Data too large to checkpoint in dense form is also too large for several fits to cache.
        """
        return 1 if self.axes else max_concurrent_fits(self.rows)

    def fit_model(self, estimator: Estimator, train_df: DataFrame) -> Transformer:
        """Fit only the model stage on ``train_df``, which is ``self.rows`` or a subset of it."""
        if not self.axes:
            return estimator.fit(train_df)
        if isinstance(estimator, LogisticRegression) and _is_noop_indexer(
            self.preparation
        ):
            return fit_with_projection(estimator, train_df, "sparse", self.axes.axes)
        model = estimator.fit(train_df)
        # Tree training leaves shuffle files behind: every task writes the histograms of all nodes.
        clean_up_unused_shuffles(train_df.sparkSession)
        return model

    def fit(self, estimator: Estimator) -> Classifier:
        stages = PipelineModel([self.preparation, self.fit_model(estimator, self.rows)])
        return Classifier(stages, list(self.class_rows), self.labels)
