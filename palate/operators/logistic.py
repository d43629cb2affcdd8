"""Logistic regression on principal components, fitted from the underlying sparse vectors.

Spark ML caches the dense components during a fit and spills whatever does not fit in memory.
Because the components are linear in the sparse vector, each pass can instead map the coefficients
back to the sparse feature space, read the sparse rows and project only the gradient. The loss and
the optimisation method are the same as Spark ML's.
"""

from __future__ import annotations

import operator
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from palate.functions.vectors import stored_indices, stored_values
from palate.operators.descent import Point, minimize
from palate.operators.sparse_rows import softmax_loss_and_gradients


class _FittedModel(LogisticRegressionModel):
    """A Spark ML model built from precomputed coefficients, with one column per class."""

    def __init__(
        self,
        uid: str,
        coefficients: np.ndarray,
        intercepts: np.ndarray,
        iterations: int,
    ) -> None:
        matrix = DenseMatrix(
            *coefficients.T.shape, coefficients.T.ravel(), isTransposed=True
        )
        java_args = uid, matrix, DenseVector(intercepts), len(intercepts), True
        java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
        super().__init__(self._new_java_obj(java_class, *java_args))
        self.iterations = iterations


def get_iteration_count(model: LogisticRegressionModel) -> int:
    """Return the iteration count of a model fitted by Spark ML or ``fit_with_projection``."""
    return (
        model.iterations
        if isinstance(model, _FittedModel)
        else model.summary.totalIterations
    )


def _serialize_blocks(df: DataFrame, sparse_col: str) -> RDD:
    """Pickle batches of indices, values and labels to avoid per-row conversion on each pass."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [pickle.dumps(batch.columns)]})

    indices = stored_indices(col(sparse_col))
    values = stored_values(col(sparse_col))
    unpacked_df = df.select(
        indices.alias("slots"), values.alias("values"), col("label").cast("int")
    )
    return unpacked_df.mapInArrow(serialize_batches, "block binary").rdd.map(
        operator.itemgetter(0)
    )


def _sum_blocks(
    blocks: RDD, coefficients: np.ndarray, intercepts: np.ndarray
) -> list[np.ndarray]:
    broadcast_model = blocks.context.broadcast((coefficients, intercepts))
    try:
        partial_sums = blocks.map(
            lambda block: softmax_loss_and_gradients(
                *pickle.loads(block), *broadcast_model.value
            )
        )
        # Below a few dozen tasks, treeReduce's extra stage costs more than it saves on the driver.
        reduce_fn = (
            partial_sums.reduce
            if blocks.getNumPartitions() <= 32
            else partial_sums.treeReduce
        )
        return reduce_fn(lambda left, right: list(map(operator.add, left, right)))
    finally:
        broadcast_model.destroy()


def fit_with_projection(
    estimator: LogisticRegression, df: DataFrame, sparse_col: str, axes: np.ndarray
) -> LogisticRegressionModel:
    """Fit a ``classifiers.logistic_regression`` estimator without caching dense features.

    ``df`` must have a nominal ``label`` column and a ``features`` column holding the vectors in
    ``sparse_col`` projected onto ``axes``. The features are read once, to compute their means and
    standard deviations.
    """
    class_counts = np.zeros(df.schema["label"].metadata["ml_attr"]["num_vals"])
    for label, count in df.groupBy("label").count().collect():
        class_counts[int(label)] = count
    if np.count_nonzero(class_counts) < 2:
        # With a single class there is nothing to optimise, so Spark ML does not cache the data.
        return estimator.fit(df)
    moments = df.agg(
        Summarizer.metrics("mean", "std").summary(col("features"))
    ).first()[0]
    mean, std = (moment.toArray() for moment in moments)
    scale = np.divide(1, std, out=np.zeros(len(std)), where=std > 0)[:, None]

    # Weight layout: one row of standardised coefficients per component, then a row of intercepts.
    initial_weights, penalty = np.zeros((2, len(scale) + 1, len(class_counts)))
    initial_weights[-1], penalty[:-1] = (
        np.log1p(class_counts) - np.log1p(class_counts).mean(),
        estimator.getRegParam(),
    )
    l1 = penalty * estimator.getElasticNetParam()
    blocks = _serialize_blocks(df, sparse_col).cache()
    row_count = class_counts.sum()

    def unscale_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coefficients = weights[:-1] * scale
        return coefficients, weights[-1] - mean @ coefficients

    def compute_loss(weights: np.ndarray) -> Point:
        coefficients, intercepts = unscale_weights(weights)
        total_loss, coef_grad, intercept_grad = _sum_blocks(
            blocks, axes @ coefficients, intercepts
        )
        gradient = np.vstack(
            [
                (axes.T @ coef_grad - np.outer(mean, intercept_grad)) * scale,
                intercept_grad,
            ]
        )
        l2_grad = (penalty - l1) * weights
        return Point(
            weights,
            total_loss / row_count + np.vdot(l2_grad, weights) / 2,
            gradient / row_count + l2_grad,
        )

    try:
        weights, iterations = minimize(
            compute_loss,
            initial_weights,
            l1,
            estimator.getMaxIter(),
            estimator.getTol(),
        )
    finally:
        blocks.unpersist()
    return _FittedModel(estimator.uid, *unscale_weights(weights), iterations)
