"""Jobs that fit models on the stored feature vectors and return their parameters as DataFrames."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from palate.errors import NotConvergedError
from palate.operators import model_tables
from palate.operators.classifiers import (
    Preparation,
    TrainingSet,
    decision_tree,
    logistic_regression,
    naive_bayes,
    random_forest,
)
from palate.operators.selection import drop_null_rows
from palate.operators.vectors import min_max_scale
from palate.plans import inputs
from palate.sources.workspace import temporary_checkpoints

_NODE_COLUMNS = (
    "node_id int, slot int, threshold double, row_count bigint, impurity double,"
    " predicted_variety string"
)


def _build_training_set(
    spark: SparkSession, source: str, prepare: Preparation | None = None
) -> TrainingSet:
    labelled_df = drop_null_rows(
        inputs.read_stored_features(spark, source), ["variety"]
    )
    return TrainingSet.of(labelled_df, "features", "variety", prepare, key="review_id")


@inputs.return_empty_if_no_rows(
    "variety string, training_rows bigint, intercept double, coefficients array<double>,"
    " objective double"
)
@temporary_checkpoints()
def fit_logistic_coefficients(
    spark: SparkSession,
    source: str,
    penalty: float = 0.1,
    l1_share: float = 0.1,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit an elastic-net logistic regression to convergence and return its coefficients.

    Raises:
        NotConvergedError: If the optimizer reaches ``max_iterations``.
    """
    training_set = _build_training_set(spark, source)
    classifier = training_set.fit(
        logistic_regression(penalty, l1_share, max_iterations)
    )
    if classifier.model.summary.totalIterations >= max_iterations:
        raise NotConvergedError(
            f"the fit has not converged in {max_iterations} iterations"
        )
    coefficients_df = model_tables.logistic_coefficients(classifier, training_set)
    return coefficients_df.withColumnRenamed("label", "variety")


@temporary_checkpoints()
def _fit_tree_nodes(
    spark: SparkSession, source: str, estimator: Estimator
) -> DataFrame:
    nodes_df = model_tables.tree_nodes(
        spark, _build_training_set(spark, source).fit(estimator)
    )
    return nodes_df.withColumnRenamed("predicted_label", "predicted_variety")


@inputs.return_empty_if_no_rows(_NODE_COLUMNS)
def fit_tree_nodes(spark: SparkSession, source: str) -> DataFrame:
    """Fit a decision tree and return its nodes. Node n has children 2n and 2n + 1."""
    return _fit_tree_nodes(spark, source, decision_tree()).drop("tree_index")


@inputs.return_empty_if_no_rows(f"tree_index int, {_NODE_COLUMNS}")
def fit_forest_nodes(spark: SparkSession, source: str) -> DataFrame:
    """Fit a 20-tree random forest and return the nodes of every tree.

    Row counts refer to each tree's bootstrap sample.
    """
    return _fit_tree_nodes(spark, source, random_forest())


@inputs.return_empty_if_no_rows("variety string, slot int, prior double, weight double")
@temporary_checkpoints()
def fit_naive_bayes_weights(spark: SparkSession, source: str) -> DataFrame:
    """Fit naive Bayes on min-max scaled vectors and return its priors and weights."""
    classifier = _build_training_set(spark, source, min_max_scale).fit(naive_bayes())
    return model_tables.naive_bayes_weights(spark, classifier).withColumnRenamed(
        "label", "variety"
    )
