"""Test the classification jobs on held-out rows and check their output invariants."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, when
from palate.operators import classifiers
from palate.operators.classifiers import Classifier, TrainingSet
from palate.operators.selection import train_test_split
from palate.operators.vectors import index_vector, min_max_scale
from palate.plans import (
    preparation_sql,
)
from palate.plans.experiment import Experiment, ReviewExperiment
from palate.settings import Settings
from tests.support import column, run_sql

# Reduced settings for jobs that fit dozens of models. Other jobs use the full-size defaults.
SMALL_SETTINGS = Settings(vocabulary_size=400, components=60)


def _assert_beats_majority_baseline(
    rows, margin, label_col="variety", prediction_col="predicted_variety"
):
    test_rows = rows[rows.split_name == "test"]
    baseline_accuracy = test_rows[label_col].value_counts(normalize=True).max()
    assert (
        test_rows[label_col] == test_rows[prediction_col]
    ).mean() >= baseline_accuracy + margin


def _majority_class_share(source_dir):
    corpus = run_sql(preparation_sql.REVIEW_CORPUS, source_dir).to_pandas()
    return corpus.dropna(subset="points").variety.value_counts(normalize=True).max()


def _run_and_check_predictions(job, spark, source_dir):
    """Run a job, validate its predictions and return (rows, probabilities, one-hot labels)."""
    rows = job(spark, source_dir).orderBy("review_id").toPandas()
    corpus = (
        run_sql(preparation_sql.REVIEW_CORPUS, source_dir)
        .to_pandas()
        .dropna(subset="points")
    )
    expected = corpus.sort_values("review_id")[["review_id", "variety"]]
    np.testing.assert_array_equal(rows[["review_id", "variety"]], expected)

    class_counts = rows.variety.value_counts()
    labels = np.array(
        sorted(class_counts.index, key=lambda name: (-class_counts[name], name))
    )
    probability = np.stack(rows.probability)
    assert probability.min() >= 0
    np.testing.assert_allclose(probability.sum(axis=1), 1)
    np.testing.assert_array_equal(
        rows.predicted_variety, labels[probability.argmax(axis=1)]
    )
    return rows, probability, rows.variety.to_numpy()[:, None] == labels


def _load_split_features(spark, source_dir):
    features_df = spark.read.parquet(f"{source_dir}/review_features.parquet").dropna()
    return train_test_split(features_df, "review_id")


SPARK_PARAM_NAMES = {
    "penalty": "regParam",
    "l1_share": "elasticNetParam",
    "max_iterations": "maxIter",
    "max_depth": "maxDepth",
    "impurity": "impurity",
}
LOGISTIC_PARAM_GRID = {
    "penalty": (0.0, 0.1),
    "l1_share": (0.0, 0.3),
    "max_iterations": (2, 60, 90),
}
TREE_PARAM_GRID = {"max_depth": (1, 7, 5), "impurity": ("entropy", "gini")}


MODELS = [
    (classifiers.logistic_regression, index_vector),
    (classifiers.decision_tree, index_vector),
    (classifiers.random_forest, index_vector),
    (classifiers.naive_bayes, min_max_scale),
]


@pytest.mark.parametrize("estimator, prepare", MODELS)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_tables, estimator, prepare
):
    features_df = _load_split_features(spark, small_tables)
    labels = classifiers.labels_by_size(features_df, "variety")
    masked_label = when(col("split_name") == "test", labels[-1]).otherwise(
        col("variety")
    )
    results = []
    for variant_df in (features_df, features_df.withColumn("variety", masked_label)):
        experiment = Experiment(variant_df, "variety", labels)
        training_set = experiment.training(prepare)
        predictions = experiment.predictions({"model": training_set.fit(estimator())})
        results.append(column(predictions, "probability", "review_id"))
    np.testing.assert_allclose(*results)


@pytest.mark.parametrize("estimator, prepare", MODELS)
@pytest.mark.parametrize("trained", [["b"], ["b", "d"]])
def test_missing_classes_and_unseen_values(
    spark, tmp_path, estimator, prepare, trained
):
    schema = "id int, name string, features array<double>"
    rows = [
        (row_id, name, [float(row_id), 5.0 - row_id])
        for row_id, name in enumerate(trained)
    ]
    df = spark.createDataFrame(10 * rows, schema)
    training_set = TrainingSet.of(df, "features", "name", prepare, labels=list("dcba"))
    training_set.fit(estimator()).save(spark, str(tmp_path))
    test_df = spark.createDataFrame([*rows, (9, None, [-100.0, 100.0])], schema)
    scored = Classifier.load(spark, str(tmp_path)).predict(test_df, "features")
    assert column(scored, "predicted_label")[:-1] == trained
    probability = np.array(column(scored, "probability"))
    np.testing.assert_allclose(probability.sum(axis=1), 1)
    assert not probability[:, [1, 3]].any()


@pytest.mark.parametrize("rows, sees_test_text", [("all", True), ("train", False)])
def test_feature_stages_can_be_fit_on_train_split_only(
    spark, small_tables, rows, sees_test_text
):
    experiment = ReviewExperiment.of_source(
        spark, small_tables, Settings(fit_features_on=rows)
    )
    train_ids = experiment.rows.where("split_name = 'train'").select("review_id")
    corpus = spark.createDataFrame(run_sql(preparation_sql.REVIEW_CORPUS, small_tables))
    train_stems = corpus.join(train_ids, "review_id").select(explode("stems"))
    vocabulary = set(experiment.stages.featurizer.text.terms["term"].to_pylist())
    assert (
        bool(vocabulary - {row.col for row in train_stems.collect()}) == sees_test_text
    )
