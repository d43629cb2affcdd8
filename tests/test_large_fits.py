"""Test model fitting on datasets too large to store as dense vectors, using synthetic reviews."""

import random
import threading
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import expr

from palate.operators import classifiers, pca
from palate.operators.classifiers import Classifier, logistic_regression, random_forest
from palate.operators.terms import hashing_tf
from palate.plans.experiment import ReviewExperiment
from palate.settings import Settings
from palate.sources.scratch import checkpoint_table
from tests.support import column


@pytest.fixture(scope="module")
def experiment(spark):
    rng = random.Random(2)
    reviews = [
        {
            "review_id": review_id,
            "variety": "aabc"[review_id % 4],
            "country": rng.choice("xy"),
            "points": rng.randrange(80, 100),
            "stems": [
                f"w{rng.randrange(60) + 5 * (review_id % 4)}"
                for _ in range(review_id % 7)
            ],
        }
        for review_id in range(1200)
    ]
    corpus = checkpoint_table(
        spark.createDataFrame(pa.Table.from_pylist(reviews)).coalesce(2)
    )
    return ReviewExperiment.of_corpus(corpus, [], Settings(components=12))


@pytest.fixture(scope="module")
def dense(experiment):
    return experiment.training()


@pytest.fixture(scope="module")
def large(experiment):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifiers, "MAX_DENSE_BYTES", 0)
        return experiment.training()


def _predict_probabilities(experiment, classifier):
    return column(experiment.predict({"model": classifier}), "probability", "review_id")


def _forbid_dense_fits(monkeypatch):
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("dense rows are cached")
    )


@pytest.mark.parametrize("penalty, l1_share", [(0.0, 0.0), (0.1, 0.0), (0.1, 0.3)])
def test_logistic_regression_fits_without_dense_features(
    spark, tmp_path, monkeypatch, experiment, dense, large, penalty, l1_share
):
    expected = _predict_probabilities(
        experiment, dense.fit(logistic_regression(penalty, l1_share))
    )
    _forbid_dense_fits(monkeypatch)
    large.fit(logistic_regression(penalty, l1_share)).save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    np.testing.assert_allclose(
        _predict_probabilities(experiment, loaded), expected, atol=1e-5
    )


def _list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def _assert_no_leaked_shuffle_files(spark, action):
    files_before = _list_shuffle_files(spark)
    result = action()
    deadline = time.monotonic() + 10
    while (
        leaked_files := _list_shuffle_files(spark) - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not leaked_files
    return result


def test_random_forest_cleans_up_shuffle_files(spark, large):
    _assert_no_leaked_shuffle_files(spark, lambda: large.fit(random_forest()))


def _make_hashed_counts(spark, num_partitions):
    words = expr("array(string(id % 7), string(id % 31), string(id % 53))").alias(
        "words"
    )
    return hashing_tf(
        spark.range(600, numPartitions=num_partitions).select(words),
        "words",
        "counts",
        300,
    )


def test_shuffled_covariance_matrix_count_does_not_grow_with_partitions(
    spark, monkeypatch
):
    original_add_matrices = pca._add_matrices
    matrix_counts = []

    def spy_add_matrices(stripes, size):
        matrix_counts.append(stripes.filter("stripe = 0").count())
        return original_add_matrices(stripes, size)

    monkeypatch.setattr(pca, "_add_matrices", spy_add_matrices)
    cores = spark.sparkContext.defaultParallelism
    term_counts = [
        row.counts.toArray() for row in _make_hashed_counts(spark, 1).collect()
    ]
    for num_partitions in (cores, 4 * cores):
        actual = pca.covariance(
            _make_hashed_counts(spark, num_partitions), "counts", 300
        )
        np.testing.assert_allclose(
            actual, np.cov(term_counts, rowvar=False), atol=1e-12
        )
    assert matrix_counts == [cores, cores]


def test_covariance_cleans_up_shuffle_files(spark):
    counts_df = _make_hashed_counts(spark, 2)
    _assert_no_leaked_shuffle_files(
        spark, lambda: pca.covariance(counts_df, "counts", 300)
    )
