"""Test how model jobs store features on disk, using synthetic reviews."""

import random
import threading
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from palate.operators import classifiers
from palate.operators.vectors import index_vector, min_max_scale
from palate.plans.experiment import Experiment, ReviewExperiment
from palate.plans.preparation import assign_splits
from palate.settings import Settings
from palate.sources.scratch import checkpoint_table
from palate.sources.workspace import get_shared_folder
from tests.support import column

NUM_REVIEWS = 1500
SETTINGS = Settings(components=200)
DENSE_BYTES = 8 * NUM_REVIEWS * SETTINGS.components


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    reviews = [
        {
            "review_id": review_id,
            "variety": "abc"[review_id % 3],
            "country": rng.choice("xy"),
            "points": rng.randrange(80, 100),
            "stems": [
                f"w{rng.randrange(200) + 30 * (review_id % 3)}" for _ in range(6)
            ],
        }
        for review_id in range(NUM_REVIEWS)
    ]
    return checkpoint_table(
        spark.createDataFrame(pa.Table.from_pylist(reviews)).coalesce(2)
    )


@pytest.fixture(scope="module")
def experiment(corpus):
    return ReviewExperiment.of_corpus(corpus, [], SETTINGS)


@pytest.fixture(scope="module")
def dense_experiment(corpus, experiment):
    features_df = assign_splits(
        experiment.stages.transform(corpus), "review_id", SETTINGS
    )
    return Experiment(checkpoint_table(features_df), "variety", experiment.labels)


def _stored_bytes(spark):
    files = Path(urlparse(get_shared_folder(spark)).path).rglob("*")
    return sum(path.stat().st_size for path in files if path.is_file())


def test_large_experiment_does_not_store_dense_features(
    spark, corpus, experiment, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_DENSE_BYTES", DENSE_BYTES // 2)
    bytes_before = _stored_bytes(spark)
    ReviewExperiment.of_stages(corpus, SETTINGS, experiment.stages).training()
    assert 0 < _stored_bytes(spark) - bytes_before < DENSE_BYTES / 4


@pytest.mark.parametrize(
    "estimator, prepare",
    [
        (classifiers.decision_tree, index_vector),
        (lambda: classifiers.logistic_regression(max_iterations=10), index_vector),
        (classifiers.naive_bayes, min_max_scale),
        (classifiers.random_forest, index_vector),
    ],
)
def test_predictions_are_independent_of_feature_storage(
    experiment, dense_experiment, monkeypatch, estimator, prepare
):
    def fit_and_predict(variant):
        scored = variant.predict({"model": variant.training(prepare).fit(estimator())})
        return column(scored, "probability", "review_id")

    expected = fit_and_predict(dense_experiment)
    for limit in (DENSE_BYTES, 0):
        monkeypatch.setattr(classifiers, "MAX_DENSE_BYTES", limit)
        np.testing.assert_allclose(fit_and_predict(experiment), expected, atol=1e-9)
