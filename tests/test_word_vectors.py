"""Tests for distributed word vector training, using synthetic corpora."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.sql.functions import expr

from palate.operators import classifiers, skip_gram, word_vectors
from palate.plans.experiment import ReviewExperiment
from palate.plans.preparation import assign_splits
from palate.plans.review_model import fit_word_vectors
from palate.settings import Settings


def test_word2vec_partition_count_is_capped_as_corpus_grows(spark, monkeypatch):
    original_fit, partition_counts = Word2Vec.fit, []

    def fit_and_record_partitions(estimator, sentences_df):
        partition_counts.append(estimator.getNumPartitions())
        return original_fit(estimator, sentences_df)

    monkeypatch.setattr(Word2Vec, "fit", fit_and_record_partitions)
    monkeypatch.setattr(word_vectors, "_WORDS_PER_TASK", 20)
    words = expr("array(concat('a', id % 4), concat('b', id % 2))").alias("words")
    for row_count in (40, 200, 400):
        corpus_df = spark.range(row_count).select(words)
        vector_rows = fit_word_vectors(
            corpus_df, "words", Settings(word_vector_passes=1)
        ).table.collect()
        assert (
            len(vector_rows) == 6
            and sum(row.occurrences for row in vector_rows) == 2 * row_count
        )
    assert partition_counts == [4, 12, 12]


def test_large_corpus_uses_minibatch_training(spark, monkeypatch):
    monkeypatch.setattr(Word2Vec, "fit", lambda *_: pytest.fail("trained pair by pair"))
    monkeypatch.setattr(word_vectors, "_MAX_WORDS_PAIR_BY_PAIR", 1000)
    monkeypatch.setattr(word_vectors, "_WORDS_PER_TASK", 20_000)
    sentences = 3000 * [
        "red plum oak",
        "red fig oak",
        "white lime zest",
        "white pear zest",
    ]
    words = [*map(str.split, [*sentences, *5 * ["alone"], "once", ""]), None]
    corpus_df = spark.createDataFrame(pa.table({"words": words}))
    vector_rows = fit_word_vectors(corpus_df, "words", Settings()).table.collect()

    unit_vectors = {
        row.word: row.vector / np.linalg.norm(row.vector) for row in vector_rows
    }
    assert set(unit_vectors) == set(
        "red plum fig oak white lime pear zest alone".split()
    )
    assert np.isfinite(list(unit_vectors.values())).all()
    for word, similar, unrelated in [("plum", "fig", "lime"), ("pear", "lime", "fig")]:
        assert (
            unit_vectors[word] @ unit_vectors[similar]
            > 0.8
            > unit_vectors[word] @ unit_vectors[unrelated] + 0.2
        )


def test_minibatches_contain_each_context_pair_exactly_once():
    rng = random.Random(3)
    lengths = [0, 1, 5000, *(rng.randrange(40) for _ in range(300))]
    sentences = [rng.choices(range(50), k=length) for length in lengths]
    expected, actual = np.zeros((2, 50, 50))
    for word_ids in sentences:
        for distance in range(1, 6):
            np.add.at(
                expected,
                (word_ids[:-distance], word_ids[distance:]),
                (6 - distance) / 5,
            )
    for segments, weights in skip_gram._iter_minibatches(pa.array(sentences)):
        np.add.at(actual, (segments[:, 5:-5, None], segments[:, None]), weights)
    np.testing.assert_allclose(actual, expected + expected.T, rtol=1e-6)


def test_each_row_is_averaged_over_replicas_that_updated_it():
    rng = np.random.default_rng(4)
    row_ids = rng.permutation(np.repeat(np.arange(20), np.arange(20)))
    values = rng.random((len(row_ids), 3), np.float32)
    averaged = skip_gram._average_replicas(
        pa.table({"row": row_ids, "values": list(values)})
    ).to_pydict()
    assert averaged["row"] == list(range(1, 20))
    expected = [values[row_ids == row_id].mean(axis=0) for row_id in averaged["row"]]
    np.testing.assert_allclose(averaged["values"], expected, rtol=1e-5)


def test_large_experiment_stores_tokens_and_averages_vectors_on_read(
    spark, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_DENSE_BYTES", 0)
    review_count = 1000
    settings = Settings(extractor="word_vectors")
    corpus_df = spark.range(review_count, numPartitions=2).selectExpr(
        "id AS review_id",
        "string(id % 3) AS variety",
        "string(id % 23) AS country",
        "int(id % 29) AS points",
        "array(string(id % 7), string(id % 31), string(id % 53), string(-id)) AS stems",
    )
    experiment = ReviewExperiment.of_corpus(corpus_df, [], settings)
    stored_bytes = sum(
        Path(urlparse(file).path).stat().st_size
        for file in experiment.rows.inputFiles()
    )
    assert stored_bytes < review_count * settings.word_vector_size

    dense_df = assign_splits(
        experiment.stages.transform(corpus_df), "review_id", settings
    )
    expected, actual = (
        Counter(
            tuple(row.features.toArray()) for row in df.select("features").collect()
        )
        for df in (dense_df.filter("split_name = 'train'"), experiment.training().rows)
    )
    assert actual == expected
