"""Test hashed terms, PCA and word vectors against NumPy reference implementations."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.feature import PCA
from pyspark.ml.linalg import Vectors

from palate.errors import SizeLimitExceededError
from palate.operators.features import Featurizer
from palate.operators.pca import PrincipalAxes
from palate.operators.terms import HashedTerms, Vocabulary
from palate.operators.vectors import index_vector
from palate.operators.word_vectors import WordVectors
from palate.plans import preparation, text_sql
from tests.support import column, run_sql


def _words_by_review(source_dir):
    table = run_sql(text_sql.WORDS_WITHOUT_STOP_WORDS, source_dir)
    return dict(zip(table["review_id"].to_pylist(), table["words"].to_pylist()))


def _murmur3(data: bytes, seed: int = 42) -> int:
    """Return the signed 32-bit x86 MurmurHash3 of ``data``."""

    def rotate_left(value, bits):
        value &= 0xFFFFFFFF
        return (value << bits | value >> (32 - bits)) & 0xFFFFFFFF

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64
    state = (state ^ len(data)) & 0xFFFFFFFF
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = ((state ^ state >> shift) * factor) & 0xFFFFFFFF
    return state - (state >> 31 << 32)


def _assert_principal_components(vectors, components):
    """Assert that the components are uncentered projections onto the top orthonormal PCA axes."""
    eigenvalues = np.linalg.eigvalsh(np.cov(vectors.T))[::-1][: components.shape[1]]
    tolerance = 1e-9 * eigenvalues[0]
    np.testing.assert_allclose(
        np.cov(components.T), np.diag(eigenvalues), 1e-7, tolerance
    )
    axes = np.linalg.lstsq(vectors, components, rcond=None)[0]
    np.testing.assert_allclose(vectors @ axes, components, atol=1e-7)
    nondegenerate_axes = axes[:, eigenvalues > tolerance]
    np.testing.assert_allclose(
        nondegenerate_axes.T @ nondegenerate_axes,
        np.eye(nondegenerate_axes.shape[1]),
        atol=1e-6,
    )


def test_pca_matches_spark_ml_on_dense_and_sparse_vectors(spark):
    vectors = [
        Vectors.dense(10, 0, 1, 2),
        Vectors.sparse(4, {}),
        Vectors.sparse(4, {1: -3.0}),
        Vectors.sparse(4, {0: 1.0, 3: 7.0}),
        Vectors.dense(1, 2, 3, 4),
    ]
    df = spark.createDataFrame(enumerate(vectors), ["id", "vector"]).repartition(7)
    actual_df = PrincipalAxes.fit(df, "vector", 3).transform(df, "vector", "out")
    spark_ml_df = (
        PCA(k=3, inputCol="vector", outputCol="out").fit(df).transform(df).orderBy("id")
    )
    expected = [row.out.toArray() for row in spark_ml_df.collect()]
    np.testing.assert_allclose(
        np.abs(column(actual_df, "out")), np.abs(expected), atol=1e-9
    )


def _cosine_similarities(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return normalized @ normalized.T


def _assert_mean_word_vectors(documents, vectors, rows, id_col):
    assert sorted(row[id_col] for row in rows) == sorted(documents)
    for row in rows:
        words = documents[row[id_col]]
        known_vectors = [vectors[word] for word in words if word in vectors]
        assert row.known_count == len(known_vectors)
        expected = np.sum(known_vectors, axis=0) / len(words) if known_vectors else 0.0
        np.testing.assert_allclose(row.vector, expected, atol=1e-6)


def test_word_vectors_cover_all_frequent_words_or_raise_on_size_limit(spark):
    long_word = "z" * 300
    sentences = 300 * [
        "red plum oak",
        f"red {long_word} oak",
        "white lime zest",
        "white pear zest",
    ]
    documents = dict(enumerate(map(str.split, [*sentences, "alone " * 5, "once", ""])))
    df = spark.createDataFrame(documents.items(), "id int, tokens array<string>")
    model = WordVectors.fit(df, "tokens", size=8)

    vectors = {row.word: np.array(row.vector) for row in model.table.collect()}
    assert set(vectors) == {
        long_word,
        *"red plum oak white lime pear zest alone".split(),
    }
    similarities = _cosine_similarities(
        np.array([vectors[word] for word in (long_word, "plum", "lime", "pear")])
    )[0]
    assert similarities[1] > max(0.8, *similarities[2:])
    _assert_mean_word_vectors(
        documents, vectors, model.average(df, "tokens", "vector").collect(), "id"
    )
    with pytest.raises(SizeLimitExceededError, match="min_word_occurrences"):
        WordVectors.fit(df, "tokens", size=8000, max_bytes=100_000)


def test_unseen_categories_raise_when_handle_invalid_is_error(spark, tmp_path):
    schema = "tokens array<string>, land string"
    seen_df, unseen_df = (
        spark.createDataFrame([(["oak"], category)], schema)
        for category in ("near", "far")
    )
    text_model = Vocabulary.fit(seen_df, "tokens")
    Featurizer.fit(seen_df, "tokens", text_model, ["land"], (), "error").save(
        spark, str(tmp_path)
    )
    featurizer = Featurizer.load(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="land holds the unseen value 'far'"):
        featurizer.transform(unseen_df, "v").collect()
    indexer = index_vector(
        featurizer.transform(seen_df, "v"), "v", "out", handle_invalid="error"
    )
    with pytest.raises(Py4JJavaError, match="invalid value"):
        indexer.transform(
            spark.createDataFrame([[Vectors.dense(0, 7)]], ["v"])
        ).collect()


@pytest.mark.parametrize("text_model", [Vocabulary, HashedTerms, WordVectors])
def test_featurizer_save_load_round_trip(spark, tmp_path, text_model):
    rows = [
        (row_id, ["oak", "plum", f"w{row_id % 3}"], "ab"[row_id % 2], row_id)
        for row_id in range(20)
    ]
    df = spark.createDataFrame(
        rows, "id int, tokens array<string>, land string, points int"
    )
    fitted = Featurizer.fit(
        df, "tokens", text_model.fit(df, "tokens", 4), ["land"], ["points"]
    )
    fitted.save(spark, str(tmp_path))
    loaded = Featurizer.load(spark, str(tmp_path))
    before, after = (
        model.transform(df, "v").orderBy("id") for model in (fitted, loaded)
    )
    assert before.collect() == after.collect()
    assert before.first().v.size == loaded.width == 6
