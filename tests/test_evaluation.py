"""Test metrics, curves and the ensemble on worked examples, and sketches against exact results."""

from collections import Counter

import numpy as np
import pytest

from palate.operators import metrics
from palate.operators.sketches import approx_frequent_terms
from palate.plans import evaluation
from tests.support import column

MODEL_KEYS = ["model_name"]
CURVE_KEYS = ["model_name", "split_name", "class_index"]
ALL_TABLES = ["medium_tables", "awkward_tables", "empty_tables"]


def _make_scores_df(spark, rows, model_name="m"):
    return spark.createDataFrame(
        [
            (row_id, model_name, label, int(np.argmax(p)), p)
            for row_id, (label, p) in enumerate(rows)
        ],
        "id int, model_name string, label int, prediction int, probability array<double>",
    )


def test_macro_roc_curves_are_monotonic_and_end_exactly_at_one(spark, medium_tables):
    points = (
        evaluation.roc_macro(spark, medium_tables).orderBy("point_index").toPandas()
    )
    for _, curve in points.groupby(["model_name", "split_name"]):
        assert curve.tpr.is_monotonic_increasing
        assert (curve.fpr.iloc[-1], curve.tpr.iloc[-1]) == (1, 1)


def _assert_frequent_words(rows, counts, support, error):
    total = counts.total()
    assert {row.word for row in rows} >= {
        w for w, n in counts.items() if n >= support * total
    }
    for row in rows:
        assert row.total_words == total
        assert counts[row.word] >= (support - 2 * error) * total
        assert abs(row.count_estimate - counts[row.word]) <= error * total


def test_frequent_words_when_sketch_capacity_is_exceeded(spark):
    documents = np.random.default_rng(2).zipf(1.2, (2000, 50)).astype(
        str
    ).tolist() + 9000 * [[]]
    df = spark.createDataFrame(zip(documents), "tokens array<string>")
    counts = Counter(word for words in documents for word in words)
    assert len(counts) > 10 * 4 / 0.004
    rows = approx_frequent_terms(df, "tokens", support=0.02, error=0.004).collect()
    _assert_frequent_words(rows, counts, 0.02, 0.004)
