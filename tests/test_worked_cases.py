"""Tests for jobs on tables small enough to verify by hand."""

import math
from datetime import UTC, datetime

import pytest

from palate.plans import preparation
from palate.settings import Settings

# Only red (three reviews) and white (two reviews) exceed the class frequency threshold.
LOW_THRESHOLD_SETTINGS = Settings(class_rows=1, class_share=1.0)


def _make_score_row(key, model, label, prediction, confidence):
    probability = [confidence if index == prediction else 0.0 for index in range(10)]
    return [
        key,
        model,
        "test",
        label,
        prediction,
        probability,
        datetime(2024, 3, 1, tzinfo=UTC),
    ]


def _assert_rows(df, *expected):
    assert [tuple(row) for row in sorted(df.collect())] == [
        pytest.approx(row) for row in expected
    ]


def test_threshold_sweep_matches_frequent_variety_filter(spark, medium_tables):
    frequent_pdf = preparation.list_frequent_varieties(spark, medium_tables).toPandas()
    row = (
        preparation.sweep_class_threshold(spark, medium_tables)
        .where("threshold = 3000")
        .first()
    )
    assert (
        (row.variety_count, row.row_count)
        == (len(frequent_pdf), frequent_pdf.frequency.sum())
        != (0, 0)
    )
