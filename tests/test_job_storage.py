"""Test the disk usage and file retention of end-to-end model jobs."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import array, col, lit, rand

from palate.operators import classifiers
from palate.plans.reports import build_roc_report
from palate.settings import Settings
from palate.sources.workspace import Workspace, get_shared_folder

SMALL_SETTINGS = Settings(components=8)


def _list_files(spark, pattern="*"):
    paths = Path(urlparse(get_shared_folder(spark)).path).rglob(pattern)
    return {path for path in paths if path.is_file()}


def _track_new_files_per_publish(spark, monkeypatch, pattern):
    files_before = _list_files(spark, pattern)
    original_publishing = Workspace.publishing
    new_files = {}

    def spy_publishing(workspace, name, *args):
        new_files[name] = _list_files(spark, pattern) - files_before
        return original_publishing(workspace, name, *args)

    monkeypatch.setattr(Workspace, "publishing", spy_publishing)
    return new_files


def _track_stored_probabilities_per_report(spark, monkeypatch):
    pattern = "scratch-*/**/*.parquet"
    files_before = _list_files(spark, pattern)
    original_report = Workspace.report
    counts = {}

    def spy_report(workspace, name, df):
        tables = (
            pq.ParquetFile(path).read()
            for path in _list_files(spark, pattern) - files_before
        )
        probability_columns = (
            table["probability"]
            for table in tables
            if "probability" in table.column_names
        )
        counts[name] = sum(len(values.drop_null()) for values in probability_columns)
        return original_report(workspace, name, df)

    monkeypatch.setattr(Workspace, "report", spy_report)
    return counts


@pytest.fixture
def no_dense_fits(monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_DENSE_BYTES", 0)
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("dense rows are cached")
    )


def test_roc_report_storage_per_score_is_bounded(spark):
    num_rows = 3000
    labels = [f"class {index}" for index in range(30)]
    scored = spark.range(num_rows, numPartitions=2).select(
        lit("model").alias("model_name"),
        (col("id") % len(labels)).alias("label"),
        array(*map(rand, range(0, 10 * len(labels), 10))).alias("probability"),
    )
    files_before = _list_files(spark)
    assert (
        build_roc_report(scored, labels).select("curve_name").distinct().count()
        == len(labels) + 2
    )
    assert sum(
        path.stat().st_size for path in _list_files(spark) - files_before
    ) < 50 * num_rows * len(labels)
