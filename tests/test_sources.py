"""Tests for table scans, publishing, temporary storage and broadcast size limits."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit
from palate.errors import MissingColumnsError, NotPublishedError
from palate.operators.concurrency import map_concurrently
from palate.operators.sizing import broadcast_if_small
from palate.plans import preparation
from palate.sources import files
from palate.sources.scratch import Scratch, store
from palate.sources.tables import scan_table
from palate.sources.workspace import (
    Workspace,
    checkpoint,
    get_shared_folder,
    temporary_checkpoints,
)
from tests.support import column, physical_plan


def test_scan_table_error_lists_missing_columns(spark, small_tables):
    with pytest.raises(MissingColumnsError, match="lacks colour, year"):
        scan_table(
            spark,
            f"{small_tables}/tasting_reviews.parquet",
            ["colour", "variety", "year"],
        )


def test_scan_uses_null_filter_pushdown_and_column_pruning(spark, small_tables):
    plan = physical_plan(preparation.drop_incomplete_reviews(spark, small_tables))
    assert "IsNotNull(description)" in plan and "winery" not in plan


def test_republishing_replaces_table_for_all_sessions(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    first_version_df = workspace.publish("numbers", spark.range(3))
    workspace.publish("numbers", spark.range(5))
    assert spark.table("numbers").count() == 5
    assert Workspace(spark.newSession(), str(tmp_path)).read("numbers").count() == 5
    assert first_version_df.count() == 3


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with pytest.raises(NotPublishedError):
        workspace.read("numbers")
    workspace.publish("numbers", spark.range(3))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        workspace.publish("numbers", failing_df)
    assert workspace.read("numbers").count() == 3


def test_temporary_checkpoints_deletes_only_checkpoints_created_in_context(spark):
    retained_df = checkpoint(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    with temporary_checkpoints():
        map_concurrently(spark, checkpoint, [retained_df, spark.range(4)])
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert retained_df.count() == 3


def test_application_schedules_cleanup_only_for_own_superseded_and_temporary_data(
    spark, tmp_path, monkeypatch
):
    pending_deletions = []
    monkeypatch.setattr(
        files, "delete_on_exit", lambda _, folder: pending_deletions.append(folder)
    )
    workspace = Workspace(spark, str(tmp_path))
    files.mark(spark, workspace.new_folder("numbers"), "_PUBLISHED")
    for row_count in (3, 4, 5):
        workspace.publish("numbers", spark.range(row_count))
    assert (
        pending_deletions == workspace.superseded("numbers")[1:]
        and len(pending_deletions) == 2
    )
    checkpoint(spark.range(3))
    store(spark.range(3))
    assert len(pending_deletions) == 4


def test_scratch_tables_are_deleted_on_discard_or_context_exit(spark):
    with Scratch(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(spark.range(4))
        paths = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        scratch.discard(first_df)
        assert [path.exists() for path in paths] == [False, True]
    assert not paths[1].exists()


@pytest.mark.parametrize("length, broadcast", [(10, True), (1000, False)])
def test_broadcast_depends_on_size_in_bytes(spark, many_partitions, length, broadcast):
    lookup_df = broadcast_if_small(
        spark.range(5).withColumn("text", lit("x" * length)), 1000
    )
    assert (
        "Broadcast" in physical_plan(spark.range(9).join(lookup_df, "id"))
    ) == broadcast


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
