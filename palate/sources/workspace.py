"""Shared storage for checkpoints and for versioned tables and models published by name."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from palate.errors import NotPublishedError, StaleStageError
from palate.sources import files
from palate.sources.tables import register_temp_view

log = logging.getLogger(__name__)

TABLE_MODEL_PATH = "_model"

_PUBLISHED_MARKER = "_PUBLISHED"
_LINEAGE_MARKER = "_ORIGIN"
_SHARED_FOLDER_KEY = "palate.sharedFolder"
_MAX_LOGGED_ROWS = 20

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)

# Latest version published by this application for each name.
_published_versions: dict[str, str] = {}

# The source and settings that produced a stage's output, as plain JSON values.
Lineage = Mapping[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave it unset. It then uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        _SHARED_FOLDER_KEY, None
    )
    if folder := configured or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/palate-shared"
    spark.conf.set(_SHARED_FOLDER_KEY, folder)
    return folder


def register_cleanup(spark: SparkSession, path: str) -> None:
    """Delete ``path`` when the active ``temporary_checkpoints`` exits, or else on application exit.

    Use only on intermediate files written by this process.
    """
    if stack := _cleanup_stack.get():
        stack.callback(files.delete, spark, path)
    else:
        files.delete_on_exit(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    checkpointed_df = df.checkpoint()
    register_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete checkpoints created within a ``with`` block or decorated function when it exits.

    Dense features are many times larger than the source text, so model jobs clean them up.
    Anything needed afterwards must be published or saved first.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class Savable(Protocol):
    """A fitted model that can be saved to a new directory."""

    def save(self, spark: SparkSession, folder: str) -> None: ...


class Workspace:
    """Versioned store of named tables and models, shared across jobs and sessions.

    Each version is written to a new directory, ``<root>/<name>/<version>``, and a name resolves to
    its latest committed version. A rerun therefore replaces a result atomically, a failed run
    leaves the previous version current, and files are not deleted during a read.

    An application only cleans up versions it wrote: failed versions immediately, and superseded
    versions on exit. Use ``superseded`` to list old versions left by other applications.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or f"{get_shared_folder(spark)}/palate"

    def new_folder(self, name: str) -> str:
        """Return a unique, timestamped path under ``name`` that sorts after earlier versions."""
        return f"{self.root}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    @contextmanager
    def publishing(self, name: str, lineage: Lineage | None = None) -> Iterator[str]:
        """Yield an output path and commit it as the latest version of ``name`` on success."""
        folder = self.new_folder(name)
        try:
            yield folder
        except BaseException:
            files.delete(self.spark, folder)
            raise
        if lineage:
            files.mark(self.spark, folder, _LINEAGE_MARKER, json.dumps(lineage))
        files.mark(self.spark, folder, _PUBLISHED_MARKER)
        if previous_version := _published_versions.get(f"{self.root}/{name}"):
            files.delete_on_exit(self.spark, previous_version)
        _published_versions[f"{self.root}/{name}"] = folder
        log.info("published %s at %s", name, folder)

    def publish(
        self,
        name: str,
        df: DataFrame,
        lineage: Lineage | None = None,
        model: Savable | None = None,
    ) -> DataFrame:
        """Publish ``df`` as table ``name``, register it as a temporary view, and return it.

        If given, the ``model`` that produced the rows is saved with them under
        ``TABLE_MODEL_PATH``, so the table and model are always replaced together.
        """
        with self.publishing(name, lineage) as folder:
            df.write.parquet(folder)
            if model:
                model.save(self.spark, f"{folder}/{TABLE_MODEL_PATH}")
        return register_temp_view(
            self.spark.read.schema(df.schema).parquet(folder), name
        )

    def publish_model(self, name: str, model: Savable) -> str:
        """Publish a fitted model as ``name`` and return the directory to load it from."""
        with self.publishing(name) as folder:
            model.save(self.spark, folder)
        return folder

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a small table and log its first rows."""
        table = self.publish(name, df)
        if log.isEnabledFor(logging.INFO):
            for row in table.take(_MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())
        return table

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a published version."""
        return bool(self._versions(name))

    def locate(self, name: str, lineage: Lineage | None = None) -> str:
        """Return the directory of the latest published version of ``name``.

        Raises:
            NotPublishedError: No version has been published.
            StaleStageError: The latest version was not published with the given ``lineage``.
        """
        versions = self._versions(name)
        if not versions:
            raise NotPublishedError(f"nothing is published as {name} in {self.root}")
        folder = versions[-1]
        if lineage:
            has_lineage = self.exists(f"{folder}/{_LINEAGE_MARKER}")
            stored_lineage = (
                json.loads(files.read_marker(self.spark, folder, _LINEAGE_MARKER))
                if has_lineage
                else None
            )
            if stored_lineage != lineage:
                raise StaleStageError(
                    f"{name} was made from {stored_lineage}, but {lineage} is asked for"
                )
        return folder

    def read(self, name: str, lineage: Lineage | None = None) -> DataFrame:
        """Read the latest version of table ``name``, whichever session published it."""
        return self.spark.read.parquet(self.locate(name, lineage))

    def superseded(self, name: str) -> list[str]:
        """List the older versions of ``name``, which can be expired once they have no readers."""
        return self._versions(name)[:-1]

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at ``location``."""
        return files.exists(self.spark, location)

    def _versions(self, name: str) -> list[str]:
        parent = f"{self.root}/{name}"
        return [
            f"{parent}/{version}"
            for version in files.list_marked_folders(
                self.spark, parent, _PUBLISHED_MARKER
            )
        ]
