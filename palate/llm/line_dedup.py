"""Deduplicate lines across documents using LSM-style sorted runs of line hashes.

A run is a bucketed table sorted by line hash. For each line it stores the document count and the
maximum document id, the ``keeper``, which is the document that retains the line. A new batch is
aggregated in the same way, filtered by a sort-merge anti join to drop the lines that existing runs
have already resolved, and written as a level 0 run. Whenever a level has ``fan_in`` runs, they are
compacted into one run at the next level. Each batch is therefore joined with a logarithmic number
of runs, and only the batch side of those joins is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    length,
    lit,
    md5,
    percentile_approx,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from palate.llm.rows import ascii_lower, texts_by_id
from palate.operators.sizing import broadcast_if_small, shuffle_partitions
from palate.sources import files
from palate.sources.scratch import Scratch, eager_shuffle_cleanup, store

_WHITESPACE = " \t\n\x0b\x0c\r"
_RUN_SCHEMA = "hash binary, documents long, keeper long"
_COMPLETE_MARKER = "_COMPLETE"


def hash_lines(texts_df: DataFrame, min_length: int = 20) -> DataFrame:
    """Split ``id`` and ``text`` rows into lines and return each ``id``, ``line`` number and ``hash``.

    The 128-bit hash ignores leading and trailing whitespace and ASCII case. A line with fewer than
    ``min_length`` code points after trimming gets a null hash and is never dropped.
    """
    lines_df = texts_df.select(
        "id", posexplode(split("text", "\n")).alias("line", "key")
    )
    key = col("key")
    digest = when(length(key) >= min_length, unhex(md5(ascii_lower(key))))
    return lines_df.withColumn("key", btrim(key, lit(_WHITESPACE))).select(
        "id", "line", digest.alias("hash")
    )


class Run(NamedTuple):
    """A sorted run covering batches ``first`` to ``last``. Its fields form its folder name."""

    level: int
    first: int
    last: int
    buckets: int
    attempt: int

    @property
    def name(self) -> str:
        return "-".join(map(str, self))

    def replaces(self, other: Run) -> bool:
        """Return whether ``other`` was compacted into this run."""
        return self.level > other.level and self.first <= other.first <= self.last


class LineRunStore:
    """Sorted runs persisted in a shared ``folder``, which later sessions can reopen and append to.

    Batches must contain disjoint sets of documents. A run becomes visible only once it is marked
    complete, so an interrupted batch can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 3,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.folder = folder
        self.min_documents = min_documents
        self.fan_in = fan_in
        run_names = files.list_marked_folders(spark, folder, _COMPLETE_MARKER)
        all_runs = [Run(*map(int, name.split("-"))) for name in run_names]
        active_runs = (
            run
            for run in all_runs
            if not any(other.replaces(run) for other in all_runs)
        )
        self.runs = sorted(active_runs, key=lambda run: run.first)
        self.buckets = (
            self.runs[0].buckets if self.runs else buckets or shuffle_partitions(spark)
        )
        self._written: set[Run] = set()

    def add(self, batch_id: int, lines_df: DataFrame) -> None:
        """Add a batch of ``hash_lines`` output. Batch ids must increase; replays are ignored."""
        if not self.runs or batch_id > self.runs[-1].last:
            self.runs.append(
                self._write(self.unsettled(lines_df), 0, batch_id, batch_id)
            )
        self._compact()

    def unsettled(self, lines_df: DataFrame) -> DataFrame:
        """Aggregate ``lines_df`` by hash, excluding hashes that an existing run has resolved.

        A hash is resolved if a run already shows it as common, with an equal or greater keeper id.
        """
        # Pre-aggregate with a salt so that a very frequent line does not skew a single task.
        counts_df = (
            lines_df.filter(col("hash").isNotNull())
            .withColumn("slice", pmod(xxhash64("id"), lit(self.buckets)))
            .repartition("hash", "slice")
            .groupBy("hash", "slice")
            .agg(count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
            .repartition(self.buckets, "hash")
            .groupBy("hash")
            .agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
        )
        for run in self.runs:
            common_df = self._common(self._read(run)).hint("merge")
            is_resolved = (col("hash") == col("common")) & (
                col("keeper") <= col("kept_by")
            )
            counts_df = counts_df.join(common_df, is_resolved, "left_anti")
        return counts_df

    def kept_lines(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines that remain after deduplicating against all batches added so far."""
        hashed_df = lines_df.filter(col("hash").isNotNull())
        # Join only distinct hashes with the runs so that a common line does not skew a bucket.
        distinct_df = (
            hashed_df.select("hash").distinct().repartition(self.buckets, "hash")
        )
        zero_counts_df = distinct_df.withColumns(
            {"documents": lit(0), "keeper": lit(None).cast("long")}
        )
        common_df = store(self._common(self._merge(zero_counts_df, self.runs, "left")))
        is_duplicate = (col("hash") == col("common")) & (col("id") != col("kept_by"))
        deduped_df = hashed_df.join(
            broadcast_if_small(common_df), is_duplicate, "left_anti"
        )
        return deduped_df.unionByName(lines_df.filter(col("hash").isNull()))

    def _common(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.filter(col("documents") >= self.min_documents).select(
            col("hash").alias("common"), col("keeper").alias("kept_by")
        )

    def _merge(self, counts_df: DataFrame, runs: list[Run], how: str) -> DataFrame:
        """Add the counts from ``runs`` to ``counts_df`` using sort-merge joins.

        A union followed by ``groupBy`` would be shorter, but Spark 4.1 wrongly treats a union of
        bucketed scans as partitioned by the bucket key and would not combine equal hashes.
        """
        for run in runs:
            run_df = self._read(run).toDF("hash", "more", "rival").hint("merge")
            counts_df = counts_df.join(run_df, "hash", how).select(
                "hash",
                (zeroifnull("documents") + zeroifnull("more")).alias("documents"),
                greatest("keeper", "rival").alias("keeper"),
            )
        return counts_df

    def _compact(self) -> None:
        while True:
            level = self.runs[-1].level
            level_runs = [run for run in self.runs if run.level == level]
            if len(level_runs) < self.fan_in:
                return
            counts_df = self._merge(self._read(level_runs[0]), level_runs[1:], "full")
            counts_df = counts_df.repartition(self.buckets, "hash")
            merged_run = self._write(
                counts_df, level + 1, level_runs[0].first, level_runs[-1].last
            )
            self.runs = [*self.runs[: -len(level_runs)], merged_run]
            for run in self._written.intersection(level_runs):
                files.delete(self.spark, f"{self.folder}/{run.name}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark supports bucketing only via the catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(
        self, counts_df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> Run:
        run = Run(level, first_batch, last_batch, self.buckets, uuid.uuid4().time_low)
        path = f"{self.folder}/{run.name}"
        writer = counts_df.write.bucketBy(run.buckets, "hash").sortBy("hash")
        with self._table_name() as name:
            writer.saveAsTable(name, format="parquet", path=path)
        files.mark(self.spark, path, _COMPLETE_MARKER)
        self._written.add(run)
        return run

    def _read(self, run: Run) -> DataFrame:
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash) "
                f"SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION {{path}}",
                path=f"{self.folder}/{run.name}",
            )
            return self.spark.table(name)


def rebuild_texts(texts_df: DataFrame, kept_lines_df: DataFrame) -> DataFrame:
    """Rebuild texts from their kept lines, as ``id``, ``text``, ``n_lines`` and ``n_dropped``."""
    line_numbers_df = kept_lines_df.groupBy("id").agg(
        sort_array(collect_list("line")).alias("kept")
    )
    kept_indices = coalesce("kept", array().cast("array<int>"))
    # Force a sort-merge join: line numbers compress so well that Spark's estimate from file sizes
    # would trigger an oversized broadcast.
    return (
        texts_df.join(store(line_numbers_df).hint("merge"), "id", "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            "id",
            array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n").alias(
                "text"
            ),
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size(kept_indices)).cast("long").alias("n_dropped"),
        )
    )


def drop_common_lines(
    docs_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    fan_in: int = 3,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but the highest-keyed one.

    The corpus is ingested in ``batches`` by descending key and filtered only after all are added,
    so the batch count does not affect the result. Returns ``key_col``, the remaining text in
    ``text_col``, ``n_lines`` before dropping and ``n_dropped``; other input columns are ignored.

    A null or empty text counts as one empty line. A line repeated within a document counts once,
    and the document that retains it keeps every occurrence. Texts may be of any length. Rows with
    a null key are dropped, rows with the same key are deduplicated to the maximum text, and empty
    input produces empty output.
    """
    spark = docs_df.sparkSession
    texts_df = texts_by_id(docs_df, key_col, text_col)
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        lines_df = scratch.store(hash_lines(texts_df, min_length))
        quantiles = [batch_id / batches for batch_id in range(batches)]
        bounds = lines_df.agg(percentile_approx("id", quantiles)).first()[0] or []
        batch_expr = sum(
            ((col("id") <= bound).cast("int") for bound in bounds[1:]), lit(0)
        )

        run_store = LineRunStore(spark, scratch.new_folder(), min_documents, fan_in)
        for batch_id in range(batches):
            run_store.add(batch_id, lines_df.filter(batch_expr == batch_id))
        cleaned_df = rebuild_texts(texts_df, run_store.kept_lines(lines_df))
    return cleaned_df.toDF(key_col, text_col, "n_lines", "n_dropped")
