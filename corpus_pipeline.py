"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the location of the auxiliary tables
``labels`` and ``benchmark``. Every stage except the last preserves its input schema. Null text is
treated as empty, text is never truncated, and empty input produces empty output. The three filter
stages drop rows with a null ``doc_id``, since those rows cannot be evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from palate.llm.decontamination import find_contamination
from palate.llm.jobs import SHARD_WEIGHTS, fit_toxicity
from palate.llm.mixing import mix_sources, compute_sampling_rates
from palate.llm.rows import deduplicate_by_key
from palate.llm.sharding import assign_shards
from palate.llm.simhash import group_near_duplicates
from palate.operators.sizing import broadcast_if_small
from palate.sources.scratch import Scratch
from palate.sources.tables import read_table
from palate.sources.workspace import Workspace


def _exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    ids = broadcast_if_small(excluded.select("doc_id"))
    return docs.filter(col("doc_id").isNotNull()).join(
        ids, docs.doc_id == ids.doc_id, "left_anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more. Rows with the same id share a score."""
    model = fit_toxicity(docs, sf_dir)
    return _exclude_docs(docs, model.score(docs, threshold=0.3).filter("rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group: the smallest id, with ties broken by the greatest text."""
    groups = group_near_duplicates(docs, shingle=3, max_distance=3)
    return deduplicate_by_key(
        _exclude_docs(docs, groups.filter("NOT kept")), "doc_id", "text"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each ``doc_id`` whose text shares a 10-gram with a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    report = find_contamination(docs, benchmark, window=10, slop=0)
    return _exclude_docs(docs, report.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep their id. A null source is treated as a separate source.
    """
    rates = compute_sampling_rates(docs, temperature=2.0, epochs=1.0)
    nested = docs.select("doc_id", "source", struct("*").alias("document"))
    return mix_sources(nested, rates).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` (one of 40) and a ``slot`` within it.

    Copies of a document go to the same shard, in non-contiguous slots.
    """
    return assign_shards(docs, "doc_id", SHARD_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and publish the result as ``training_shards``.

    Each stage's output is materialized as Parquet in the shared directory and read by the next.
    """
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        previous_outputs: list[DataFrame] = []
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.discard(*previous_outputs)
            previous_outputs = [docs]
        return Workspace(spark).publish(
            "training_shards", STAGES[-1][1](spark, docs, sf_dir)
        )
