"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's
weight. A key is assigned to the shard with the lowest score, so each shard receives keys in
proportion to its weight. Scores are independent across shards: adding, removing or reweighting a
shard only moves records into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    floor,
    lit,
    log,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from palate.llm.rows import replicate_rows, uniform_hash
from palate.operators.sizing import broadcast_if_small, shuffle_partitions
from palate.settings import SEED
from palate.sources.scratch import eager_shuffle_cleanup, store

_BUCKETS_PER_PARTITION = 4


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = SEED) -> Column:
    """Return the shard index for ``key``. Shards with weight 0 receive no keys.

    Keys are hashed as strings, so changing their integer type does not change the assignment. Null
    is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite, not negative and not all zero")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = uniform_hash(lit(seed), key.cast("string"), shard)
        score = when(weight > 0, -log(uniform) / weight).otherwise(math.inf)
        return struct(score.alias("wait"), shard.alias("shard"))

    return array_min(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], seed: int = SEED
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous zero-based index per shard.

    Slots are ordered by a hash of the row, giving a pseudorandom order that is independent of the
    input partitioning. They are computed per hash bucket, so no task has to process a whole shard.

    All rows are kept, including those with nulls. Rows with the same key, including null, go to the
    same shard; duplicate rows get distinct, independently placed slots. Existing ``shard`` and
    ``slot`` columns are replaced, and all others pass through. Empty input produces empty output.
    """
    spark = df.sparkSession
    passthrough_cols = [
        df[f"`{name}`"] for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    distinct_df = (
        df.select(struct(*passthrough_cols).alias("row"), col(key).alias("key"))
        .groupBy("row", "key")
        .agg(count("*").alias("copies"))
        .withColumn("shard", rendezvous_shard(col("key"), weights, seed))
        .withColumn("digest", xxhash64(lit(seed), col("row").cast("string")))
    )
    with eager_shuffle_cleanup(spark):
        distinct_df = store(distinct_df.drop("key"))
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    bucketed_df = (
        replicate_rows(
            distinct_df,
            "copies",
            "copy",
            distinct_df.agg(F.max("copies")).first()[0] or 0,
        )
        .withColumn("draw", uniform_hash(col("digest"), col("copy")))
        .withColumn("lane", floor(col("draw") * num_buckets))
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = store(
        bucketed_df.groupBy("shard", "lane").count().withColumn("offset", bucket_offset)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("draw", "digest")
    )
    return bucketed_df.join(broadcast_if_small(offsets_df), ["shard", "lane"]).select(
        "row.*", "shard", (col("offset") + rank_in_bucket - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to ``<path>/shard=<n>``. ``path`` must not exist yet.

    Large shards are written by multiple tasks; reading their files in name order gives slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def count_shard_moves(
    df: DataFrame,
    key: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    seed: int = SEED,
) -> DataFrame:
    """Count the ``rows`` that move from ``from_shard`` to ``to_shard`` when the weights change."""
    assignments_df = df.select(
        rendezvous_shard(col(key), old_weights, seed).alias("from_shard"),
        rendezvous_shard(col(key), new_weights, seed).alias("to_shard"),
    )
    moved_df = assignments_df.filter(col("from_shard") != col("to_shard"))
    return moved_df.groupBy("from_shard", "to_shard").agg(count("*").alias("rows"))
