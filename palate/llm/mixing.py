"""Mix sources to target weights using Poisson sampling.

A source's sampling rate is its target size in the mix divided by its actual size. Each document's
copy count is drawn from a Poisson distribution with that mean. The draw uses inverse transform
sampling on a hash of the document's key, so it is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from palate.llm.rows import replicate_rows, uniform_hash
from palate.operators.sizing import broadcast_if_small
from palate.settings import SEED
from palate.sources.scratch import Scratch, store

# Beyond this many standard deviations, the tail probability is below the smallest uniform draw.
_POISSON_TAIL_WIDTH = 12


def compute_sampling_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``target_share`` of the mix and sampling ``rate``.

    A document's size is its length in bytes plus one for the terminator. The mix is ``epochs``
    times the size of the corpus and is allocated in proportion to the ``weights`` of the sources
    present. A source missing from ``weights`` gets a share of zero. If ``weights`` is None, each
    source is weighted by its size to the power ``1/temperature``.

    Raises:
        ValueError: An argument is out of range, or the input is non-empty but none of its sources
            has a positive weight.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    doc_size = coalesce(octet_length(text_col), lit(0)).cast("long") + 1
    sizes_df = docs_df.select(
        col(source_col).cast("string").alias("source"), doc_size.alias("size")
    )
    sizes_df = sizes_df.groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        sizes_df = sizes_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        names = pa.array(weights.keys(), pa.string())
        values = pa.array(weights.values(), "double")
        weights_df = docs_df.sparkSession.createDataFrame(
            pa.table({"named": names, "weight": values})
        )
        sizes_df = sizes_df.join(
            weights_df, col("source").eqNullSafe(col("named")), "left"
        ).fillna(0)

    with Scratch(docs_df.sparkSession) as scratch:
        sizes_df = scratch.store(sizes_df)
        total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum("weight")).first()
        if total_size and not total_weight:
            raise ValueError("none of the sources has a positive weight")
        share = col("weight") / (total_weight or 1.0)
        rate = share * (epochs * (total_size or 0)) / col("size")
        return store(
            sizes_df.select(
                "source", "size", share.alias("target_share"), rate.alias("rate")
            )
        )


def _build_poisson_cdfs(rates_df: DataFrame) -> DataFrame:
    """Build each source's Poisson ``cdf`` over the copy counts from ``fewest`` to ``most``.

    Probabilities are accumulated in log space from their successive ratios to avoid underflow.
    """
    rate = col("rate")
    half_width = _POISSON_TAIL_WIDTH * (sqrt("rate") + 1)
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    return (
        rates_df.filter(rate > 0)
        .withColumn("count", explode(counts))
        .withColumn(
            "log_mass",
            F.sum(log(rate / greatest("count", lit(1)))).over(running_window),
        )
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "cdf",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("count").alias("fewest"),
            F.max("count").alias("most"),
            sort_array(collect_list("cdf")).alias("cdf"),
        )
    )


def mix_sources(
    docs_df: DataFrame,
    rates_df: DataFrame,
    key_col: str = "doc_id",
    source_col: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """Replicate documents at the rates from ``compute_sampling_rates``, in a global random order.

    Returns one row per copy: the input columns, a zero-based ``copy`` index, and the
    ``shuffle_key`` that the result is sorted by. Input columns with those two names are replaced.

    Null sources, null keys and null or empty texts are treated like any other value. Rows with the
    same key get the same random draw, and each is replicated. Empty input produces empty output.
    """
    cdfs_df = store(_build_poisson_cdfs(rates_df))
    input_cols = [
        docs_df[f"`{c}`"]
        for c in docs_df.columns
        if c.lower() not in ("copy", "shuffle_key")
    ]
    joined_df = docs_df.select(
        struct(*input_cols).alias("row"),
        col(source_col).cast("string").alias("origin"),
        xxhash64(lit(seed), col(key_col).cast("string")).alias("digest"),
    ).join(broadcast_if_small(cdfs_df), col("origin").eqNullSafe(col("source")))

    draw = uniform_hash(col("digest"))
    num_copies = least(
        col("fewest") + size(F.filter("cdf", lambda p: p < draw)), "most"
    )
    max_copies = cdfs_df.agg(F.max("most")).first()[0] or 0
    return (
        replicate_rows(
            joined_df.select("row", "digest", num_copies.alias("copies")),
            "copies",
            "copy",
            max_copies,
        )
        .select("row.*", "copy", xxhash64("digest", "copy").alias("shuffle_key"))
        .orderBy("shuffle_key")
    )
