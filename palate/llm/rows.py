"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from palate.operators.sizing import broadcast_if_small, repartition_if_needed
from palate.sources.scratch import store

_COPIES_PER_CHUNK = 1024


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def uniform_hash(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the last row per ``key`` in ``order_by`` order. Rows with a null key are all kept.

    If the duplicate keys are small enough to broadcast, only rows with those keys are shuffled.
    """
    counts_df = df.groupBy(col(key).alias("_key")).count().dropna()
    duplicate_keys_df = counts_df.filter(col("count") > 1).select("_key")
    if not duplicate_keys_df.count():
        return df
    duplicate_keys_df = broadcast_if_small(store(duplicate_keys_df))
    join_condition = df[key] == duplicate_keys_df["_key"]
    last_row = max_by(
        struct(*(col(f"`{name}`") for name in df.columns)), struct(*order_by)
    )
    duplicate_groups = df.join(duplicate_keys_df, join_condition, "left_semi").groupBy(
        col(key).alias("_key")
    )
    deduplicated_df = store(duplicate_groups.agg(last_row.alias("row")).select("row.*"))
    return df.join(duplicate_keys_df, join_condition, "left_anti").union(
        deduplicated_df
    )


def select_unique_by_id(df: DataFrame, key: str, **values: Column) -> DataFrame:
    """Select the integer ``key`` as ``id`` along with the named ``values``, one row per ID.

    Rows with a null key are dropped, since results could not be joined back to them. Duplicate
    keys are deduplicated by keeping the row with the greatest values.
    """
    value_cols = [value.alias(name) for name, value in values.items()]
    keyed_df = df.select(col(key).cast("long").alias("id"), *value_cols).filter(
        col("id").isNotNull()
    )
    return deduplicate_by_key(keyed_df, "id", *values)


def texts_by_id(
    docs_df: DataFrame, key: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select ``id`` and ``text`` using ``select_unique_by_id``, replacing null text with ``""``."""
    texts_df = select_unique_by_id(
        docs_df, key, text=coalesce(col(text_col), lit("")), **extra_cols
    )
    return repartition_if_needed(texts_df, "id", docs_df.select(key))


def replicate_rows(
    df: DataFrame, copies_col: str, index_col: str, max_copies: int
) -> DataFrame:
    """Repeat each row ``copies_col`` times, adding a zero-based copy index as ``index_col``.

    ``max_copies`` must be an upper bound on ``copies_col``. To avoid skew, rows with many copies
    are split into chunks that are exploded by different tasks.
    """
    num_copies = col(copies_col)
    chunks_df = df.filter(num_copies.between(1, _COPIES_PER_CHUNK)).withColumn(
        index_col, lit(0).cast("long")
    )
    if max_copies > _COPIES_PER_CHUNK:
        chunk_starts = explode(sequence(lit(0), num_copies - 1, lit(_COPIES_PER_CHUNK)))
        skewed_chunks_df = df.filter(num_copies > _COPIES_PER_CHUNK).withColumn(
            index_col, chunk_starts
        )
        chunks_df = chunks_df.unionByName(
            skewed_chunks_df.repartition(index_col, copies_col)
        )
    last_index = least(col(index_col) + _COPIES_PER_CHUNK, num_copies) - 1
    return chunks_df.withColumn(
        index_col, explode(sequence(col(index_col), last_index))
    )
