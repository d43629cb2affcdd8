"""Column projection, row filtering, row ids and train/test splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnan, monotonically_increasing_id, when

from palate.functions.numbers import deterministic_uniform, parse_int
from palate.settings import SEED

TRAIN, TEST = "train", "test"


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, then drop, then rename columns. Dropping a missing column is a no-op."""
    selected_df = df if keep is None else df.select(*keep)
    return selected_df.drop(*drop).withColumnsRenamed(dict(rename or {}))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column of ``subset`` (default: all columns)."""
    dtypes = dict(df.dtypes)
    for column in subset or df.columns:
        # Unlike dropna, per-column predicates are pushed down to the file scan.
        df = df.filter(col(column).isNotNull())
        if dtypes[column] in ("float", "double"):
            df = df.filter(~isnan(column))
    return df


def cast_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to integers; malformed values become null."""
    return df.withColumns({column: parse_int(col(column)) for column in columns})


def add_row_id(df: DataFrame, out: str = "id") -> DataFrame:
    """Add a unique, non-negative, non-consecutive 64-bit id, without a shuffle.

    The ids depend on the partitioning. Materialise the result before using them as a key.
    """
    return df.select(monotonically_increasing_id().alias(out), *df.columns)


def train_test_split(
    df: DataFrame,
    key: str,
    train_fraction: float = 0.7,
    num_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` and, for training rows, a 0-based cross-validation ``fold``.

    Both are deterministic in ``key`` and ``seed``, so rows with the same key get the same split.
    Unlike with ``randomSplit``, assignments are stable when the table grows or is repartitioned.
    """
    is_train = deterministic_uniform(col(key), seed, "split") < train_fraction
    fold = floor(deterministic_uniform(col(key), seed, "fold") * num_folds).cast("int")
    return df.withColumns(
        {
            "split_name": when(is_train, TRAIN).otherwise(TEST),
            "fold": when(is_train, fold),
        }
    )


def filter_split(df: DataFrame, name: str) -> DataFrame:
    """Return the rows whose ``split_name`` is ``name``."""
    return df.filter(col("split_name") == name)
