"""Readers for source tables in the catalog or in Parquet files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from palate.errors import MissingColumnsError

_CATALOG_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*")


def scan_table(
    spark: SparkSession, name_or_path: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a catalog table or a Parquet path, selecting only ``columns`` if any are given.

    Raises:
        MissingColumnsError: One or more of ``columns`` are missing from the table.
    """
    is_catalog_table = _CATALOG_NAME_PATTERN.fullmatch(
        name_or_path
    ) and not name_or_path.endswith(".parquet")
    df = (
        spark.table(name_or_path)
        if is_catalog_table
        else spark.read.parquet(name_or_path)
    )
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{name_or_path} lacks {', '.join(missing_columns)}; it has {', '.join(df.columns)}"
        )
    return df.select(*columns) if columns else df


def is_database(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` is a catalog database rather than a directory."""
    return bool(
        _CATALOG_NAME_PATTERN.fullmatch(source)
    ) and spark.catalog.databaseExists(source)


def read_table(spark: SparkSession, source: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``source``, a database or a directory with ``<name>.parquet``."""
    location = (
        f"{source}.{name}" if is_database(spark, source) else f"{source}/{name}.parquet"
    )
    return scan_table(spark, location, columns)


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` and return ``df``."""
    df.createOrReplaceTempView(name)
    return df
