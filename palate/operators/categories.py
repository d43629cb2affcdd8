"""Label encoding and decoding between category names and integer indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    format_string,
    get,
    lit,
    raise_error,
)

from palate.functions.vectors import array_literal
from palate.operators.classes import class_sizes
from palate.operators.ordering import number_rows
from palate.operators.sizing import MAX_BROADCAST_KEYS, SkewAwareLookup


def _frequency_desc_order() -> list:
    return [desc("row_count"), "category"]


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, then code point order.

    The order matches ``StringIndexer``, but the result is a DataFrame of ``column_name``,
    ``category``, ``category_index`` and ``row_count``, so it need not fit in one machine's memory.
    """
    counts = (
        df.unpivot([], list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
    )
    indexed = number_rows(
        counts, _frequency_desc_order(), "category_index", ["column_name"]
    )
    index = col("category_index").cast("int")
    return indexed.select("column_name", "category", index, "row_count")


@dataclass(frozen=True)
class CategoryIndex:
    """A fitted label encoder for one feature column, ordered as in ``index_categories``."""

    lookup: SkewAwareLookup
    size: int

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> CategoryIndex:
        counts = class_sizes(df, column).toDF("category", "row_count")
        count_lookup = SkewAwareLookup(counts, "category", "row_count", broadcast_keys)
        if count_lookup.is_whole:
            indices = pa.array(range(count_lookup.head.num_rows), pa.int64())
            indexed = count_lookup.head.append_column("category_index", indices)
            return cls._of(df.sparkSession.createDataFrame(indexed), broadcast_keys)
        return cls._of(
            number_rows(counts, _frequency_desc_order(), "category_index"),
            broadcast_keys,
        )

    @classmethod
    def _of(
        cls, table: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> CategoryIndex:
        renamed = table.withColumnsRenamed({name: f"_{name}" for name in table.columns})
        lookup = SkewAwareLookup(renamed, "_category", "_row_count", broadcast_keys)
        return cls(lookup, lookup.head.num_rows if lookup.is_whole else table.count())

    def transform(
        self, df: DataFrame, column: str, out: str, handle_invalid: str = "keep"
    ) -> DataFrame:
        """Add column ``out`` with the category index of ``column``.

        ``handle_invalid`` controls null and unseen values: ``keep`` maps them to one extra index
        (``size``), ``null`` maps them to null, and ``error`` fails the job on the first one.
        """
        error = raise_error(
            format_string(f"{column} holds the unseen value '%s'", column)
        )
        fallbacks = {"keep": lit(self.size), "null": lit(None), "error": error}
        joined = self.lookup.join(df.withColumn("_category", col(column)), "left")
        index = coalesce("_category_index", fallbacks[handle_invalid])
        return joined.select(*df.columns, index.alias(out))

    def save(self, path: str) -> None:
        table = self.lookup.table
        table.toDF(*(name.removeprefix("_") for name in table.columns)).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryIndex:
        return cls._of(spark.read.parquet(path))


def decode_labels(
    df: DataFrame, index: str, labels: Mapping[int, str], out: str
) -> DataFrame:
    """Add column ``out`` by looking up each row's ``index`` in ``labels``, or null if not found."""
    position = array_position(array_literal(labels, "int"), col(index)).cast("int") - 1
    return df.withColumn(out, get(array_literal(labels.values(), "string"), position))
