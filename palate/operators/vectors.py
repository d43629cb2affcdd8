"""Assemble, index and scale feature vectors for classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    MinMaxScaler,
    VectorAssembler,
    VectorIndexer,
    VectorIndexerModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    greatest,
    least,
    lit,
    size,
    transform,
    zip_with,
)

from palate.functions.vectors import array_literal


def is_vector(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` holds Spark ML vectors rather than arrays."""
    return isinstance(df.schema[column].dataType, VectorUDT)


def to_vector_column(df: DataFrame, column: str, out: str) -> DataFrame:
    """Copy a vector or array column to the vector column ``out``."""
    if is_vector(df, column):
        return df.withColumn(out, col(column))
    return df.withColumn(out, array_to_vector(col(column)))


def assemble_features(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Concatenate vector and numeric columns, in order. A null in any of them fails the job."""
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(df)


def index_vector(
    df: DataFrame,
    features: str,
    out: str,
    max_categories: int = 20,
    handle_invalid: str = "keep",
) -> VectorIndexerModel:
    """Fit a ``VectorIndexer`` that encodes features with at most ``max_categories`` values.

    Zero maps to index 0 and the other values follow in ascending order. A value unseen during
    fitting gets the next index, or fails the job if ``handle_invalid`` is ``error``.
    """
    indexer = VectorIndexer(
        maxCategories=max_categories,
        inputCol=features,
        outputCol=out,
        handleInvalid=handle_invalid,
    )
    return indexer.fit(df)


class UnitClipper(
    Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Clips every element of a vector column to [0, 1], overwriting the column."""

    def __init__(self, column: str = "features") -> None:
        super().__init__()
        self._set(inputCol=column)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column = self.getInputCol()
        values = vector_to_array(col(column))
        clipped = transform(values, lambda x: least(greatest(x, lit(0.0)), lit(1.0)))
        return dataset.withColumn(column, array_to_vector(clipped))


def min_max_scale(
    df: DataFrame, features: str, out: str, clip: bool = True
) -> PipelineModel:
    """Fit a min-max scaler that maps each feature to [0, 1]; constant features map to 0.5.

    Without ``clip``, values below the fitted range become negative, which naive Bayes rejects.
    """
    scaler = MinMaxScaler(inputCol=features, outputCol=out).fit(df)
    return PipelineModel([scaler, UnitClipper(out)] if clip else [scaler])


def count_outside_range(scaler_pipeline: PipelineModel, values: Column) -> Column:
    """Count the array elements outside the scaler's fitted range, ignoring constant features."""
    scaler = scaler_pipeline.stages[0]
    bounds = zip(
        scaler.originalMin.toArray().tolist(), scaler.originalMax.toArray().tolist()
    )
    out_of_range = zip_with(
        values,
        array_literal(bounds, "array<double>"),
        lambda value, bound: (bound[0] < bound[1]) & ~value.between(bound[0], bound[1]),
    )
    return size(array_remove(out_of_range, False))
