"""Principal component analysis (PCA) for sparse vectors or dense arrays.

One task per core accumulates its rows into a partial Gram matrix, Spark sums the partial matrices
in chunks, and only the final matrix is collected and decomposed. The matrix size depends on the
vector width; neither the size nor the number of matrices depends on the row count. Spark ML's
``PCA`` takes the same approach, but its pure-Java decomposition needs minutes for 4,000 features
where LAPACK needs seconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, lit, spark_partition_id

from palate.errors import NothingToFitError, SizeLimitExceededError
from palate.functions.vectors import stored_indices, stored_values
from palate.operators.sparse_rows import (
    CELLS_PER_CHUNK,
    accumulate_gram_matrix,
    add_stripes,
    matrix_to_lists,
    lists_to_matrix,
    encode_sparse_chunks,
    decode_nonzero_indices,
    multiply,
)
from palate.operators.vectors import is_vector
from palate.sources.artifacts import read_artifact, write_artifact
from palate.sources.scratch import collect_with_shuffle_cleanup

# At this width, each task's Gram matrix takes 800 MB.
MAX_WIDTH = 10_000

_STRIPE_SCHEMA = "stripe int, cells binary, totals array<double>"

# Number of partial matrices summed per group in the first level of the two-level aggregation.
_FAN_IN = 1024


def _sparse_moments(df: DataFrame, features: str, width: int) -> DataFrame:
    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            indices, values = batch.columns
            accumulate_gram_matrix(gram, indices, values)
            gram[:width, width] += np.bincount(
                indices.flatten(), values.flatten(), width
            )
            gram[width, width] += batch.num_rows
        yield from encode_sparse_chunks(gram.ravel())

    sparse_df = df.select(
        stored_indices(col(features)).alias("slots"),
        stored_values(col(features)).alias("values"),
    )
    return sparse_df.mapInArrow(accumulate_partition, _STRIPE_SCHEMA)


def _dense_moments(df: DataFrame, features: str, origin: np.ndarray) -> DataFrame:
    width = len(origin)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            shifted = lists_to_matrix(batch.column(0), width) - origin
            augmented = np.column_stack([shifted, np.ones(batch.num_rows)])
            gram += augmented.T @ augmented
        yield from encode_sparse_chunks(np.triu(gram).ravel())

    return df.select(features).mapInArrow(accumulate_partition, _STRIPE_SCHEMA)


def _add_matrices(stripes: DataFrame, size: int) -> np.ndarray:
    for group in (floor(spark_partition_id() / _FAN_IN), lit(0)):
        shuffled_df = (
            stripes.withColumn("group", group)
            .repartition("group", "stripe")
            .drop("group")
        )
        stripes = shuffled_df.sortWithinPartitions("stripe").mapInArrow(
            add_stripes, _STRIPE_SCHEMA
        )
    matrix = np.zeros(size * size)
    for chunk_id, bitmask, totals in zip(
        *collect_with_shuffle_cleanup(stripes).columns
    ):
        matrix[chunk_id.as_py() * CELLS_PER_CHUNK + decode_nonzero_indices(bitmask)] = (
            totals.values.to_numpy()
        )
    return matrix.reshape(size, size)


def covariance(df: DataFrame, features: str, width: int | None = None) -> np.ndarray:
    """Compute the sample covariance matrix of a vector column or a fixed-length array column.

    Arrays are shifted by the first row to avoid precision loss from a large offset. Vectors are
    assumed to be sparse and are not shifted. Passing their ``width`` avoids a job to infer it.
    """
    is_sparse = is_vector(df, features)
    if width is None or not is_sparse:
        first_row = df.select(features).first()
        if first_row is None:
            raise NothingToFitError("there are no vectors")
        width = len(first_row[0])
    if width > MAX_WIDTH:
        raise SizeLimitExceededError(
            f"vectors have {width} slots; at most {MAX_WIDTH} can be decomposed"
        )

    # A Gram matrix can be many times larger than an input split, so coalesce to one task per core.
    coalesced_df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    if is_sparse:
        partial_moments = _sparse_moments(coalesced_df, features, width)
    else:
        partial_moments = _dense_moments(coalesced_df, features, np.array(first_row[0]))

    # Rows are augmented with a constant 1, so the last column holds the sums, then the row count.
    moments = _add_matrices(partial_moments, width + 1)
    moments += np.triu(moments, 1).T
    sums = moments[:width, width]
    count = moments[width, width]
    if not count:
        raise NothingToFitError("there are no vectors")
    return (moments[:width, :width] - np.outer(sums, sums / count)) / max(count - 1, 1)


@dataclass(frozen=True)
class PrincipalAxes:
    """PCA model with orthonormal ``axes`` (one per column), sorted by descending variance."""

    axes: np.ndarray
    eigenvalues: np.ndarray
    explained_shares: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: str, k: int = 500, width: int | None = None
    ) -> PrincipalAxes:
        """Fit the top ``k`` components, or all if there are fewer. Features are not standardised."""
        return cls.of_covariance(covariance(df, features, width), k)

    @classmethod
    def of_covariance(cls, matrix: np.ndarray, k: int) -> PrincipalAxes:
        """Fit the top ``k`` components from a covariance matrix, such as a submatrix of a larger one."""
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        axes = eigenvectors[:, ::-1][:, :k]
        # Eigenvector signs are arbitrary; normalise them so that runs are comparable.
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
        variances = np.maximum(eigenvalues[::-1][:k], 0.0)
        variance_ratios = variances / (np.trace(matrix) or 1.0)
        return cls(np.ascontiguousarray(axes * signs), variances, variance_ratios)

    def transform(
        self, df: DataFrame, features: str, out: str, decimals: int | None = None
    ) -> DataFrame:
        """Add each row's projection onto the axes as an array, rounded if ``decimals`` is given.

        Rows are not centred.
        """
        broadcast_axes = df.sparkSession.sparkContext.broadcast(self.axes)

        def to_output_array(projections: np.ndarray) -> pa.Array:
            return matrix_to_lists(
                projections if decimals is None else projections.round(decimals) + 0.0
            )

        @arrow_udf("array<double>")
        def project_sparse(indices: pa.Array, values: pa.Array) -> pa.Array:
            return to_output_array(multiply(indices, values, broadcast_axes.value))

        @arrow_udf("array<double>")
        def project_dense(values: pa.Array) -> pa.Array:
            return to_output_array(
                lists_to_matrix(values, len(broadcast_axes.value))
                @ broadcast_axes.value
            )

        column = col(features)
        if is_vector(df, features):
            return df.withColumn(
                out, project_sparse(stored_indices(column), stored_values(column))
            )
        return df.withColumn(out, project_dense(column))

    def table(self) -> pa.Table:
        """Return one row per ``component`` (1-based) with its explained variance and ``axis``."""
        return pa.table(
            {
                "component": pa.array(range(1, len(self.eigenvalues) + 1), pa.int32()),
                "eigenvalue": self.eigenvalues,
                "explained_share": self.explained_shares,
                "cumulative_share": np.cumsum(self.explained_shares),
                "axis": matrix_to_lists(self.axes.T),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_artifact(spark, self.table(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrincipalAxes:
        table = read_artifact(spark, path, "component")
        axes = np.column_stack(table["axis"].to_numpy())
        return cls(
            axes, table["eigenvalue"].to_numpy(), table["explained_share"].to_numpy()
        )
