"""Expressions for accessing Spark ML vectors as plain arrays."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    from_json,
    get,
    lit,
    sequence,
    size,
    transform,
    unwrap_udt,
)


def stored_values(vector: Column) -> Column:
    """Return all values of a dense vector, or the active values of a sparse vector."""
    return unwrap_udt(vector)["values"]


def stored_indices(vector: Column) -> Column:
    """Return the indices corresponding to ``stored_values``, in ascending order."""
    fields = unwrap_udt(vector)
    return coalesce(fields["indices"], sequence(lit(0), size(fields["values"]) - 1))


def stored_entries(vector: Column) -> Column:
    """Return an array of ``(slot, value)`` structs without densifying sparse vectors."""
    return arrays_zip(
        stored_indices(vector).alias("slot"), stored_values(vector).alias("value")
    )


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def array_gather(values: Column, indices: Iterable[int]) -> Column:
    """Return the values at the zero-based ``indices``, using 0 for an out-of-bounds index."""
    index_array = array_literal(indices, "int")

    def gather(array: Column) -> Column:
        return transform(
            index_array, lambda index: coalesce(get(array, index), lit(0.0))
        )

    # Bind ``values`` once; otherwise Spark inlines it in the lambda and recomputes it per index.
    return transform(F.array(values), gather)[0]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Send an array literal to the JVM in one call; ``lit`` needs several calls per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
