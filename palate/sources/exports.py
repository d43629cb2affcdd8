"""Strict line-by-line parsing and validation of CSV review exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

HEADER = "header"
LOADED = "loaded"
REJECTED = "rejected"

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_ROW_NUMBER_PATTERN = r'(?:[0-9]{1,18}|"[0-9]{1,18}")'


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    text = when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
    return when(~field.isin("", '""'), text)


def parse_export_lines(
    lines_df: DataFrame, line_col: str, schema: StructType
) -> DataFrame:
    """Add a ``status`` to each line and parse ``loaded`` lines into the columns of ``schema``.

    The first field of ``schema`` is the row number. Spark's CSV reader is not used because it
    silently repairs stray and unclosed quotes, and such lines must be rejected.
    """
    line = col(line_col)
    header_prefix = ",".join(["", *schema.names[1:3], ""])
    record_pattern = (
        rf"\A{_ROW_NUMBER_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    status = when(line.startswith(header_prefix), HEADER).when(
        line.rlike(record_pattern), LOADED
    )
    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    values = when(col("status") == LOADED, transform(fields, _unquote))
    columns = [
        col("_values")[position].cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    return (
        lines_df.withColumn("status", status.otherwise(REJECTED))
        .withColumn("_values", values)
        .select(*lines_df.columns, "status", *columns)
    )
