"""Numeric expressions: integer parsing, safe division and deterministic random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    try_divide,
    unix_micros,
    xxhash64,
)

_DECIMAL_NUMBER = r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z"
_UNIFORM_RESOLUTION = 1 << 40
_MICROSECONDS_PER_DAY = 86_400_000_000


def parse_int(text: Column) -> Column:
    """Parse a plain decimal, truncating toward zero. Invalid text or int32 overflow gives null."""
    return regexp_extract(text, _DECIMAL_NUMBER, 1).try_cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def deterministic_uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the arguments.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Different salts
    produce independent values.
    """
    hashed = xxhash64(lit(salt), lit(seed), key)
    return pmod(hashed, lit(_UNIFORM_RESOLUTION)) / _UNIFORM_RESOLUTION


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    microseconds = unix_micros(timestamp)
    midnight = microseconds - pmod(microseconds, lit(_MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight / _MICROSECONDS_PER_DAY).cast("int"))
