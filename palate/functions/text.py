"""Text cleaning and tokenization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    split,
    when,
)

# List the characters explicitly so that Java matches the class with one table lookup. The same
# class written with ranges is a chain of calls, and about eight times slower on a busy executor.
_ALLOWED_CHARS_PATTERN = f"[{string.ascii_letters}{string.digits}{string.whitespace}]+"
_WORD_PATTERN = f"[{string.ascii_lowercase}{string.digits}]+"


def remove_special_chars(text: Column) -> Column:
    """Remove all characters except ASCII letters, digits and whitespace."""
    # Extracting runs of allowed characters is faster than scanning for disallowed ones.
    return array_join(regexp_extract_all(text, lit(_ALLOWED_CHARS_PATTERN), 0), "")


def split_tokens(text: Column) -> Column:
    """Lowercase the text and split it on each whitespace character.

    Like Spark ML's ``Tokenizer``, this keeps leading and interior empty tokens and drops trailing
    ones. Unlike ``Tokenizer``, it returns null for null input and is locale-independent.
    """
    trimmed = rtrim(lower(text), lit(string.whitespace))
    is_whitespace_only = (text != "") & (trimmed == "")
    return when(is_whitespace_only, array()).otherwise(split(trimmed, r"\s"))


def clean_words(text: Column) -> Column:
    """Remove special characters and return the non-empty lowercase tokens."""
    return regexp_extract_all(lower(remove_special_chars(text)), lit(_WORD_PATTERN), 0)
