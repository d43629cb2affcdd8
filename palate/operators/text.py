"""Text cleaning, tokenization and stemming. The row-wise transforms are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count,
    explode_outer,
    expr,
    lit,
)

from palate.functions.stemming import stem, stem_words
from palate.functions.text import clean_words, split_tokens, remove_special_chars
from palate.operators.sizing import shuffle_partitions


def strip_special_chars(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep only ASCII letters, digits and whitespace in ``columns`` (default: all columns)."""
    target_columns = df.columns if columns is None else columns
    return df.withColumns(
        {
            name: remove_special_chars(col(name).cast("string"))
            for name in target_columns
        }
    )


def concat_text(
    df: DataFrame, columns: Sequence[str], out: str, separator: str = " "
) -> DataFrame:
    """Concatenate text columns with ``separator``; the result is null if any input is null."""
    parts = [part for name in columns for part in (lit(separator), col(name))]
    return df.withColumn(out, concat(*parts[1:]))


def tokenize(df: DataFrame, text: str, out: str, drop_empty: bool = False) -> DataFrame:
    """Lowercase ``text`` and split it on every whitespace character."""
    tokens = split_tokens(col(text))
    return df.withColumn(out, array_remove(tokens, "") if drop_empty else tokens)


def remove_stop_words(
    df: DataFrame, tokens: str, out: str, words: Iterable[str] | None = None
) -> DataFrame:
    """Remove ``words`` (default: Spark's English stop words) from arrays of lowercase tokens.

    The stop word list is case-insensitive. Order and duplicates are preserved for the remaining
    tokens, and a null array stays null.
    """
    stop_words = (
        StopWordsRemover.loadDefaultStopWords("english") if words is None else words
    )
    # Spark optimises a long IN list into a hash set. Passing it as SQL text takes a single JVM
    # call, and hex literals need no escaping whatever characters the words contain.
    literals = sorted(
        {f"string(X'{word.lower().encode().hex()}')" for word in stop_words}
    )
    if not literals:
        return df.withColumn(out, col(tokens))
    filtered_tokens = expr(
        f"filter(`{tokens}`, token -> token NOT IN ({', '.join(literals)}))"
    )
    return df.withColumn(out, filtered_tokens)


def stem_corpus(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Replace each token with its English Porter2 stem, preserving array order and length."""
    return df.withColumn(out, stem_words(col(tokens)))


def prepare_text(
    df: DataFrame,
    text: str,
    out: str,
    stop_words: Iterable[str] | None = None,
    stemmed: bool = True,
) -> DataFrame:
    """Clean and tokenize ``text``, drop empty tokens and stop words, and optionally stem the rest."""
    tokens_df = remove_stop_words(
        df.withColumn(out, clean_words(col(text))), out, out, stop_words
    )
    return stem_corpus(tokens_df, out, out) if stemmed else tokens_df


def build_stem_dictionary(df: DataFrame, tokens: str) -> DataFrame:
    """Return each distinct ``word`` with its ``stem``, ``occurrences`` and the stem's count of ``forms``.

    Only distinct words are stemmed. The number of forms per stem is bounded by the possible suffix
    combinations, so window partitions stay small regardless of corpus size.
    """
    word_counts = df.select(explode_outer(tokens).alias("word")).groupBy("word").count()
    return (
        word_counts.filter(col("word").isNotNull())
        # The data is small but stemming is CPU-heavy, so prevent AQE from coalescing partitions.
        .repartition(shuffle_partitions(df.sparkSession))
        .select(
            "word", stem(col("word")).alias("stem"), col("count").alias("occurrences")
        )
        .withColumn("forms", count("*").over(Window.partitionBy("stem")))
    )
