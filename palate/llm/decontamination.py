"""Detect benchmark contamination in a corpus using a positional inverted index.

The index stores a posting for every word in the corpus. A phrase search begins with the rarest
term: its postings, minus the term's offset in the phrase, give the candidate start positions. The
candidates are intersected with the posting list of the second rarest term, and only the few
remaining documents are searched for the more common terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from palate.llm.rows import ascii_lower, texts_by_id
from palate.operators.sizing import broadcast_if_small
from palate.sources.scratch import Scratch, eager_shuffle_cleanup, store

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = "term long, id long, position int"

# Positions are bucketed into bands in the join key to avoid a quadratic join on repeated words.
_BAND_BITS = 4


def _words(text: str) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    return xxhash64(ascii_lower(word))


def benchmark_windows(
    benchmark: DataFrame, window: int = 10, key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Split benchmark items into sliding windows of ``window`` words.

    Returns ``item``, the hashed ``terms`` and a ``phrase`` id. An item shorter than ``window``
    produces a single window, and an item with no words produces none.
    """
    terms = transform(_words(text), _hash_term)
    items = benchmark.select(col(key).alias("item"), terms.alias("all"))
    starts = sequence(lit(1), greatest(size("all") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("all", start, window))
    return (
        items.filter(size("all") > 0)
        .select("item", explode(windows).alias("terms"))
        .withColumn("phrase", xxhash64("terms"))
        .distinct()
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index whose ``postings`` hold each word's 64-bit hash, document id and position.

    The index is partitioned by document and sorted by term within each file. Building it requires
    no shuffle, and the posting list of a common word is spread across all files. A null term marks
    the end of each document.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, key: str = "doc_id", text: str = "text"
    ) -> PositionalIndex:
        """Index every word in ``docs`` and write the index to a new directory at ``path``."""
        words_with_sentinel = array_append(_words("text"), lit(None).cast("string"))
        texts = texts_by_id(docs, key, text)
        words = texts.select(
            "id", posexplode(words_with_sentinel).alias("position", "word")
        )
        term = when(col("word").isNotNull(), _hash_term(col("word")))
        postings = words.select(term.alias("term"), "id", "position")
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index, for example to check another benchmark against it."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return the ``id`` and ``n_words`` of every document."""
        sentinels = self.postings.filter(col("term").isNull())
        return sentinels.select("id", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, a table with ``phrase`` and ``terms`` columns.

        Returns ``phrase``, ``id``, ``start``, ``length`` and ``distance``. Each match is anchored
        on the phrase's rarest term, and ``distance`` is the largest deviation of any other term
        from its expected position: 0 for an exact match, and up to ``slop`` for a proximity match.
        """
        spark = phrases.sparkSession
        with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
            terms = scratch.store(self._by_rarity(phrases))
            rarest = broadcast_if_small(terms.filter(col("rarity") == 1))
            start = col("position") - col("offset")
            candidates = self.postings.join(rarest, "term").select(
                "phrase", "id", start.alias("start"), "length", lit(0).alias("distance")
            )
            second_rarest = terms.filter(col("rarity") == 2)
            candidates = scratch.store(
                _intersect_postings(
                    scratch.store(candidates), second_rarest, self.postings, slop
                )
            )

            candidate_ids = broadcast_if_small(candidates.select("id").distinct())
            postings = self.postings.join(candidate_ids, "id", "left_semi")
            return store(
                _intersect_postings(
                    candidates, terms.filter(col("rarity") > 2), postings, slop
                )
            )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its ``offset`` and ``rarity`` rank (1 is rarest)."""
        terms = phrases.dropDuplicates(["phrase"]).select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        frequencies = _filter_postings(terms, self.postings).groupBy("term").count()
        rarity = row_number().over(
            Window.partitionBy("phrase").orderBy("count", "offset")
        )
        return (
            terms.join(frequencies, "term", "left")
            .withColumn("rarity", rarity)
            .drop("count")
        )


def _filter_postings(terms: DataFrame, postings: DataFrame) -> DataFrame:
    return postings.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates whose ``terms`` all occur within ``slop`` of their expected positions."""
    required = terms.select(
        "phrase",
        "offset",
        "term",
        count("*").over(Window.partitionBy("phrase")).alias("needed"),
    )
    expected_pos = col("start") + col("offset")
    bands = sequence(
        *(shiftright(expected_pos + delta, _BAND_BITS) for delta in (-slop, slop))
    )
    banded_postings = _filter_postings(terms, postings).withColumn(
        "band", shiftright("position", _BAND_BITS)
    )
    required = broadcast_if_small(required)
    matched = (
        candidates.join(required, "phrase")
        .withColumn("band", explode(bands))
        .join(banded_postings, ["id", "term", "band"])
        .withColumn("gap", F.abs(col("position") - expected_pos))
        .filter(col("gap") <= slop)
        .groupBy(*candidates.columns, "needed", "offset")
        .agg(F.min("gap").alias("gap"))
        .groupBy(*candidates.columns, "needed")
        .agg(count("*").alias("present"), F.max("gap").alias("gap"))
        .filter(col("present") == col("needed"))
        .withColumn("distance", greatest("distance", "gap"))
    )
    return matched.select(candidates.columns).unionByName(
        candidates.join(required, "phrase", "left_anti")
    )


def contamination_report(
    index: PositionalIndex, windows: DataFrame, slop: int = 2
) -> DataFrame:
    """Search ``index`` for the output of ``benchmark_windows`` and report matches per document.

    The output schema matches ``find_contamination``, with the key column named ``id``.
    """
    matches = index.search(windows, slop).withColumn("exact", col("distance") == 0)
    matched_positions = sequence("start", col("start") + col("length") - 1)
    hit_counts = (
        matches.filter("exact")
        .select("id", explode(matched_positions).alias("position"))
        .groupBy("id")
        .agg(count_distinct("position").alias("n_hit"))
    )
    item = struct(col("item").cast("string").alias("name"), "item")
    matched_items = (
        matches.join(broadcast_if_small(windows.select("phrase", "item")), "phrase")
        .groupBy("id", "item")
        .agg(F.max("exact").alias("exact"))
        .groupBy("id")
        .agg(
            sort_array(collect_list(when(col("exact"), item)))["item"].alias("items"),
            sort_array(collect_list(when(~col("exact"), item)))["item"].alias(
                "near_items"
            ),
        )
    )
    empty_array = array().cast(matched_items.schema["items"].dataType)
    return (
        index.lengths()
        .join(hit_counts, "id", "left")
        .join(matched_items, "id", "left")
        .select(
            "id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", empty_array).alias("items"),
            coalesce("near_items", empty_array).alias("near_items"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Report the benchmark items that share ``window`` consecutive words with each document.

    Returns ``key``, ``n_words``, ``n_hit`` (words covered by an exact match), ``items`` (exact
    matches, sorted as strings), ``near_items`` (items matched only within ``slop``) and
    ``contaminated`` (whether there is any exact match). Extra input columns are ignored.

    Null or empty text has no words, and long text is indexed in full. Documents with a null key are
    dropped, and duplicate keys are deduplicated by keeping the greatest text. Benchmark rows with
    the same key, including null, form one item with the union of their windows. An empty benchmark
    flags no documents, and an empty corpus produces empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = PositionalIndex.build(docs, scratch.new_folder(), key, text)
        windows = scratch.store(
            benchmark_windows(benchmark, window, item_key, item_text)
        )
        return store(contamination_report(index, windows, slop)).withColumnRenamed(
            "id", key
        )
