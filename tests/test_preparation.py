"""Tests for row selection, class frequencies, row numbering and train/test splitting."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import StopWordsRemover, StringIndexer, Tokenizer
from pyspark.sql.functions import col, desc, least, lit

from palate.errors import SizeLimitExceededError
from palate.operators import text
from palate.operators.categories import CategoryIndex
from palate.operators.classes import (
    add_class_frequency,
    class_sizes,
    keep_frequent_classes,
)
from palate.operators.ordering import (
    number_rows,
    add_running_sums,
    with_quantile_ranges,
)
from palate.operators.selection import (
    cast_to_int,
    drop_null_rows,
    project_columns,
    train_test_split,
)
from palate.operators.sizing import (
    SkewAwareLookup,
    collect_bounded,
    repartition_if_needed,
)
from palate.plans import preparation
from tests.support import assert_same_rows, column, physical_plan


def _make_strings_df(spark, values):
    return spark.createDataFrame(enumerate(values), "id bigint, value string")


def test_project_columns_ignores_missing_column(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert project_columns(df, ["c", "a"], ["a", "gone"], {"c": "d"}).columns == ["d"]


def test_drop_null_rows_drops_null_and_nan_but_keeps_nan_string(spark):
    rows = [(0, 1.0, "NaN"), (1, float("nan"), "a"), (2, 1.0, None), (3, 1.0, "")]
    df = spark.createDataFrame(rows, "id int, number double, word string")
    assert column(drop_null_rows(df), "id") == [0, 3]
    assert column(drop_null_rows(df, ["word"]), "id") == [0, 1, 3]


def test_cast_to_int(spark):
    cases = {
        " 87 ": 87,
        "15.9": 15,
        "-3.5": -3,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    cases |= dict.fromkeys(["", "abc", "2147483648", "1e2", "90+", "8\n", None])
    assert column(
        cast_to_int(_make_strings_df(spark, cases), ["value"]), "value"
    ) == list(cases.values())


def test_strip_special_chars_applies_to_all_columns_by_default(spark):
    df = spark.createDataFrame([("Rosé a-b", 15.0, -3)], "a string, b double, c int")
    assert tuple(text.strip_special_chars(df).first()) == ("Ros ab", "150", "3")


def test_tokenization_and_stop_word_removal_match_spark_ml(spark):
    df = _make_strings_df(
        spark, ["A  b ", " a", "", "  ", "The\x0bwine\r\nIS it's\t", "don't of of oak"]
    )
    actual_df = text.remove_stop_words(
        text.tokenize(df, "value", "tokens"), "tokens", "words"
    )
    expected_df = Tokenizer(inputCol="value", outputCol="tokens").transform(df)
    expected_df = StopWordsRemover(inputCol="tokens", outputCol="words").transform(
        expected_df
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    non_empty_tokens_df = text.tokenize(df, "value", "tokens", drop_empty=True)
    assert column(non_empty_tokens_df, "tokens")[:4] == [["a", "b"], ["a"], [], []]


def test_class_count_threshold_is_exclusive(spark):
    df = _make_strings_df(spark, ["a", "a", "b", None])
    assert column(add_class_frequency(df, "value"), "frequency") == [2, 2, 1, 0]
    assert column(keep_frequent_classes(df, "value", threshold=1), "id") == [0, 1]


def test_class_share_threshold_is_exclusive(spark):
    # In binary floating point, 0.29 * 100 is slightly less than 29.
    df = _make_strings_df(spark, 29 * ["on"] + 30 * ["over"] + 41 * [None])
    assert set(column(keep_frequent_classes(df, "value", share=0.29), "value")) == {
        "over"
    }


def test_attach_variety_frequency_does_not_shuffle_reviews(spark, small_tables):
    plan = physical_plan(preparation.attach_variety_frequency(spark, small_tables))
    assert "hashpartitioning" not in plan and "Window" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("broadcast_keys", [2, 100])
def test_skew_aware_lookup_matches_plain_join_regardless_of_broadcast_limit(
    spark, how, broadcast_keys
):
    known_keys = 30 * ["hot"] + 5 * ["long" * 100] + list("abcdefabc")
    df = _make_strings_df(spark, known_keys + [None, None, "unknown"])
    class_sizes_df = class_sizes(_make_strings_df(spark, known_keys), "value")
    lookup = SkewAwareLookup(class_sizes_df, "value", "frequency", broadcast_keys)
    assert not lookup.is_whole and lookup.head.num_rows <= broadcast_keys
    actual_df = lookup.join(df, how)
    expected_df = df.join(class_sizes_df, "value", how).select(actual_df.columns)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("broadcast_keys", [2, 100])
def test_category_index_matches_spark_ml(spark, broadcast_keys):
    train_df = _make_strings_df(spark, ["b", "a", "c", "c", "B", "", None])
    test_df = _make_strings_df(spark, ["b", "a", "c", "B", "", None, "unseen"])
    actual_df = CategoryIndex.fit(train_df, "value", broadcast_keys).transform(
        test_df, "value", "index"
    )
    indexer_model = StringIndexer(
        inputCol="value", outputCol="index", handleInvalid="keep"
    ).fit(train_df)
    assert column(actual_df, "index") == column(
        indexer_model.transform(test_df), "index"
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(SizeLimitExceededError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_if_needed(partitioned_df, "id") is partitioned_df
    assert (
        repartition_if_needed(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    df = spark.range(1000).select("id", least(col("id") % 7, lit(2)).alias("kind"))
    numbered_pdf = number_rows(df, [desc("id")], "position", ["kind"]).toPandas()
    for _, group in numbered_pdf.sort_values("id", ascending=False).groupby("kind"):
        assert group.position.tolist() == list(range(len(group)))


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_accumulate_across_quantile_ranges(
    spark, many_partitions, descending
):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.integers(4, size=(500, 2)), columns=["kind", "n"])
    pdf["x"] = rng.random(500) ** 9
    pdf = pdf.sort_values(["kind", "x"], ascending=not descending, ignore_index=True)
    df = spark.createDataFrame(pdf.reset_index(names="id"))
    bucketed_df = with_quantile_ranges(df, "x")
    result = (
        add_running_sums(bucketed_df, ["kind"], "x", ["n"], ["n"], descending)
        .orderBy("id")
        .toPandas()
    )
    grouped = pdf.groupby("kind").n
    np.testing.assert_array_equal(result.n_so_far, grouped.cumsum())
    np.testing.assert_array_equal(result.n_total, grouped.transform("sum"))
    np.testing.assert_array_equal(result.next_n, grouped.shift(-1))


def test_split_and_fold_proportions_hold_in_every_large_group(spark, medium_tables):
    split_pdf = (
        preparation.split_train_test(spark, medium_tables)
        .orderBy("review_id")
        .toPandas()
    )
    assert (split_pdf.fold.isna() == (split_pdf.split_name == "test")).all()
    deciles = split_pdf.groupby(split_pdf.index * 10 // len(split_pdf))
    large_groups = [
        group
        for _, group in [*split_pdf.groupby("variety"), *deciles]
        if len(group) >= 200
    ]
    for group in [split_pdf, *large_groups]:
        train_count = (group.split_name == "train").sum()
        assert abs(train_count - 0.7 * len(group)) <= 5 * math.sqrt(0.21 * len(group))
        for fold in range(3):
            assert abs((group.fold == fold).sum() - train_count / 3) <= 5 * math.sqrt(
                2 * train_count / 9
            )


def test_split_depends_only_on_key_and_seed(spark):
    baseline_df = train_test_split(spark.range(500, numPartitions=1), "id")
    overlap_df = train_test_split(spark.range(900).repartition(7), "id").where(
        "id < 500"
    )
    assert_same_rows(baseline_df.toArrow(), overlap_df.toArrow())
    assert column(baseline_df, "fold") != column(
        train_test_split(spark.range(500), "id", seed=1), "fold"
    )
