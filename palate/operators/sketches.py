"""Single-pass approximations using fixed-size sketches, so shuffles do not grow with cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from palate.functions.vectors import array_literal
from palate.operators.roc import areas, one_vs_rest_scores
from palate.sources.workspace import checkpoint

# Positive and negative scores are each summarised by this many evenly spaced quantiles. The error
# in TPR or FPR is at most 1 / (2 * 500) + 1 / 2000 = 0.0015, regardless of ties or skew, and the
# error in AUC is at most twice that.
_QUANTILES = 500
_RANK_ACCURACY = 2000

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_COUNT_BITS = 14

_TASKS_PER_MERGE = 1000


def _merge_group() -> Column:
    """Return the grouping key for a two-level merge, so no task receives every task's sketch."""
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def _approx_thresholds(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate the ROC threshold table from quantiles. Counts are scaled by ``_QUANTILES``."""
    curve_keys = [*by, "class_index"]
    probabilities = array_literal(
        ((i + 0.5) / _QUANTILES for i in range(_QUANTILES)), "double"
    )
    score_summaries = []
    for is_positive in (True, False):
        score = when(col("is_positive") == is_positive, col("score"))
        score_summaries.append(
            struct(
                (count(score) * int(is_positive)).alias("positives"),
                (count(score) * int(not is_positive)).alias("negatives"),
                percentile_approx(score, probabilities, _RANK_ACCURACY).alias(
                    "quantiles"
                ),
            )
        )
    counts = (
        one_vs_rest_scores(scored_df, by)
        .withColumn("merge_group", _merge_group())
        .groupBy(*curve_keys, "merge_group")
        .agg(array(*score_summaries).alias("sides"))
        .select(*curve_keys, inline("sides"))
        .repartition(*curve_keys)
        .withColumn("score", explode("quantiles"))
        .groupBy(*curve_keys, "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    running_window = Window.partitionBy(*curve_keys).orderBy(desc("score"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.select(
        "*",
        *(
            F.sum(c).over(running_window).alias(f"{c}_so_far")
            for c in ("positives", "negatives")
        ),
        *(
            F.sum(c).over(total_window).alias(f"{c}_total")
            for c in ("positives", "negatives")
        ),
    )


def approx_auc_per_class(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate AUC per ``class_index`` to within 0.003, with exact ``positives`` and ``negatives``."""
    curve_keys = [*by, "class_index"]
    return areas(_approx_thresholds(scored_df, by), curve_keys).select(
        *curve_keys,
        *(expr(f"{c} div {_QUANTILES}").alias(c) for c in ("positives", "negatives")),
        col("auc").alias("auc_estimate"),
    )


def approx_roc_curves(
    scored_df: DataFrame, by: Sequence[str], steps: int = 100
) -> DataFrame:
    """Estimate each class's ROC curve at ``steps + 1`` evenly spaced ``fpr`` values.

    The error is at most 0.0015 on both axes.
    """
    negatives = col("negatives")
    total_negatives = col("negatives_total")
    end = col("negatives_so_far")
    start = end - negatives
    first_step = ceil(try_divide(start, total_negatives) * steps)
    last_step = when(end == total_negatives, steps).otherwise(
        ceil(try_divide(end, total_negatives) * steps) - 1
    )
    fpr = col("step") / steps
    remaining_fraction = least(
        greatest((end - fpr * total_negatives) / negatives, lit(0)), lit(1)
    )
    tpr = (col("positives_so_far") - remaining_fraction * col("positives")) / col(
        "positives_total"
    )
    return (
        _approx_thresholds(scored_df, by)
        .filter(
            (negatives > 0) & (col("positives_total") > 0) & (first_step <= last_step)
        )
        .withColumn(
            "step", explode(sequence(first_step.cast("int"), last_step.cast("int")))
        )
        .select(
            *by,
            "class_index",
            "step",
            fpr.alias("fpr"),
            when(col("step") == steps, 1.0).otherwise(tpr).alias("tpr_estimate"),
        )
    )


def approx_distinct_terms(df: DataFrame, tokens: str, label: str) -> DataFrame:
    """Estimate distinct term counts with HyperLogLog.

    Returns each class's exact ``word_count``, its ``distinct_estimate`` and the ``corpus_estimate``.
    """
    sketches = checkpoint(
        df.select(label, explode_outer(tokens).alias("term"))
        .withColumn("merge_group", _merge_group())
        .groupBy(label, "merge_group")
        .agg(
            count("term").alias("words"),
            hll_sketch_agg("term", _DISTINCT_COUNT_BITS).alias("sketch"),
        )
        .groupBy(label)
        .agg(
            F.sum("words").alias("word_count"), hll_union_agg("sketch").alias("sketch")
        )
    )
    corpus_estimate = sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch"))
    ).scalar()
    return sketches.select(
        label,
        "word_count",
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
        corpus_estimate.alias("corpus_estimate"),
    )


def approx_frequent_terms(
    df: DataFrame, tokens: str, support: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find every ``word`` with relative frequency at least ``support``, using a Misra-Gries sketch.

    ``count_estimate`` is accurate to within ``error * total_words``, so the result may include
    words whose frequency is up to ``2 * error`` below ``support``.
    """
    max_items_tracked = math.ceil(4 / error)
    top_k = math.ceil(1 / (support - 2 * error))
    return (
        df.select(explode_outer(tokens).alias("term"))
        .withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
            count("term").alias("words"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("words").alias("total_words"),
        )
        .filter(col("total_words") > 0)
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_words")
        .toDF("word", "count_estimate", "total_words")
        .filter(col("word").isNotNull())
        .filter(col("count_estimate") >= (support - error) * col("total_words"))
    )
