"""Render chat logs for training, dropping conversations that are a prefix of a longer one.

A chat service logs the full history with every request, so a conversation of five exchanges is
logged five times, each a prefix of the next. A rolling hash identifies every prefix of every
conversation, and an anti-join keeps the conversations whose full hash matches no proper prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    length,
    lit,
    md5,
    replace,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from palate.operators.ordering import RANGE_COLUMN, add_running_sums
from palate.sources.scratch import Scratch, eager_shuffle_cleanup, store

_NULL_TURN_ORDER = (1 << 63) - 1
_RANGE_BITS = 10

# A prefix hash is the sum of its turns' hashes, each salted with the turn's position. The sums are
# computed per range, so a long conversation can be split across tasks. Using four 31-bit hashes
# keeps the sums from overflowing.
_HASH_COLUMNS = [f"lane_{i}" for i in range(4)]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end`` and newline.

    The defaults produce ChatML. Loss is computed on the text and ``end`` of ``trained_role`` turns.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape turn markers in ``text`` by inserting a space, so it cannot inject a turn."""
        for marker in filter(None, (self.start, self.end)):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def _normalize_turns(
    turns: DataFrame, key: str, turn: str, role: str, text: str
) -> DataFrame:
    """Return each turn's ``id``, ``text`` and ``order``, its sort and deduplication key."""
    content = coalesce(col(text), lit(""))
    sort_key = struct(
        coalesce(col(turn).cast("long"), lit(_NULL_TURN_ORDER)).alias("turn"),
        coalesce(col(role), lit("unknown")).alias("role"),
        unhex(md5(content)).alias("digest"),
    )
    rows = turns.select(
        col(key).alias("id"), sort_key.alias("order"), content.alias("text")
    )
    return rows.filter(col("id").isNotNull())


def _compute_prefix_hashes(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each distinct turn's one-based ``position``, ``is_last`` flag and ``prefix`` hash."""
    distinct_turns = (
        turns.select("id", "order")
        .distinct()
        .withColumns(
            {RANGE_COLUMN: shiftright("order.turn", _RANGE_BITS), "one": lit(1)}
        )
    )
    numbered = add_running_sums(scratch.store(distinct_turns), ["id"], "order", ["one"])
    hashes = {
        column: shiftrightunsigned(
            xxhash64(lit(column), "one_so_far", "order.role", "order.digest"), 33
        )
        for column in _HASH_COLUMNS
    }
    summed = add_running_sums(
        scratch.store(numbered.withColumns(hashes)), ["id"], "order", _HASH_COLUMNS
    )
    return summed.select(
        "id",
        "order",
        col("one_so_far").alias("position"),
        (col("one_so_far") == col("one_total")).alias("is_last"),
        array("one_so_far", *(f"{column}_so_far" for column in _HASH_COLUMNS)).alias(
            "prefix"
        ),
    )


def _drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Drop duplicate conversations and those that are a proper prefix of another.

    Returns ``id``, ``order``, ``position`` and ``n_copies`` for each remaining turn.
    """
    spark = turns.sparkSession
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        prefixes = scratch.store(_compute_prefix_hashes(turns, scratch))
        proper_prefixes = prefixes.filter(~col("is_last")).select("prefix").distinct()
        # Materialize so that conversations are deduplicated before the join rather than after it.
        deduplicated = scratch.store(
            prefixes.filter("is_last")
            .groupBy("prefix")
            .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
        )
        maximal = deduplicated.join(proper_prefixes, "prefix", "left_anti")
        retained_turns = prefixes.join(scratch.store(maximal.drop("prefix")), "id")
        return store(retained_turns.select("id", "order", "position", "n_copies"))


def _render_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    header = concat(lit(template.start), template.defuse(col("order.role")), lit("\n"))
    body = concat(template.defuse(col("text")), lit(template.end + "\n"))
    turn_end = F.sum(length("piece")).over(
        Window.partitionBy("id", "part").orderBy("position")
    )
    span = struct(
        (turn_end - col("trained")).alias("start"), (turn_end - 1).alias("end")
    )
    rendered_turns = sort_array(collect_list(struct("position", "piece")))["piece"]
    return (
        turns.select(
            "id",
            "n_copies",
            "position",
            floor((col("position") - 1) / turns_per_part).alias("part"),
            concat(header, body).alias("piece"),
            when(col("order.role") == template.trained_role, length(body)).alias(
                "trained"
            ),
        )
        .withColumn("span", when(col("trained").isNotNull(), span))
        .groupBy("id", "part")
        .agg(
            count("*").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            array_join(rendered_turns, "").alias("text"),
            sort_array(collect_list("span")).alias("trained_spans"),
        )
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations from a table with one row per turn, dropping prefixes of longer ones.

    Returns ``key``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans`` (the
    half-open code point ranges on which loss is computed). Each conversation is one row, part 0,
    unless it has more than ``turns_per_part`` turns, in which case it is split into ordered parts.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbering.
    Among duplicates, the smallest key is kept and ``n_copies`` records the count. Duplicate rows
    count once. Null turn numbers sort last, and ties are broken by role, then by the MD5 of the
    text. A null role becomes ``unknown``, null text is treated as empty, and text is never
    truncated. Rows with a null key are dropped and extra input columns are ignored. Empty input
    produces empty output.
    """
    rows = _normalize_turns(turns, key, turn, role, text)
    retained = rows.dropDuplicates(["id", "order"]).join(
        _drop_prefix_conversations(rows), ["id", "order"]
    )
    return _render_turns(retained, template, turns_per_part).withColumnRenamed(
        "id", key
    )
