"""Tests for deduplicating rows by key. All texts are synthetic."""

from collections import Counter

from pyspark.sql.functions import lit

from palate.llm.rows import deduplicate_by_key
from tests.llm.corpus import make_documents_df

ROWS = [
    (1, "a"),
    (1, "b"),
    (1, None),
    (2, "c"),
    (2, "c"),
    (3, None),
    (None, "d"),
    (None, "d"),
]


def test_keeps_last_row_per_key_in_sort_order(spark):
    docs = make_documents_df(spark, ROWS).withColumns({"_key": lit(1), "a.b": lit(2)})
    deduplicated_df = deduplicate_by_key(docs, "doc_id", "text")
    assert deduplicated_df.dtypes == docs.dtypes
    row_counts = Counter((row.doc_id, row.text) for row in deduplicated_df.collect())
    assert row_counts == {(1, "b"): 1, (2, "c"): 1, (3, None): 1, (None, "d"): 2}


def test_duplicate_keys_do_not_trigger_full_shuffle(spark, capsys):
    deduplicate_by_key(make_documents_df(spark, ROWS), "doc_id", "text").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_returns_input_unchanged_when_keys_are_unique(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "a")])
    assert deduplicate_by_key(docs, "doc_id", "text") is docs
