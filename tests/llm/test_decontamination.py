"""Tests for phrase and proximity search, checked against a brute-force scan."""

import random

from palate.llm import jobs, jobs_sql
from palate.llm.decontamination import (
    PositionalIndex,
    benchmark_windows,
    find_contamination,
)
from tests.llm.corpus import (
    make_documents_df,
    collect_by_key,
    generate_text,
    deduplicate_documents,
    make_rows_with_edge_cases,
)
from tests.support import assert_same_rows, run_sql

SEPARATORS = {code: " " for code in range(128) if not chr(code).isalnum()}
ITEMS_SCHEMA = "item_id long, text string"


def _words(text):
    return tuple((text or "").translate(SEPARATORS).encode().lower().split())


def _brute_force(texts, items, window_size):
    items_by_window = {}
    for item_id, text in items:
        words = _words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            items_by_window.setdefault(words[start : start + window_size], set()).add(
                item_id
            )
    result = {}
    for doc_id, text in texts.items():
        words = _words(text)
        matched_positions = set()
        matched_items = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window_size, len(words)) + 1):
                if words[start:end] in items_by_window:
                    matched_positions |= set(range(start, end))
                    matched_items |= items_by_window[words[start:end]]
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_items, key=str),
            bool(matched_positions),
        )
    return result


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    items = [(item_id, generate_text(rng, 9, vocabulary=9)) for item_id in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "b"),
        (23, "A, b"),
        (24, "été"),
        (25, "Été İ ǅ"),
    ]
    items += [(26, "again " * 7), items[0], (1, "w1 w1 w1")]
    texts = [generate_text(rng, 60, vocabulary=9) for _ in range(40)]
    texts += [
        "again " * 5000,
        items[2][1].upper().replace(" ", " -\n") + " " + items[10][1],
    ]
    rows = make_rows_with_edge_cases(texts)
    report_df = find_contamination(
        make_documents_df(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA), 5
    )
    actual = collect_by_key(report_df, "n_words", "n_hit", "items", "contaminated")
    assert actual == _brute_force(deduplicate_documents(rows), items, 5)


def test_persisted_index_finds_phrases_within_slop(spark, tmp_path):
    texts = [
        "x rare b c d e x",
        "rare b x c d e",
        "b rare c d e",
        "rare b c x x d e",
        "rare b c x x x d e",
        "rare b c e",
        *(5 * ["b c d e"]),
    ]
    PositionalIndex.build(
        make_documents_df(spark, list(enumerate(texts))), str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    phrases_df = benchmark_windows(
        spark.createDataFrame([(7, "rare b c d e")], ITEMS_SCHEMA)
    )
    matches_df = index.search(phrases_df, slop=2).select("id", "start", "distance")
    assert collect_by_key(matches_df, "start", "distance") == {
        0: (1, 0),
        1: (0, 1),
        2: (1, 2),
        3: (0, 2),
    }


def test_job_matches_reference_sql(spark, medium_tables):
    result = (
        jobs.find_benchmark_leaks(spark, medium_tables).drop("n_near_items").toArrow()
    )
    assert any(result["contaminated"].to_pylist())
    assert_same_rows(result, run_sql(jobs_sql.BENCHMARK_LEAKS, medium_tables))


def test_handles_empty_documents_or_benchmark(spark, no_documents):
    benchmark_df = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert not find_contamination(no_documents, benchmark_df).collect()
    report_df = find_contamination(
        make_documents_df(spark, [(5, "a b")]), benchmark_df.limit(0)
    )
    assert report_df.collect() == [(5, 2, 0, [], [], False)]
