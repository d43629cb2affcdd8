"""Tests for line deduplication and for compaction and recovery of its sorted runs."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from palate.llm import jobs, jobs_sql
from palate.llm.line_dedup import (
    LineRunStore,
    drop_common_lines,
    hash_lines,
    rebuild_texts,
)
from palate.sources import files
from tests.llm.corpus import (
    make_documents_df,
    collect_by_key,
    deduplicate_documents,
    make_rows_with_edge_cases,
)
from tests.support import assert_same_rows, physical_plan, run_sql


def _brute_force(texts):
    docs_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            docs_by_line[line.encode().strip().lower()].add(doc_id)

    def should_keep(doc_id, line):
        normalized = line.encode().strip().lower()
        return (
            len(normalized.decode()) < 20
            or len(docs_by_line[normalized]) < 3
            or doc_id == max(docs_by_line[normalized])
        )

    result = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return result


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [f"a line that is long enough {i}" for i in range(90)]
    line_pool += [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "\xa0" + line_pool[0],
        " \tA LINE that is long enough 1\r",
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(60)]
    texts += 30 * ["Subscribe to our newsletter today"] + [
        "\n".join(rng.choices(line_pool, k=30_000))
    ]
    rows = make_rows_with_edge_cases(texts)
    cleaned_df = drop_common_lines(make_documents_df(spark, rows), batches=5, fan_in=2)
    assert collect_by_key(cleaned_df, "text", "n_lines", "n_dropped") == _brute_force(
        deduplicate_documents(rows)
    )


def test_job_matches_reference_sql(spark, medium_tables):
    result = jobs.remove_common_lines(spark, medium_tables).toArrow()
    assert_same_rows(
        result, run_sql(jobs_sql.TEXTS_WITHOUT_COMMON_LINES, medium_tables)
    )


def test_empty_input_returns_no_rows(no_documents):
    assert not drop_common_lines(no_documents, batches=2, fan_in=2).collect()


def test_run_store_compacts_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    def make_batch(doc_id):
        text = f"the footer of every page\nthe line of document {doc_id}"
        return spark.sql(
            "SELECT bigint(:key) AS id, :text AS text", {"key": doc_id, "text": text}
        )

    def open_store():
        return LineRunStore(spark, str(tmp_path), min_documents=2, fan_in=2, buckets=2)

    def fail_commit(*args):
        raise OSError("stopped before the run was marked")

    store = open_store()
    for batch_id in (0, 1, 1):
        store.add(batch_id, hash_lines(make_batch(9 - batch_id)))
    assert [path.name for path in tmp_path.iterdir()] == [store.runs[0].name]
    assert len(list(tmp_path.glob("*/*.parquet"))) <= store.buckets
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "mark", fail_commit)
        store.add(2, hash_lines(make_batch(7)))

    store = open_store()
    lines_df = hash_lines(make_batch(7))
    unsettled_df = store.unsettled(lines_df)
    assert "SortMergeJoin" in physical_plan(
        unsettled_df
    ) and "Bucketed: true" in physical_plan(unsettled_df)
    assert unsettled_df.count() == 1
    store.add(2, lines_df)
    assert [run[:3] for run in open_store().runs] == [(1, 0, 1), (0, 2, 2)]
    for path in tmp_path.glob("*/*.parquet"):
        hashes = pq.read_table(path)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert (
        rebuild_texts(make_batch(7), store.kept_lines(lines_df)).first().text
        == "the line of document 7"
    )
    assert not spark.catalog.listTables(pattern="line_run*")
