"""Test suffix sorting against Python's sort and substring deduplication against brute force."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palate.llm import jobs
from palate.llm.batches import dense_ranks, factorize
from palate.llm.difference_cover import TupleOrder, SuffixSorter
from palate.llm.parcels import (
    Inbox,
    Message,
    to_record_batch,
    partition_records,
    pack,
    unpack,
)
from palate.llm.suffix_dedup import remove_repeats
from palate.sources.scratch import Scratch, session_setting
from tests.llm.corpus import (
    make_documents_df,
    collect_by_key,
    generate_text,
    read_documents,
    deduplicate_documents,
    make_rows_with_edge_cases,
)


def _brute_force(texts, length):
    seen, result = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        spans = [{"start": start, "end": end} for start, end in bounds.tolist()]
        result[doc_id] = (len(data), spans, bytes(itertools.compress(data, ~removed)))
    return result


INT64_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1))


@settings(deadline=None)
@given(st.lists(INT64_LISTS | INT64_LISTS.map(sorted), max_size=4))
def test_pack_unpack_round_trip(columns):
    payload = pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack(payload)] == columns


@settings(deadline=None)
@given(
    st.lists(
        (INT64_LISTS | INT64_LISTS.map(sorted)).filter(len), min_size=1, max_size=4
    )
)
def test_partitioned_records_and_responses_preserve_order(values_by_sender):
    columns = [
        np.repeat(values, 1 + 99 * (len(values) % 2)) for values in values_by_sender
    ]
    messages = pa.Table.from_batches(
        to_record_batch(
            partition_records(column % 3, "asked", column, column % 5, 0 * column),
            sender,
        )
        for sender, column in reversed(list(enumerate(columns)))
    )
    for part in set(messages["part"].to_pylist()):
        inbox = Inbox(messages.filter(messages["part"].to_numpy() == part))
        chunks = [column[column % 3 == part] for column in columns]
        expected = np.concatenate(chunks)
        np.testing.assert_array_equal(
            inbox.columns("asked"), [expected, expected % 5, 0 * expected]
        )
        responses = {
            message.part: Inbox(pa.table(to_record_batch([message])))
            .columns("answers")[0]
            .tolist()
            for message in inbox.answer("asked", "answers", expected)
        }
        assert responses == {
            sender: x.tolist() for sender, x in enumerate(chunks) if len(x)
        }


def test_each_partition_message_is_a_single_zstd_frame():
    columns = np.random.default_rng(3).integers(1 << 24, size=(8, 5000))
    payloads = [
        message.content
        for message in partition_records(np.arange(5000) % 500, "keys", *columns)
    ]
    zstd_magic = pa.Codec("zstd").compress(b"", asbytes=True)[:4]
    assert [payload.count(zstd_magic) for payload in payloads] == [1] * 500
    assert sum(map(len, payloads)) < 1.5 * 3 * columns.size


@settings(deadline=None)
@given(INT64_LISTS | st.lists(st.integers(-9, 9) | st.just(2**63 - 1)))
def test_factorize_matches_numpy(values):
    values = np.array(values, np.int64)
    np.testing.assert_equal(factorize(values), np.unique(values, return_inverse=True))


def test_suffix_ranks_match_python_sort(spark):
    rng, depth = random.Random(8), 19
    strings = [
        rng.choices([1, 2, 256], [20, 2, 1], k=length) for length in (1, 2, 90, 91, 92)
    ]
    messages = (
        Message(part, "symbols", pack(np.array(symbols)))
        for part, symbols in enumerate(strings)
    )
    blocks = spark.createDataFrame(pa.table(to_record_batch(messages)))
    with Scratch(spark) as scratch:
        ranked = (
            SuffixSorter(scratch, range_size=8)
            .suffix_ranks(blocks, depth, 276)
            .collect()
        )
    pairs = {
        (unpack(row.content)[0][start], tuple(strings[row.part][start : start + depth]))
        for row in ranked
        for start in range(len(strings[row.part]))
    }
    ranks, prefixes = zip(*sorted(pairs))
    assert len(ranked) == len(strings) and len(set(ranks)) == len(ranks)
    assert list(prefixes) == sorted(set(prefixes))


def _make_blocks_df(spark, strings):
    messages = (
        Message(part, "symbols", pack(np.array(symbols)))
        for part, symbols in enumerate(strings)
    )
    return spark.createDataFrame(pa.table(to_record_batch(messages)))


def test_short_prefixes_are_ranked_by_a_single_multi_wave_sort(spark, monkeypatch):
    original_rank = SuffixSorter._rank
    wave_counts = []

    def spy_rank(sorter, blocks, sort, kind):
        wave_counts.append(len(sort.waves()))
        return original_rank(sorter, blocks, sort, kind)

    monkeypatch.setattr(SuffixSorter, "_rank", spy_rank)
    passage = random.Random(4).choices([1, 2, 3, 4, 5, 1 << 30], k=60)
    depth = 10
    strings = [passage, passage[:40] + passage[5:30], passage[::-1]]
    with Scratch(spark) as scratch:
        ranked = SuffixSorter(scratch, 8).suffix_ranks(
            _make_blocks_df(spark, strings), depth, 185
        )
        actual = {row.part: unpack(row.content)[0].tolist() for row in ranked.collect()}
    prefixes = [
        [tuple(symbols[i : i + depth]) for i in range(len(symbols))]
        for symbols in strings
    ]
    sorted_prefixes = sorted(set(itertools.chain(*prefixes)))
    for part, block_prefixes in enumerate(prefixes):
        assert actual[part][: len(block_prefixes)] == [
            sorted_prefixes.index(prefix) + 1 for prefix in block_prefixes
        ]
    assert wave_counts == [3]


def test_sort_partition_count_depends_on_input_size_not_session_config(spark):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    with Scratch(spark) as scratch, session_setting(
        spark, "spark.sql.shuffle.partitions", "500"
    ):
        for size in (cores, 80 * cores):
            blocks = _make_blocks_df(spark, [range(1, size + 1)])
            _, sort = SuffixSorter(scratch, range_size=2).prepare(blocks, 3, size)
            partition_counts.append(
                sort.exchange(blocks, sort.ask, sort.answer).rdd.getNumPartitions()
            )
    assert partition_counts == [cores, 3 * cores]


@pytest.mark.parametrize("length, block_size", [(3, 5000), (100, 600)])
def test_edge_case_rows_match_brute_force(spark, length, block_size):
    rng = random.Random(9)
    passage = generate_text(rng, 200)
    spans = [(rng.randrange(400), size) for size in 4 * (98, 99, 100, 101, 250)]
    texts = [
        f"{generate_text(rng, 9)}é{passage[start : start + size]}è{generate_text(rng, 9)}"
        for start, size in spans
    ]
    texts += [
        "a" * 20_000,
        "ab" * 51,
        generate_text(rng, 20_000),
        3 * generate_text(rng, 40),
        *(5 * [passage]),
    ]
    snippet = generate_text(rng, 30)[:100]
    texts += [snippet[:50], snippet[50:], snippet, snippet + "é", snippet + "è"]
    rows = make_rows_with_edge_cases(texts)
    result = remove_repeats(
        make_documents_df(spark, rows), length, block_size=block_size
    )
    actual = collect_by_key(result, "n_bytes", "spans", "kept_bytes", "text")
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == _brute_force(
        deduplicate_documents(rows), length
    )
    assert not any("\N{REPLACEMENT CHARACTER}" in row[3] for row in actual.values())
    assert all(
        row[3] == deduplicate_documents(rows)[doc_id]
        for doc_id, row in actual.items()
        if not row[1]
    )


def test_job_matches_brute_force(spark, small_tables):
    result = jobs.remove_repeated_passages(spark, small_tables)
    assert collect_by_key(result, "n_bytes", "n_removed", "n_spans", "kept_sha256") == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in _brute_force(
            read_documents(small_tables), 100
        ).items()
    }


def test_empty_input_returns_no_rows(no_documents):
    assert not remove_repeats(no_documents).collect()


@pytest.mark.parametrize("records", [0, 1, 255, 256, 3000])
@pytest.mark.parametrize("spacing", [1, 1 << 25, 1 << 58])
def test_tuple_ranks_are_dense(records, spacing):
    rows = (
        np.random.default_rng(records).integers(0, [30, 30, 2, 2], (records, 4))
        * spacing
    )
    tuple_ranks = TupleOrder(4).ranks(list(rows.T))
    first_column_ranks = dense_ranks(rows[:, 0])
    for ranks, keys in ((tuple_ranks, rows), (first_column_ranks, rows[:, :1])):
        np.testing.assert_array_equal(
            ranks, np.unique(keys, axis=0, return_inverse=True)[1]
        )
