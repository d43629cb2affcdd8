"""Test sharding and mixing invariants across edge-case rows and input partitionings."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, expr, length, lit, when

from palate.llm import jobs
from palate.llm.mixing import mix_sources, compute_sampling_rates
from palate.llm.sharding import (
    assign_shards,
    rendezvous_shard,
    count_shard_moves,
    write_shards,
)
from tests.llm.corpus import (
    make_documents_df,
    read_documents,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)
from tests.support import physical_plan

ROWS = make_rows_with_edge_cases(["a", "b", "c", "d", "long " * 100_000])


def _assert_contiguous_slots(sharded):
    for _, shard_rows in sharded.groupby("shard"):
        assert sorted(shard_rows.slot) == list(range(len(shard_rows)))


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = rendezvous_shard(col("id"), [1, 0, 3, 4])
    counts = dict(spark.range(40_000).groupBy(shard).count().collect())
    assert counts == pytest.approx({0: 5000, 2: 15_000, 3: 20_000}, rel=0.04)


@pytest.mark.parametrize(
    "after, side, shard, share",
    [([1, 1, 1, 1, 1], "to_shard", 4, 1 / 5), ([1, 0, 1, 1], "from_shard", 1, 1 / 4)],
)
def test_resharding_only_moves_rows_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    moves = count_shard_moves(spark.range(20_000), "id", [1, 1, 1, 1], after).toPandas()
    assert set(moves[side]) == {shard}
    assert moves.rows.sum() == pytest.approx(20_000 * share, rel=0.05)


def test_edge_case_rows_get_unique_deterministic_slots(spark, tmp_path):
    rows = ROWS + 3000 * [(99, "hot")]
    docs = make_documents_df(spark, rows).withColumn("a.b", create_map(lit(1), lit(2)))
    sharded = assign_shards(docs, "doc_id", [1, 2, 1])
    assert "Python" not in physical_plan(sharded)
    write_shards(sharded, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            pq.read_table(path)["slot"] for path in sorted(shard_dir.glob("*.parquet"))
        ]
        assert np.concatenate(slots).tolist() == list(range(sum(map(len, slots))))

    sharded_rows = sharded.orderBy("shard", "slot").collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert {(row.key, row.copies, row["a.b"][1]) for row in sharded_rows} == {
        ("key", "copies", 2)
    }
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(dict(rows))
    resharded = assign_shards(docs.repartition(5), "doc_id", [1, 2, 1])
    assert resharded.orderBy("shard", "slot").collect() == sharded_rows


def test_sharding_job(spark, medium_tables):
    rows = jobs.shard_documents(spark, medium_tables).toPandas()
    sizes = {
        doc_id: len(text.encode()) + 16
        for doc_id, text in read_documents(medium_tables).items()
    }
    assert dict(zip(rows.doc_id, rows["size"])) == sizes
    assert set(rows.shard) == set(range(40))
    assert set(rows.grown_shard[rows.grown_shard != rows.shard]) == {40}
    _assert_contiguous_slots(rows)


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [math.nan], [math.inf]])
def test_rejects_invalid_shard_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), weights)


def test_copy_counts_are_poisson_distributed_at_target_rate(spark):
    source = expr(
        "CASE WHEN id < 8000 THEN 'web' WHEN id < 9998 THEN NULL ELSE string(id) END"
    )
    docs = spark.range(10_000).select(
        col("id").alias("doc_id"), source.alias("source"), lit("text").alias("text")
    )
    rates = compute_sampling_rates(
        docs, {"web": 4, None: 4, "9998": 2, "absent": 5}, epochs=1.5
    )
    assert {row.source: row.rate for row in rates.collect()} == pytest.approx(
        {"web": 0.75, None: 6000 / 1998, "9998": 3000, "9999": 0}
    )
    mixed = mix_sources(docs, rates).toPandas()
    source_counts = mixed.source.fillna("none").value_counts().to_dict()
    assert source_counts == pytest.approx(
        {"web": 6000, "none": 6000, "9998": 3000}, rel=0.06
    )
    copy_counts = np.bincount(mixed.doc_id, minlength=10_000)
    poisson_pmf = [math.exp(-0.75) * 0.75**k / math.factorial(k) for k in range(4)]
    np.testing.assert_allclose(
        np.bincount(copy_counts[:8000])[:4] / 8000, poisson_pmf, atol=0.015
    )
    assert sorted(mixed["copy"][mixed.doc_id == 9998]) == list(range(copy_counts[9998]))

    assert mixed.shuffle_key.is_monotonic_increasing
    assert abs(np.corrcoef(mixed.doc_id, mixed.index)[0, 1]) < 0.03
    assert mix_sources(docs.repartition(7), rates).toPandas().equals(mixed)
    assert not mix_sources(docs, rates, seed=1).toPandas().equals(mixed)


def test_temperature_sampling_with_edge_case_rows(spark):
    docs = make_documents_df(spark, ROWS).withColumn(
        "source", when(length("text") > 99, "long")
    )
    rates = compute_sampling_rates(docs, temperature=2)
    small, large = rates.orderBy("size").collect()
    assert small.target_share / large.target_share == pytest.approx(
        (small.size / large.size) ** 0.5
    )
    mixed = mix_sources(docs, rates).where("source IS NULL").collect()
    counts = Counter(row[:2] for row in mixed)
    assert set(counts) == {row for row in ROWS if row[0] not in (4, None)}
    assert counts[0, "a"] % 3 == 0 and {row.copies for row in mixed} == {"copies"}
    with pytest.raises(ValueError, match="positive weight"):
        compute_sampling_rates(docs, {"absent": 1})


def test_mixing_job_preserves_corpus_size(spark, medium_tables):
    texts = read_documents(medium_tables)
    mixed = jobs.mix_documents(spark, medium_tables).collect()
    assert all(row.text == texts[row.doc_id] for row in mixed)
    assert len(mixed) == pytest.approx(len(texts), rel=0.12)


def test_empty_input_returns_no_rows(no_documents):
    docs = with_conflicting_columns(no_documents.withColumn("source", col("text")))
    assert not assign_shards(docs, "doc_id", [1, 1]).collect()
    assert not mix_sources(docs, compute_sampling_rates(docs)).collect()
