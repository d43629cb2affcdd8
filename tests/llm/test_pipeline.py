"""Tests for the pipeline from raw documents to shards. All text, toxic or not, is synthetic."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from palate.llm import simhash
from tests.llm.corpus import make_documents_df, generate_text, make_rows_with_edge_cases
from tests.support import physical_plan

TOXIC = range(60, 80)
NEAR_COPIES = range(80, 90)
LEAKS = range(90, 95)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 14)
    texts = [generate_text(rng, 150) for _ in range(59)] + [generate_text(rng, 40_000)]
    texts += [generate_text(rng, 80) + " idiot, pathetic loser!" for _ in TOXIC]
    texts += [texts[doc_id - 70].upper().replace(" ", "\n") for doc_id in NEAR_COPIES]
    texts += [f"{generate_text(rng, 80)} {benchmark_text}" for _ in LEAKS]
    docs = make_documents_df(spark, make_rows_with_edge_cases(texts))
    docs = docs.withColumn("source", expr("if(doc_id % 3 = 0, NULL, 'web')"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = {
        "doc_id": range(70),
        "toxic": [int(doc_id in TOXIC) for doc_id in range(70)],
    }
    pd.DataFrame(labels).to_parquet(folder / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [benchmark_text]}).to_parquet(
        folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, source, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    shards = corpus_pipeline.run(spark, source).toPandas()
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(r.doc_id for r in rows) for rows in stage_inputs.values()
    )
    assert set(raw) - set(non_toxic) == {None, *TOXIC}
    blank_ids = {96, 97, 98}
    case_variant_ids = {101}
    duplicate_ids = {2, 2**63 - 1}
    assert set(non_toxic) - set(deduplicated) == {
        *NEAR_COPIES,
        *blank_ids,
        *case_variant_ids,
        *duplicate_ids,
    }
    assert set(deduplicated.values()) == {1}
    assert set(deduplicated) - set(decontaminated) == set(LEAKS)
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1
    assert all(
        set(rows) <= set(stage_inputs["toxicity"]) for rows in stage_inputs.values()
    )

    assert Counter(shards.doc_id) == mixed
    assert (shards.groupby("shard").slot.max() + 1).equals(
        shards.groupby("shard").slot.nunique()
    )
    assert not shards.duplicated(["shard", "slot"]).any()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, source, name, stage):
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    result = stage(spark, docs, source)
    assert not result.collect()
    assert name == "sharding" or result.dtypes == docs.dtypes


def test_drop_near_duplicates_does_not_broadcast_fingerprints(spark, monkeypatch):
    original_links, plans = simhash._links, []

    def capture_plan(*args):
        links_df = original_links(*args)
        plans.append(physical_plan(links_df))
        return links_df

    monkeypatch.setattr(simhash, "_links", capture_plan)
    docs = make_documents_df(spark, [(1, "a b c d"), (2, "A B C D"), (3, "e f g h")])
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert len(plans) == 1 and "Broadcast" not in plans[0]
