"""Tests for the Pitman-Yor sampler (against the exact posterior) and the distributed model."""

import functools
import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from palate.llm import jobs, pitman_yor
from palate.llm.pitman_yor import Sampling, score_documents
from palate.llm.restaurants import Franchise, Prior, TableSampler
from palate.sources.scratch import Scratch
from tests.llm.corpus import (
    make_documents_df,
    collect_by_key,
    generate_text,
    read_documents,
    deduplicate_documents,
    make_rows_with_edge_cases,
)
from tests.support import physical_plan

END_TOKEN = b""


def _log_stirling_row(customers, discount):
    """Compute log generalized Stirling numbers ``log S(customers, t)`` for t in 0..customers."""
    row = np.array([-np.inf, 0.0])
    for n in range(1, customers):
        existing_table_term = row + np.log(n - discount * np.arange(n + 1))
        row = np.logaddexp(
            np.append(-np.inf, row), np.append(existing_table_term, -np.inf)
        )
    return row


@pytest.mark.parametrize(
    "customers, weight", [(3, 0.5), (14, 2.0), (300, 4.0), (3000, 30.0)]
)
def test_sampled_table_counts_match_exact_distribution(customers, weight):
    log_mass = _log_stirling_row(customers, 0.7) + np.arange(customers + 1) * math.log(
        weight
    )
    mass = np.exp(log_mass - log_mass.max())
    mean = np.average(np.arange(customers + 1), weights=mass)
    std = np.average((np.arange(customers + 1) - mean) ** 2, weights=mass) ** 0.5

    sampler = TableSampler(0.7, np.random.default_rng(1))
    tables = np.ones(4000, int)
    for _ in range(2):
        tables = sampler.draw(np.full(4000, customers), tables, np.full(4000, weight))
    assert tables.mean() == pytest.approx(mean, abs=0.06 * std)
    assert tables.std() == pytest.approx(std, rel=0.06)


def test_averaged_predictions_match_exact_posterior():
    prior, base_prob = Prior(0.6, 1.5), 0.2
    (discount, strength), counts = prior, np.array([[5, 1], [2, 3]])
    stirling = functools.cache(
        lambda customers: np.exp(_log_stirling_row(customers, discount))
    )

    def likelihood(customers, tables):
        table_factor = np.prod(strength + discount * np.arange(tables.sum()))
        stirling_factor = math.prod(stirling(c)[t] for c, t in zip(customers, tables))
        return (
            table_factor
            * stirling_factor
            / np.prod(strength + np.arange(customers.sum()))
        )

    def predictive(customers, tables, parent_prob):
        new_table_mass = (strength + discount * tables.sum()) * parent_prob
        return (customers - discount * tables + new_table_mass) / (
            strength + customers.sum()
        )

    weights, predictions = [], []
    for child_tables in itertools.product(
        *(range(1, count + 1) for count in counts.ravel())
    ):
        child_tables = np.reshape(child_tables, (2, 2))
        root_customers = child_tables.sum(axis=0)
        for root_tables in map(
            np.array,
            itertools.product(*(range(1, count + 1) for count in root_customers)),
        ):
            child_likelihood = math.prod(map(likelihood, counts, child_tables))
            weights.append(
                child_likelihood
                * likelihood(root_customers, root_tables)
                * base_prob ** root_tables.sum()
            )
            root_probs = predictive(root_customers, root_tables, base_prob)
            predictions.append(
                [predictive(c, t, root_probs) for c, t in zip(counts, child_tables)]
            )

    contexts, words = np.divmod(np.arange(4), 2)
    levels = [(prior, np.arange(4), np.zeros(4, int)), (prior, np.arange(4), contexts)]
    franchise = Franchise(words, levels, counts.ravel(), np.random.default_rng(2))
    samples = []
    for _ in range(1500):
        franchise.sweep(base_prob)
        samples.append(franchise.predict(base_prob))
    expected = np.average(predictions, axis=0, weights=weights).ravel()
    np.testing.assert_allclose(np.mean(samples, axis=0), expected, atol=0.01)


def _tokenize(text):
    return [*text.encode().lower().split(), END_TOKEN]


def _assert_counts(actual, texts, is_train):
    counts = Counter(
        token
        for doc_id in filter(is_train, texts)
        for token in _tokenize(texts[doc_id])
    )
    total = counts.total()
    assert set(actual) == set(texts)
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in _tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert actual[doc_id][:4] == pytest.approx(
            (len(token_counts), sum(map(bool, token_counts)), total, base_score), 1e-8
        )


COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def _single_task_scores(texts, is_train, priors):
    """Compute reference scores with a single unsharded franchise and more sampling sweeps."""
    ids, rows = {}, []
    for doc_id, text in texts.items():
        tokens = [END_TOKEN, END_TOKEN, *_tokenize(text)]
        for i in range(2, len(tokens)):
            parts = [tokens[i], *(tuple(tokens[i - length : i]) for length in range(3))]
            rows.append(
                [
                    doc_id,
                    is_train(doc_id),
                    *(ids.setdefault(part, len(ids)) for part in parts),
                ]
            )
    doc_ids, train_counts, words, *contexts = np.array(rows).T
    levels = [(prior, slice(None), context) for prior, context in zip(priors, contexts)]
    base_prob = 1 / (len(set(words[train_counts > 0])) + 1)
    franchise = Franchise(words, levels, train_counts, np.random.default_rng(3))
    samples = []
    for _ in range(40):
        franchise.sweep(base_prob)
        samples.append(franchise.predict(base_prob))
    log_probs = np.log10(np.mean(samples[20:], axis=0))
    return {doc_id: log_probs[doc_ids == doc_id].sum() for doc_id in texts}


def test_sharded_scores_match_single_task_with_edge_cases(spark):
    rng = random.Random(10)
    texts = [
        " of the ".join(generate_text(rng, 4, vocabulary=300) for _ in range(25))
        for _ in range(100)
    ]
    rows = make_rows_with_edge_cases([*texts, "la " * 4000, "x" * 100_000])
    sampling = Sampling(shard_tokens=1500)
    scores_df = score_documents(
        make_documents_df(spark, rows), pmod("doc_id", 4) > 0, sampling=sampling
    )
    actual = collect_by_key(scores_df, *COLUMNS)
    documents = deduplicate_documents(rows)
    _assert_counts(actual, documents, lambda doc_id: doc_id % 4)
    expected = _single_task_scores(
        documents, lambda doc_id: doc_id % 4 > 0, sampling.priors
    )
    held_out_ids = [doc_id for doc_id in range(100) if doc_id % 4 == 0]
    assert [actual[doc_id][4] for doc_id in held_out_ids] == pytest.approx(
        [expected[doc_id] for doc_id in held_out_ids], 0.03
    )


def test_text_probabilities_sum_to_one(spark):
    train_texts = 300 * ["", "", "a", "a", "b", "a b"] + 4 * ["c a"]
    words = ["a", "b", "c", "unseen"]
    candidate_texts = [
        " ".join(text) for n in range(6) for text in itertools.product(words, repeat=n)
    ]
    docs = make_documents_df(
        spark, list(enumerate(train_texts + candidate_texts, -len(train_texts)))
    )
    scores_df = score_documents(
        docs, col("doc_id") < 0, sampling=Sampling(shard_tokens=8000)
    )
    assert (
        0.999
        < scores_df.filter("doc_id >= 0").agg(F.sum(F.pow(10, "score"))).first()[0]
        < 1 + 1e-6
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    actual = collect_by_key(
        jobs.score_fluency(spark, medium_tables), *COLUMNS, "held_out"
    )
    _assert_counts(actual, read_documents(medium_tables), is_train)
    assert all(row[5] != is_train(doc_id) for doc_id, row in actual.items())
    assert np.mean([row[4] > row[3] for row in actual.values() if row[5]]) > 0.95


def test_handles_empty_input_or_training_set(spark, no_documents):
    sampling = Sampling(exchanges=1)
    assert not score_documents(no_documents, sampling=sampling).collect()
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b")]), lit(None), sampling=sampling
    )
    assert scores_df.collect() == [(1, 3, 0, 0, 0.0, 0.0, 1.0)]


def test_sampling_rounds_do_not_reshard_or_reshuffle_tokens(spark, monkeypatch):
    original_store, plans = Scratch.store, []
    monkeypatch.setattr(
        Scratch,
        "store",
        lambda self, df: plans.append(physical_plan(df)) or original_store(self, df),
    )
    docs = make_documents_df(spark, [(1, "a b a b c"), (2, "b c a")])
    assert sorted(row.n_tokens for row in score_documents(docs).collect()) == [4, 6]
    first_plan, _, _, second_plan, _, _ = plans[-6:]
    assert [plan.count("Exchange") for plan in (first_plan, second_plan)] == [0, 1]
    assert not any(pitman_yor._Turn.deal_tokens.__name__ in plan for plan in plans)
