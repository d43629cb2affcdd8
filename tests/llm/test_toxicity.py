"""Test the label model on simulated labeling functions and the classifier on held-out documents.

All insults in these tests are synthetic test data.
"""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from palate.llm import jobs
from palate.llm.label_model import LabelModel
from palate.llm.toxicity import ToxicityModel
from palate.llm.voters import DEFAULT_LABELING_FUNCTIONS, TextBatch, LabelingFunction
from tests.llm.corpus import (
    make_documents_df,
    collect_by_key,
    generate_text,
    deduplicate_documents,
    make_rows_with_edge_cases,
)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(60_000) < 0.2
    rates = np.array(
        [[0.02, 0.05, 0.1, 0.01, 0.3, 0.03], [0.8, 0.7, 0.6, 0.5, 0.05, 0.7]]
    )
    votes = rng.random((len(y_true), 6)) < rates[y_true.astype(int)]
    correlated_votes = votes[:, 2] ^ (rng.random(len(y_true)) < 0.01)
    votes, is_positive = np.column_stack([votes, correlated_votes]), np.arange(7) != 4
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), is_positive
    )

    expected_accuracies = [
        (y_true[fired] == polarity).mean()
        for fired, polarity in zip(votes.T, is_positive)
    ]
    np.testing.assert_allclose(
        model.accuracies(is_positive), expected_accuracies, atol=0.05
    )
    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    correlated_pairs = np.argwhere(np.triu(np.abs(model.correlations()) > 0.15, 1))
    assert correlated_pairs.tolist() == [[2, 6]]
    assert model.posterior(np.isin(np.arange(7), [2, 6])[None]) < 0.1


def test_lexicons_count_each_word_once():
    batch = TextBatch(
        pa.array(["Idiot, “IDIOTS”! x", "", "ÉTÉ-idiotic id", "you are such a ..."])
    )
    counts = batch.count([("idiot*", "idi*", "idiot"), (), ("été", "id")])
    assert np.transpose(counts).tolist() == [[0, 0, 2], [2, 0, 1], [2, 2, 2]]
    labeling_functions = [
        LabelingFunction("twice", ("idiot*",), min_hits=2),
        LabelingFunction("phrase", pattern="you are"),
    ]
    assert batch.ballots(labeling_functions).tolist() == [1, 0, 0, 2]


def _make_corpus(rng, make_insults):
    """Generate a corpus in which every fifth text is toxic."""
    return [
        " ".join(
            [
                generate_text(rng, rng.randint(20, 120)),
                *(make_insults() if doc_id % 5 == 0 else []),
            ]
        )
        for doc_id in range(400)
    ]


def test_classifier_learns_out_of_lexicon_terms_from_labels(spark):
    rng = random.Random(2)
    texts = _make_corpus(rng, lambda: [f"grobz{rng.randrange(1000)}" for _ in range(3)])
    rows = make_rows_with_edge_cases(
        [
            *texts,
            generate_text(rng, 60_000) + " grobz" * 1500,
            generate_text(rng, 60_000),
        ]
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    labels += [labels[0], (5, 0), (151, None), (152, 7), (None, 1), (9999, 1)]
    docs = make_documents_df(spark, rows)
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = collect_by_key(model.score(docs), "score", "rejected")
    assert {doc_id: row[1] for doc_id, row in scores.items()} == {
        doc_id: "grobz" in text for doc_id, text in deduplicate_documents(rows).items()
    }
    assert all(0 <= score <= 1 for score, _ in scores.values())
    assert scores[-(2**63)] == scores[2]


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(3)
    lexicon_terms = ["idiot", "loser", "pathetic", "disgusting", "crap"]
    docs = make_documents_df(
        spark,
        list(
            enumerate(
                _make_corpus(rng, lambda: [*rng.sample(lexicon_terms, 3), "zork"])
            )
        ),
    )
    model = ToxicityModel.fit(docs, sample_size=300)
    report = model.voter_report().to_pandas().set_index("voter")
    assert (
        len(report) == len(DEFAULT_LABELING_FUNCTIONS)
        and report.accuracy["stupidity"] > 0.9
    )
    unseen_docs = make_documents_df(
        spark, [(1, generate_text(rng, 40) + " zork" * 12), (2, generate_text(rng, 40))]
    )
    scores = collect_by_key(model.score(unseen_docs), "score", "rejected")
    assert [scores[doc_id][1] for doc_id in (1, 2)] == [True, False]


def test_job_precision_and_recall_on_held_out_labels(spark, large_tables):
    scores = jobs.score_toxicity(spark, large_tables).toPandas()
    assert len(scores) == len(
        pd.read_parquet(f"{large_tables}/documents.parquet", columns=["doc_id"])
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_tables}/labels.parquet")
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.9


def test_empty_input_returns_no_rows_and_model_scores_zero(spark, no_documents):
    model = ToxicityModel.fit(no_documents)
    assert not model.score(no_documents).collect()
    assert model.score(make_documents_df(spark, [(1, "hello")])).collect() == [
        (1, 0.0, False)
    ]
