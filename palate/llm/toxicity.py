"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions (LFs) are applied to every document, and additional lexicons are
learned from labeled documents when available. A generative label model estimates LF accuracies and
correlations from the votes across the whole corpus, and converts each vote pattern into a
probabilistic label. A logistic regression is then trained on those labels. It selects its own
vocabulary, so it can also learn signals that no LF covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    least,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    posexplode,
)
from pyspark.sql.types import StructType

from palate.llm.batches import slice_by_bytes
from palate.llm.label_model import LabelModel
from palate.llm.rows import select_unique_by_id, texts_by_id, uniform_hash
from palate.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    STEM_LENGTHS,
    TextBatch,
    LabelingFunction,
)
from palate.operators.sizing import collect_bounded
from palate.settings import SEED
from palate.sources.scratch import Scratch, eager_shuffle_cleanup, store

_BATCH_BYTES = 4 << 20
_MAX_LABELING_FUNCTIONS = 63
_MAX_VOTE_PATTERNS = 200_000
_MAX_TERM_BYTES = 64
_ROWS_PER_FITTING_TASK = 20_000

# Minimum log-likelihood ratio of a term's toxic rate against the base rate for it to be predictive.
_MIN_EVIDENCE = 6.0

# Smoothing added to each text's word count when computing rates per 100 words, so that a single
# word cannot dominate the score.
_PADDING_WORDS = 50


def _map_text_batches(
    df: DataFrame,
    func: Callable[[TextBatch, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "text", _BATCH_BYTES):
            yield from func(TextBatch(batch["text"]), batch)

    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        map_partition, schema
    )


def _sample_training_docs(
    texts: DataFrame, targets: DataFrame, sample_size: int, scratch: Scratch
) -> DataFrame:
    """Sample up to ``sample_size`` documents with ``text`` and ``target``, without near-duplicates.

    Duplicates would make every rare word in one toxic text look like a slur. A document is dropped
    if a sampled document with a smaller id has the same rounded target and shares any MinHash value.
    """
    sample_key = uniform_hash(lit(SEED), F.col("id"))
    sampled_targets = (
        targets.filter(sample_key * targets.count() < sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    sample = scratch.store(texts.join(broadcast(sampled_targets), "id"))

    def compute_signatures(
        tokens: TextBatch, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for signature in tokens.min_hashes():
            yield batch.select(["id", "target"]).append_column(
                "signature", pa.array(signature)
            )

    signatures = scratch.store(
        _map_text_batches(
            sample, compute_signatures, "id long, target double, signature long"
        )
    )
    first_ids = signatures.groupBy("signature", F.round("target")).agg(
        F.min("id").alias("id")
    )
    duplicate_ids = signatures.join(first_ids, ["signature", "id"], "left_anti").select(
        "id"
    )
    return sample.join(
        broadcast(scratch.store(duplicate_ids.distinct())), "id", "left_anti"
    )


def _select_predictive_terms(sample: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` terms that predict a high target, ranked by log-likelihood ratio.

    A term's ``precision`` is the mean target of the documents that contain it.
    """
    base_rate = min(max(sample.agg(avg("target")).first()[0] or 0.0, 1e-3), 1 - 1e-3)
    term_counts = _map_text_batches(
        sample,
        lambda tokens, batch: tokens.tally_terms(batch["target"].to_numpy()),
        "term string, texts long, weight double",
    )
    p = least(F.col("precision"), lit(1 - 1e-9))
    llr = F.col("texts") * (
        p * log(p / base_rate) + (1 - p) * log((1 - p) / (1 - base_rate))
    )
    return (
        term_counts.filter(octet_length("term").between(1, _MAX_TERM_BYTES))
        .groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            (F.sum("weight") / F.sum("texts")).alias("precision"),
        )
        .filter(
            (p > (1 + base_rate) / 2) & (llr >= _MIN_EVIDENCE) & (F.col("texts") > 1)
        )
        .orderBy(F.round(llr, 6).desc(), "term")
        .limit(limit)
        .toArrow()
    )


def _build_learned_labeling_functions(terms: pa.Table) -> list[LabelingFunction]:
    """Build lexicon LFs for all terms, whole words, each stem length and high-precision terms."""
    lexicons: dict[str, list[str]] = {}
    for row in terms.to_pylist():
        term = row["term"]
        term_type = f"stems_of_{len(term) - 1}" if term.endswith("*") else "words"
        lexicons.setdefault("learnt_terms", []).append(term)
        lexicons.setdefault(f"learnt_{term_type}", []).append(term)
        if row["precision"] * row["texts"] >= 0.9 * (row["texts"] + 1):
            lexicons.setdefault("surest_terms", []).append(term)
    return [
        LabelingFunction(name, tuple(lexicon), min_hits=2, min_share=0.006)
        for name, lexicon in lexicons.items()
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, along with the labeling functions and label model used to train it.

    ``weights`` has one coefficient per LF in ``voters``, applied to its lexicon hit rate or regex
    match indicator, followed by one for the rate of each entry in ``terms``.
    """

    voters: Sequence[LabelingFunction]
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
        sample_size: int = 40_000,
        max_terms: int = 4000,
    ) -> ToxicityModel:
        """Fit the model on ``docs`` and optional ``labels``, a DataFrame of ``key`` and ``label``.

        The labeling functions are applied to all documents. Lexicons are learned from at most
        ``sample_size`` labeled documents, and the classifier from at most ``sample_size`` documents
        of the whole corpus. Each step selects at most ``max_terms`` terms.

        Labels other than 0 and 1, or without a matching document, are ignored, and conflicting
        labels resolve to 1. Without labels, ``lfs`` is the only source of supervision. A model
        fitted on no documents gives low scores to everything.
        """
        if not 0 < len(lfs) <= _MAX_LABELING_FUNCTIONS - len(STEM_LENGTHS) - 3:
            raise ValueError("there must be between 1 and 55 voters")
        spark = docs.sparkSession
        texts = texts_by_id(docs, key, text)
        gold_labels = texts.select("id", lit(0.0).alias("target")).limit(0)
        if labels is not None:
            label_value = F.col(label).cast("double")
            gold_labels = select_unique_by_id(
                labels.filter(label_value.isin(0.0, 1.0)), key, target=label_value
            )

        with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
            with Scratch(spark) as lexicon_scratch:
                labeled_sample = _sample_training_docs(
                    texts, gold_labels, sample_size, lexicon_scratch
                )
                learned_terms = _select_predictive_terms(labeled_sample, max_terms)
            lfs = (*lfs, *_build_learned_labeling_functions(learned_terms))
            label_model, targets = _infer_posterior_labels(
                texts, gold_labels, lfs, scratch
            )
            sample = _sample_training_docs(texts, targets, sample_size, scratch)
            terms = _select_predictive_terms(sample, max_terms)["term"].to_pylist()
            return cls(
                lfs, label_model, terms, *_fit_classifier(sample, lfs, terms, scratch)
            )

    def score(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        threshold: float = 0.3,
    ) -> DataFrame:
        """Return ``key``, a ``score`` from 0 to 1, and ``rejected`` (``score >= threshold``).

        The score depends only on the full text, so identical texts get identical scores. Null texts
        are treated as empty and score as texts with no matching features. Rows with a null key are
        dropped, and duplicate keys are deduplicated by keeping the maximum text. Empty input gives
        an empty result.
        """
        lfs = self.voters
        terms = self.terms
        weights = self.weights
        intercept = self.intercept

        def score_batch(
            tokens: TextBatch, batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            rows, cols, values = _build_sparse_features(tokens, lfs, terms)
            margin = intercept + np.bincount(rows, values * weights[cols], len(batch))
            yield pa.record_batch(
                {"id": batch["id"], "score": np.exp(-np.logaddexp(0, -margin))}
            )

        scores = store(
            _map_text_batches(
                texts_by_id(docs, key, text), score_batch, "id long, score double"
            )
        )
        return scores.select(
            F.col("id").alias(key),
            "score",
            (F.col("score") >= threshold).alias("rejected"),
        )

    def voter_report(self) -> pa.Table:
        """Report each LF's ``coverage``, estimated ``accuracy`` and most correlated LF (``echoes``)."""
        model = self.label_model
        names = np.array([lf.name for lf in self.voters])
        masked_correlations = model.correlations() - 2 * np.eye(len(names))
        return pa.table(
            {
                "voter": names,
                "coverage": model.prior @ model.rates,
                "accuracy": model.accuracies(
                    np.array([lf.toxic for lf in self.voters])
                ),
                "echoes": names[masked_correlations.argmax(axis=1)],
                "correlation": masked_correlations.max(axis=1),
            }
        )


def _infer_posterior_labels(
    texts: DataFrame,
    gold_labels: DataFrame,
    lfs: Sequence[LabelingFunction],
    scratch: Scratch,
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with a DataFrame of ``id`` and ``target``.

    The target is the gold label if there is one, and the posterior probability otherwise.
    """

    def apply_lfs(tokens: TextBatch, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"id": batch["id"], "ballot": tokens.ballots(lfs)})

    doc_votes = _map_text_batches(texts, apply_lfs, "id long, ballot long")
    labeled_votes = scratch.store(doc_votes.join(gold_labels, "id", "left"))
    pattern_counts = collect_bounded(
        labeled_votes.groupBy("ballot", "target").count(), _MAX_VOTE_PATTERNS, "ballots"
    )
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("target", "ascending")]
    )
    vote_masks, labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    vote_matrix = vote_masks[:, None] >> np.arange(len(lfs)) & 1 > 0
    model = LabelModel.fit(
        vote_matrix, counts, labels, np.array([lf.toxic for lf in lfs])
    )

    unique_masks, first_idx = np.unique(vote_masks, return_index=True)
    posteriors = pa.table(
        {"ballot": unique_masks, "posterior": model.posterior(vote_matrix[first_idx])}
    )
    joined = labeled_votes.join(
        broadcast(texts.sparkSession.createDataFrame(posteriors)), "ballot"
    )
    return model, joined.select("id", coalesce("target", "posterior").alias("target"))


def _build_sparse_features(
    tokens: TextBatch, lfs: Sequence[LabelingFunction], terms: Sequence[str]
) -> list[np.ndarray]:
    """Return a batch's COO feature matrix as rows, columns and values, sorted by row and column."""
    rows, cols, counts = tokens.count([*(lf.terms for lf in lfs), *zip(terms)])
    entries = [
        (rows, cols, np.log1p(100 * counts / (tokens.n_words[rows] + _PADDING_WORDS)))
    ]
    for col, lf in enumerate(lfs):
        if lf.pattern:
            rows = np.flatnonzero(tokens.matches(lf.pattern))
            entries.append((rows, np.full(len(rows), col), np.ones(len(rows))))
    rows, cols, values = map(np.concatenate, zip(*entries))
    return [array[np.lexsort((cols, rows))] for array in (rows, cols, values)]


def _fit_classifier(
    sample: DataFrame,
    lfs: Sequence[LabelingFunction],
    terms: Sequence[str],
    scratch: Scratch,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its coefficients and intercept.

    To minimize the expected log loss, each document appears once per class, weighted by the
    probability of that class.
    """
    n_features = len(lfs) + len(terms)

    def vectorize(tokens: TextBatch, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, cols, values = _build_sparse_features(tokens, lfs, terms)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        sparse_vector = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), n_features, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, cols.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, values),
        }
        features = pa.record_batch(sparse_vector).to_struct_array()
        yield pa.record_batch({"target": batch["target"], "features": features})

    schema = StructType().add("target", "double").add("features", VectorUDT())
    examples = scratch.store(_map_text_batches(sample, vectorize, schema))
    n_examples = examples.count()
    if not n_examples:
        return np.zeros(n_features), -np.inf
    smoothed_target = 0.001 + 0.998 * F.col("target")
    weighted_examples = examples.select(
        "features",
        posexplode(F.array(1 - smoothed_target, smoothed_target)).alias(
            "label", "weight"
        ),
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.3 / n_examples,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(
        weighted_examples.coalesce(n_examples // _ROWS_PER_FITTING_TASK + 1)
    )
    return model.coefficients.toArray(), model.intercept
