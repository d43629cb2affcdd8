"""A generative label model for weak supervision, fitted to counts of vote patterns.

The probability that a noisy labelling function (LF) votes depends on the document's latent label.
LFs are also correlated, and treating their votes as independent evidence would make the model
overconfident. Each LF is therefore conditioned on the label and on at most one other LF, following
the tree of strongest dependencies (Chow and Liu, 1968). Expectation maximisation (EM) learns the
tree and the vote rates, with any known labels held fixed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6

# Errors in the initial estimate look like dependencies, so early iterations assume independent LFs.
_INDEPENDENT_STEPS = 2


def _estimate_joint_probabilities(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate P(LF i = a, LF j = b | label), indexed as ``[label, i, j, a, b]``.

    Counts are smoothed with one pseudo-observation in which the LFs vote independently at their
    marginal rates.
    """
    one_hot = np.stack([~votes, votes], axis=-1).astype(float)
    marginals = (np.tensordot(weights.sum(axis=0), one_hot, 1) + 0.5) / (
        weights.sum() + 1
    )
    counts = np.stack(
        [np.tensordot(one_hot * w[:, None, None], one_hot, (0, 0)) for w in weights]
    )
    counts = (counts + np.multiply.outer(marginals, marginals)).transpose(0, 1, 3, 2, 4)
    return counts / counts.sum(axis=(3, 4), keepdims=True)


def _maximum_spanning_tree(weights: np.ndarray) -> list[tuple[int, int]]:
    """Return the edges of the maximum spanning tree over all LFs, using Prim's algorithm."""
    in_tree, edges = np.arange(len(weights)) == 0, []
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        edges.append(divmod(int(cut_weights.argmax()), len(weights)))
        in_tree[edges[-1][1]] = True
    return edges


@dataclass(frozen=True)
class LabelModel:
    """A binary label ``prior``, pairwise ``joint`` vote probabilities and dependency ``edges``."""

    prior: np.ndarray
    joint: np.ndarray
    edges: list[tuple[int, int]]

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        is_positive: np.ndarray,
    ) -> LabelModel:
        """Fit to distinct rows of ``votes`` with their ``counts`` and ``labels`` (NaN if unknown).

        ``is_positive`` marks the LFs that vote for label 1. EM is initialised by majority vote.
        """
        probs = np.where(votes @ np.where(is_positive, 1, -1) > 0, 0.95, 0.01)
        for iteration in range(_MAX_ITERATIONS):
            soft_labels = np.where(np.isnan(labels), probs, labels)
            model = cls._maximise(
                votes, counts * np.stack([1 - soft_labels, soft_labels])
            )
            if iteration < _INDEPENDENT_STEPS:
                model = replace(model, edges=[])
            prev_probs, probs = probs, model.posterior(votes)
            if iteration >= _INDEPENDENT_STEPS and np.allclose(
                prev_probs, probs, rtol=0, atol=_TOLERANCE
            ):
                break
        return model

    @classmethod
    def _maximise(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        prior = (weights.sum(axis=1) + [0.99, 0.01]) / (weights.sum() + 1)
        joint = _estimate_joint_probabilities(votes, weights)
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "y,yijab->ij", prior, joint * np.log(joint / marginal_product)
        )
        # Keep an edge only if its gain exceeds the Bayesian information criterion (BIC) penalty
        # for its two parameters.
        bic_penalty = np.log(weights.sum() + 2) / (weights.sum() + 1)
        return cls(
            prior,
            joint,
            [
                e
                for e in _maximum_spanning_tree(mutual_info)
                if mutual_info[e] > bic_penalty
            ],
        )

    @property
    def rates(self) -> np.ndarray:
        """The probability that each LF votes given the label, indexed as ``[label, lf]``."""
        return self.joint[:, :, 0, 1].sum(axis=-1)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes_by_lf = votes.T.astype(int)
        parents = {child: parent for parent, child in self.edges}
        marginals = np.stack([1 - self.rates, self.rates], axis=-1)
        conditionals = self.joint / self.joint.sum(axis=4, keepdims=True)
        log_probs = np.log(self.prior[:, None])
        for lf, lf_votes in enumerate(votes_by_lf):
            if (parent := parents.get(lf)) is None:
                log_probs = log_probs + np.log(marginals[:, lf][:, lf_votes])
            else:
                log_probs = log_probs + np.log(
                    conditionals[:, parent, lf][:, votes_by_lf[parent], lf_votes]
                )
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    def accuracies(self, is_positive: np.ndarray) -> np.ndarray:
        """Return the probability that each LF is correct, given that it votes."""
        positive_prob = self.prior[1] * self.rates[1] / (self.prior @ self.rates)
        return np.where(is_positive, positive_prob, 1 - positive_prob)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs after controlling for the label."""
        covariances = (
            self.joint[..., 1, 1] - self.rates[:, :, None] * self.rates[:, None, :]
        )
        std_devs = np.sqrt(self.prior @ (self.rates * (1 - self.rates)))
        correlations = np.tensordot(self.prior, covariances, 1) / np.outer(
            std_devs, std_devs
        )
        np.fill_diagonal(correlations, 1.0)
        return correlations
