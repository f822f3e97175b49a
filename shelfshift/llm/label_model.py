"""A generative label model for weak supervision that estimates the accuracy of noisy voters from their agreement.

Given the true label, the votes form a dependency forest: each voter depends on the label and on at most one
other voter. The dependence on the label is the voter's accuracy. The edges model correlations, so that voters
that react to the same evidence are not counted twice. Expectation-maximisation estimates both, and
relearns the edges at each iteration (Chow and Liu, 1968).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from shelfshift.llm.fitting import sigmoid

SILENT, WEAK, STRONG = LEVELS = range(3)
UNLABELLED = -1

# Prior vote distribution for each label, and the weight of the prior as a pseudo-count of rows.
_PRIOR_VOTES = np.array([[0.97, 0.025, 0.005], [0.6, 0.15, 0.25]])
_PRIOR_ROWS = 4.0
_PRIOR_LABELS = np.array([0.9, 0.1])


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``tables[voter, label, parent_vote, vote]`` is the conditional probability of a vote. A root voter is its own parent.
    """

    label_shares: np.ndarray
    accuracies: np.ndarray
    parents: np.ndarray
    tables: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        log_odds = log_ratios[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ].sum(axis=1)
        return sigmoid(log_odds + math.log(self.label_shares[1] / self.label_shares[0]))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 100
) -> LabelModel:
    """Fit the model to distinct rows of votes, weighted by ``counts``.

    Labels other than ``UNLABELLED`` are treated as ground truth. In the result, ``accuracies[voter, label, vote]``
    is the probability of that vote given that label.
    """
    posterior = sigmoid(votes.sum(axis=1) - 2.0 * STRONG)
    for _ in range(steps):
        posterior = np.where(labels == UNLABELLED, posterior, labels)
        model = _fit_weighted_model(
            votes, np.stack([1 - posterior, posterior]) * counts
        )
        posterior = model.posterior(votes)
    return model


def _fit_weighted_model(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step: fit the model with rows weighted by ``weights[label]`` under each label."""
    voters = np.arange(votes.shape[1])
    n_levels = len(LEVELS)
    one_hot = (votes[:, :, None] == LEVELS).reshape(len(votes), len(voters) * n_levels)
    joint_counts = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
    joint_counts = joint_counts.reshape(
        2, len(voters), n_levels, len(voters), n_levels
    ).transpose(1, 3, 0, 2, 4)
    accuracies = _normalise_counts(
        joint_counts[voters, voters].sum(axis=2) + _PRIOR_ROWS * _PRIOR_VOTES
    )
    parents = _learn_dependency_forest(joint_counts, weights.sum())
    tables = (
        joint_counts[parents, voters] * (parents != voters)[:, None, None, None]
        + accuracies[:, :, None]
    )
    class_priors = _normalise_counts(weights.sum(axis=1) + _PRIOR_ROWS * _PRIOR_LABELS)
    return LabelModel(class_priors, accuracies, parents, _normalise_counts(tables))


def _learn_dependency_forest(joint_counts: np.ndarray, n_rows: float) -> np.ndarray:
    """Return each voter's parent in the forest that maximises mutual information minus a BIC penalty per edge."""
    n_voters = len(joint_counts)
    mutual_info = np.zeros((n_voters, n_voters))
    for a, b in combinations(range(n_voters), 2):
        observed = joint_counts[a, b] + 1e-9
        expected = (
            observed.sum(axis=2, keepdims=True)
            * _normalise_counts(observed.sum(axis=1))[:, None]
        )
        mutual_info[a, b] = mutual_info[b, a] = (
            observed * np.log(observed / expected)
        ).sum()
    parents = np.arange(n_voters)
    best_gain = np.full(n_voters, (len(LEVELS) - 1) ** 2 * math.log(n_rows + 2))
    unvisited = np.ones(n_voters, dtype=bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gain, -np.inf).argmax()
        unvisited[voter] = False
        improved = unvisited & (mutual_info[voter] > best_gain)
        parents[improved], best_gain[improved] = voter, mutual_info[voter, improved]
    return parents


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
