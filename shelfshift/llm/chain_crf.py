"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfshift.llm.fitting import minimise


@dataclass(frozen=True)
class ChainCrf:
    """CRF with emission score ``features @ weights`` for label 1 and score ``transitions[a, b]`` from label a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to label 1."""
        emissions = (features * self.weights).sum(axis=1).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in pairwise(np.unique(offsets).tolist()):
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        score_1 + trans_10 >= score_0 + trans_00,
                        score_1 + trans_11 >= score_0 + trans_01,
                    )
                )
                score_0, score_1 = (
                    max(score_0 + trans_00, score_1 + trans_10),
                    max(score_0 + trans_01, score_1 + trans_11) + emission,
                )
            labels[end - 1] = score_1 >= score_0
            for t in range(end - 2, start - 1, -1):
                labels[t] = backpointers[t - start][labels[t + 1]]
        return np.array(labels, dtype=bool)

    def loss(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient for equal-length sequences using forward-backward."""
        emissions = (features @ self.weights)[..., None] * np.arange(2)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, labels.shape[1]):
            forward[:, t] += np.logaddexp.reduce(
                forward[:, t - 1, :, None] + self.transitions, axis=1
            )
            next_scores = emissions[:, -t] + backward[:, -t]
            backward[:, -t - 1] = np.logaddexp.reduce(
                next_scores[:, None, :] + self.transitions, axis=2
            )
        log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)
        forward -= log_partition[:, None, None]
        marginals = np.exp(forward + backward)[..., 1]
        pair_marginals = np.exp(
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None, :]
        )
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        nll = (
            log_partition.sum()
            - (emissions[..., 1] * labels).sum()
            - transition_counts @ self.transitions.ravel()
        )
        weight_gradient = np.tensordot(marginals - labels, features, axes=2)
        return nll, np.concatenate(
            [
                weight_gradient,
                pair_marginals.sum(axis=(0, 1)).ravel() - transition_counts,
            ]
        )

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> ChainCrf:
        """Return a new model fitted by MAP estimation, with a Gaussian prior centred on this model's parameters."""
        prior_mean = np.concatenate([self.weights, self.transitions.ravel()])

        def build_model(params: np.ndarray) -> ChainCrf:
            return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

        def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            (nll, gradient), delta = (
                build_model(params).loss(features, labels),
                params - prior_mean,
            )
            return nll + l2_penalty * (delta @ delta) / 2, gradient + l2_penalty * delta

        return build_model(minimise(regularized_loss, prior_mean))
