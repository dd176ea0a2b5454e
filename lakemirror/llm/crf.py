"""A linear-chain conditional random field (CRF) with boolean labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lakemirror.llm.optimize import minimize


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with emission score ``features @ weights`` for true labels and transition
    score ``transitions[a, b]`` for label ``a`` followed by label ``b``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most probable labels for each sequence using Viterbi decoding."""
        emissions = (features @ self.weights).tolist()
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            # The margin is the score of the best path ending in true minus that ending in false.
            margin, backpointers = emissions[start], []
            for score in emissions[start + 1 : end]:
                backpointers.append(
                    (margin + to_false > stay_false, margin + stay_true > to_true)
                )
                margin = (
                    score
                    + max(margin + stay_true, to_true)
                    - max(margin + to_false, stay_false)
                )
            labels[end - 1] = margin > 0
            for t in range(end - 2, start - 1, -1):
                labels[t] = backpointers[t - start][labels[t + 1]]
        return np.array(labels, bool)

    def loss(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient for equal-length sequences.

        ``features`` has shape (sequences, items, features) and ``labels`` (sequences, items).
        """
        emissions = (features @ self.weights).T[:, :, None] * [0, 1]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, len(emissions)):
            prev_scores = forward[t - 1, ..., None]
            forward[t] += np.logaddexp.reduce(prev_scores + self.transitions, 1)
            next_scores = (emissions[-t] + backward[-t])[:, None, :]
            backward[-t - 1] = np.logaddexp.reduce(self.transitions + next_scores, 2)
        log_z = np.logaddexp.reduce(forward[-1], 1)
        marginals = np.exp(forward[..., 1] + backward[..., 1] - log_z).T
        pair_scores = (
            forward[:-1, ..., None]
            + self.transitions
            + (emissions + backward)[1:, :, None]
        )
        expected_counts = np.exp(pair_scores - log_z[:, None, None]).sum((0, 1)).ravel()

        observed_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        gold_score = (
            emissions[..., 1].T[labels].sum()
            + observed_counts @ self.transitions.ravel()
        )
        gradient = (
            np.tensordot(marginals - labels, features, 2),
            expected_counts - observed_counts,
        )
        return log_z.sum() - gold_score, np.concatenate(gradient)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, reg_param: float = 1.0
    ) -> ChainCrf:
        """Return the MAP estimate under a Gaussian prior centred on this model's parameters."""
        prior = np.append(self.weights, self.transitions)

        def build_model(params: np.ndarray) -> ChainCrf:
            return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(features, labels)
            l2_gradient = reg_param * (params - prior)
            loss += l2_gradient @ (params - prior) / 2
            return loss / labels.size, (gradient + l2_gradient) / labels.size

        return build_model(minimize(objective, prior)) if labels.size else self
