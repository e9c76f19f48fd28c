"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

With two labels, each message is a single log-odds value, and the transition matrix reduces to a
single self-transition weight.
"""

from typing import NamedTuple

import numpy as np

from motevault.llm.batches import group_offsets
from motevault.llm.solvers import minimize


class ChainCrf(NamedTuple):
    """Parameters of a binary linear-chain CRF.

    The emission score for label 1 is ``features @ weights``. ``stickiness`` is the transition
    weight for each pair of adjacent elements with the same label.
    """

    weights: np.ndarray
    stickiness: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's probability of label 1 for consecutive sequences of ``lengths``."""
        emissions = features @ self.weights
        forward, backward = _forward_backward(emissions, lengths, self.stickiness)
        return _sigmoid(forward + backward - emissions)


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, l2_reg: float = 0.01
) -> ChainCrf:
    """Fit a CRF to ``labels`` by MAP estimation with a Gaussian prior of precision ``l2_reg``."""
    last_indices = group_offsets(lengths)[1:][lengths > 0] - 1
    pair_starts = np.delete(np.arange(len(labels)), last_indices)
    same_label_count = np.sum(labels[pair_starts] == labels[pair_starts + 1])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ parameters[:-1]
        transition_weight = parameters[-1]
        forward, backward = _forward_backward(emissions, lengths, transition_weight)
        left = forward[pair_starts]
        right = backward[pair_starts + 1]
        log_partition = (
            np.logaddexp(left, transition_weight).sum()
            + np.logaddexp(forward[last_indices], 0).sum()
        )
        gold_score = emissions @ labels + transition_weight * same_label_count

        marginals = _sigmoid(forward + backward - emissions)
        same_label_probs = _sigmoid(
            transition_weight
            + np.logaddexp(0, left + right)
            - np.logaddexp(left, right)
        )
        gradient = np.append(
            (marginals - labels) @ features, same_label_probs.sum() - same_label_count
        )
        penalty = l2_reg / 2 * parameters @ parameters
        return log_partition - gold_score + penalty, gradient + l2_reg * parameters

    fitted = minimize(
        loss_and_gradient, np.zeros(features.shape[1] + 1), tolerance=1e-5
    )
    return ChainCrf(fitted[:-1], float(fitted[-1]))


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's forward and backward log-odds, both including its emission score."""

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + transition_weight, 0) - np.logaddexp(
            log_odds, transition_weight
        )

    forward = emissions.copy()
    backward = emissions.copy()
    order = np.argsort(lengths)
    first_indices = group_offsets(lengths)[order]
    last_indices = group_offsets(lengths)[order + 1] - 1
    lengths = lengths[order]
    for step in range(1, lengths.max(initial=0)):
        active = slice(np.searchsorted(lengths, step, side="right"), None)
        forward_indices = first_indices[active] + step
        backward_indices = last_indices[active] - step
        forward[forward_indices] += compute_message(forward[forward_indices - 1])
        backward[backward_indices] += compute_message(backward[backward_indices + 1])
    return forward, backward


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
