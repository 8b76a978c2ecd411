"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Sequences are concatenated into one array and delimited by `offsets`. The emission score of label 1
is `features @ weights`, and the transition score from label i to label j is `transitions[i, j]`.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 60
_LBFGS_HISTORY_SIZE = 10


class ChainModel(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray


class Posterior(NamedTuple):
    """Marginals of label 1, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run exact inference from the emission scores of label 1. Sequences must be non-empty."""
    is_start, is_end = np.zeros((2, len(scores)), bool)
    is_start[offsets[:-1]], is_end[offsets[1:] - 1] = True, True
    emissions = np.array(
        [np.ones(len(scores)), np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))]
    )
    exp_transitions = np.exp(transitions)
    max_length = np.diff(offsets).max()
    forward = _forward_filter(emissions, exp_transitions, is_start, max_length)
    backward = _forward_filter(
        emissions[:, ::-1], exp_transitions.T, is_end[::-1], max_length
    )[:, ::-1]

    prev_forward = np.roll(forward, 1, axis=1)
    forward_messages = np.where(is_start, 1, exp_transitions.T @ prev_forward)
    beliefs = forward_messages * backward
    normalisers = beliefs.sum(axis=0)
    transition_counts = exp_transitions * (
        (prev_forward * ~is_start / normalisers) @ backward.T
    )
    log_partition = np.log((forward_messages * emissions).sum(axis=0)).sum()
    return Posterior(beliefs[1] / normalisers, transition_counts, log_partition)


def fit_chain_model(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    iterations: int,
) -> ChainModel:
    """Fit the CRF by maximising the L2-regularised conditional log-likelihood of the labels."""
    non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets)
    observed_counts = np.bincount(
        2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
    )

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-4]
        transitions = parameters[-4:]
        scores = (features @ weights).clip(-_MAX_SCORE, _MAX_SCORE)
        posterior = forward_backward(scores, transitions.reshape(2, 2), offsets)
        loss = posterior.log_partition - scores @ labels - transitions @ observed_counts
        gradients = (
            posterior.marginals - labels
        ) @ features, posterior.transition_counts.ravel() - observed_counts
        loss += penalty / 2 * parameters @ parameters
        return loss / len(labels), (
            np.concatenate(gradients) + penalty * parameters
        ) / len(labels)

    solution = _minimise_lbfgs(
        compute_loss_and_gradient, np.zeros(features.shape[1] + 4), iterations
    )
    return ChainModel(solution[:-4], solution[-4:].reshape(2, 2))


def _forward_filter(
    emissions: np.ndarray,
    exp_transitions: np.ndarray,
    is_start: np.ndarray,
    max_length: int,
) -> np.ndarray:
    """Return each position's label distribution, given its sequence up to and including it.

    The recursion is a prefix product of 2 x 2 matrices, computed in log(max_length) doubling steps.
    The first matrix of a sequence has identical rows, so earlier sequences do not affect it.
    """
    products = np.where(is_start, 1, exp_transitions[:, :, None]) * emissions
    for shift in 2 ** np.arange(int(max_length - 1).bit_length()):
        left = products[:, :, :-shift]
        right = products[:, :, shift:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, shift:] = combined / combined.sum(axis=(0, 1))
    return products[0] / products[0].sum(axis=0)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(parameters), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-6:
            break
        direction, alphas = -gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        if history:
            step, gradient_delta = history[-1]
            direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
        for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - gradient_delta @ direction / (step @ gradient_delta)
            ) * step
        while (trial := objective(parameters + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        parameters, (loss, gradient) = parameters + direction, trial
    return parameters
