"""A linear-chain conditional random field (CRF) with binary labels.

A label sequence scores ``weights @ features`` for each item labelled true, plus ``cohesion`` for each
adjacent pair with the same label. Given a constant feature and first-item and last-item features, this is
as expressive as a full transition matrix. Viterbi and forward-backward then need only one value
per item: the margin between the true and false scores.
"""

from dataclasses import dataclass

import numpy as np

TRAINING_CHUNK_SIZE = 32


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: feature weights and the transition score for matching adjacent labels."""

    weights: tuple[float, ...]
    cohesion: float

    def viterbi(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences, whose first items are set in ``start_mask``.

        Ties resolve to true.
        """
        cohesion = self.cohesion
        is_start = start_mask.tolist()
        margins = (features * np.array(self.weights)).sum(axis=1).tolist()
        for i in range(1, len(margins)):
            if not is_start[i]:
                prev_margin = margins[i - 1]
                margins[i] += max(prev_margin + cohesion, 0.0) - max(
                    prev_margin, cohesion
                )

        labels = [False] * len(margins)
        transition_score = 0.0
        for i in reversed(range(len(margins))):
            labels[i] = margins[i] + transition_score >= 0
            transition_score = (
                0.0 if is_start[i] else cohesion if labels[i] else -cohesion
            )
        return np.array(labels, bool)


def fit_chain_crf(
    features: np.ndarray,
    start_mask: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.1,
    num_steps: int = 200,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with Rprop.

    Sequences are split into chunks of TRAINING_CHUNK_SIZE items, and training is vectorized across chunks.
    Empty input produces all-zero parameters, which label every item true.
    """
    index = np.arange(len(labels))
    chunk_position = (
        index - np.maximum.accumulate(np.where(start_mask, index, 0))
    ) % TRAINING_CHUNK_SIZE
    timesteps = [
        np.flatnonzero(chunk_position == position)
        for position in range(1, TRAINING_CHUNK_SIZE)
    ]
    successors = np.flatnonzero(chunk_position)
    observed_matches = np.sum(labels[successors] == labels[successors - 1])

    params = np.zeros(features.shape[1] + 1)
    step_sizes = np.full_like(params, 0.1)
    direction = np.zeros_like(params)
    for _ in range(num_steps):
        marginals, expected_matches = compute_expectations(
            features @ params[:-1], params[-1], timesteps
        )
        gradient = (
            np.append(
                (labels - marginals) @ features, observed_matches - expected_matches
            )
            - l2_penalty * params
        )
        sign_product = np.sign(gradient) * direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        direction = np.where(sign_product < 0, 0.0, np.sign(gradient))
        params += step_sizes * direction
    return ChainCrf(tuple(params[:-1].tolist()), float(params[-1]))


def compute_expectations(
    margins: np.ndarray, cohesion: float, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return each item's marginal probability of true and the expected number of matching adjacent label pairs.

    Uses forward-backward. ``timesteps`` holds the indices of every sequence's second item, then third, and so on.
    """

    def compute_message(margin: np.ndarray) -> np.ndarray:
        return np.logaddexp(margin + cohesion, 0) - np.logaddexp(margin, cohesion)

    def sigmoid(log_odds: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    forward, backward = margins.copy(), margins.copy()
    for indices in timesteps:
        forward[indices] += compute_message(forward[indices - 1])
    for indices in reversed(timesteps):
        backward[indices - 1] += compute_message(backward[indices])
    successors = np.concatenate(timesteps)
    left = forward[successors - 1]
    right = backward[successors]
    match_probs = sigmoid(
        cohesion + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    return sigmoid(forward + backward - margins), float(match_probs.sum())
