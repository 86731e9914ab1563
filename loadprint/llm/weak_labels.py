"""Weak supervision from labeler votes, without ground truth (data programming; Ratner et al., 2016).

Spark aggregates the candidates into small count tables, which these functions process with NumPy.
"""

import numpy as np

# The prior is equivalent to 16 correct votes out of 20. Estimates are clipped to stay above chance.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_L2_PENALTY = 0.05


def label_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class posterior for each row of votes (1, -1 or 0), assuming independent labeler errors."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``counts`` is the number of candidates for each row of ``votes``. Rows with a single vote are ignored:
    they carry no information about labeler accuracy and would only slow convergence.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = counts @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    previous = 0
    while np.abs(reliabilities - previous).max() > tolerance:
        posteriors = label_posteriors(votes, reliabilities)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            total_votes + _PRIOR_VOTES
        )
        reliabilities, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliabilities
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    num_features: int,
    num_steps: int = 400,
) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft labels using accelerated gradient descent.

    Each row of ``features`` lists an example's active feature indices, all below ``num_features``.
    Index 0 is padding and its weight is fixed at zero.
    """
    width = features.shape[1]
    indices = features.ravel()
    active_counts = np.repeat((features > 0).sum(axis=1), width)
    curvature = np.bincount(indices, active_counts, num_features) / 4 + _L2_PENALTY
    weights = lookahead = np.zeros(num_features)
    for step in range(num_steps):
        errors = _sigmoid(lookahead[features].sum(axis=1)) - soft_labels
        updated = (
            lookahead
            - (
                np.bincount(indices, np.repeat(errors, width), num_features)
                + _L2_PENALTY * lookahead
            )
            / curvature
        )
        updated[0] = 0
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
