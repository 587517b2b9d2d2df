"""Estimate labeler reliabilities from noisy votes and train a span classifier."""

from dataclasses import dataclass

import numpy as np

# Prior PII probability for a candidate on which all labelers abstain. Other candidates use 0.5:
# most labelers vote for one class only, so a biased prior would gradually downweight one side.
NO_VOTE_PRIOR = 0.25
# Each labeler's prior reliability, and the weight of that prior as a number of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_PSEUDOCOUNT = 20
# Clip reliabilities so that no labeler is treated as worse than chance or as perfectly accurate.
RELIABILITY_RANGE = (0.55, 0.99)
MAX_EM_STEPS = 200

L2_PENALTY = 1.0
TRAINING_STEPS = 150
LEARNING_RATE = 0.3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Invert :func:`sigmoid`. The logit of a labeler's reliability is its vote weight."""
    return np.log(probability / (1 - probability))


def prior_log_odds(votes: np.ndarray) -> np.ndarray:
    """Return the prior log-odds of PII for each row of votes."""
    return np.where(np.any(votes, axis=-1), 0.0, logit(NO_VOTE_PRIOR))


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each row's posterior PII probability, assuming independent labeler errors."""
    return sigmoid(prior_log_odds(votes) + votes @ logit(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation (EM).

    Each row of ``votes`` holds 1, -1 or 0 per labeler, and ``counts`` gives the number of spans
    with that pattern. EM alternates between updating label posteriors and reliabilities (Dawid and
    Skene, 1979). Rows with fewer than two votes give no evidence of reliability and are excluded.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    smoothed_totals = counts @ (votes != 0) + PRIOR_PSEUDOCOUNT
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_EM_STEPS):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        updated = np.clip(
            (expected_correct + PRIOR_RELIABILITY * PRIOR_PSEUDOCOUNT)
            / smoothed_totals,
            *RELIABILITY_RANGE
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-7):
            break
        reliabilities = updated
    return reliabilities


@dataclass(frozen=True, eq=False)
class SpanClassifier:
    """A logistic regression model over a span's votes and hashed features.

    ``reliabilities`` holds the labeler reliabilities used during training.
    """

    reliabilities: np.ndarray
    by_vote: np.ndarray
    by_feature: np.ndarray

    def probability(self, votes: list[int], features: list[int]) -> float:
        """Return the probability that a span with these votes and features is PII."""
        score = self.by_vote @ votes + self.by_feature[features].sum()
        return float(sigmoid(prior_log_odds(votes) + score))


def train_classifier(
    reliabilities: np.ndarray,
    votes: np.ndarray,
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    n_features: int,
) -> SpanClassifier:
    """Train a classifier with AdaGrad on the most likely label for each row of ``votes``.

    Rows without votes use the prior as their target. Features are in sparse coordinate format:
    example ``row_indices[i]`` has feature ``feature_indices[i]``. L2 regularisation shrinks the
    weights towards the reliability-weighted vote, so predictions fall back to that vote for spans
    unlike any training example.
    """
    posteriors = compute_posteriors(votes, reliabilities)
    targets = np.where(votes.any(axis=1), posteriors > 0.5, posteriors)
    active_features, col_indices = np.unique(feature_indices, return_inverse=True)
    initial_weights = np.append(logit(reliabilities), np.zeros(len(active_features)))
    weights = initial_weights.copy()
    squared_grad_sum = np.ones(len(initial_weights))
    vote_weights, active_weights = np.split(weights, [votes.shape[1]])
    for _ in range(TRAINING_STEPS):
        scores = votes @ vote_weights + np.bincount(
            row_indices, active_weights[col_indices], len(targets)
        )
        errors = sigmoid(prior_log_odds(votes) + scores) - targets
        gradient = np.append(
            errors @ votes,
            np.bincount(col_indices, errors[row_indices], len(active_features)),
        )
        gradient += L2_PENALTY * (weights - initial_weights)
        squared_grad_sum += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    feature_weights = np.zeros(n_features, np.float32)
    feature_weights[active_features] = active_weights
    return SpanClassifier(reliabilities, vote_weights, feature_weights)
