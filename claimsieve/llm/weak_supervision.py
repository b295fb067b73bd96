"""Train a classifier from noisy labeling functions, without ground-truth labels (Ratner et al., 2016).

A vote is 1, -1 or 0 (abstain). Votes and categorical features have low cardinality, so Spark can aggregate
any number of candidates into a small table of distinct combinations with counts, used to fit both models.
"""

from dataclasses import dataclass

import numpy as np

# The prior assumes a labeling function is correct in 8 of 10 votes. Accuracy is clipped to above chance and
# below 1, and the class prior away from 0 and 1; otherwise the classes could swap or collapse.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10
RELIABILITY_RANGE = (0.55, 0.99)
CLASS_PRIOR_RANGE = (0.1, 0.9)
# Positive-class probability when every labeling function abstains. Candidate generation favours recall.
UNSUPPORTED_PROBABILITY = 0.02

_MAX_STEPS = 200
_TOLERANCE = 1e-9
_PENALTY = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Each labeling function's accuracy when it votes, and the positive class prior (``share``) of rows with votes."""

    reliabilities: np.ndarray
    share: float

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation, assuming votes are independent given the label (Dawid and Skene, 1979)."""
        counts = counts * votes.any(axis=1)
        model = cls(np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES), 0.5)
        for _ in range(_MAX_STEPS):
            probs = model.chances(votes)
            correct = counts @ (
                (votes > 0) * probs[:, None] + (votes < 0) * (1 - probs[:, None])
            )
            reliabilities = np.clip(
                (correct + PRIOR_RIGHT) / (counts @ abs(votes) + PRIOR_VOTES),
                *RELIABILITY_RANGE
            )
            class_prior = np.clip(
                (counts @ probs + PRIOR_VOTES / 2) / (counts.sum() + PRIOR_VOTES),
                *CLASS_PRIOR_RANGE
            )
            max_change = max(
                abs(reliabilities - model.reliabilities).max(),
                abs(class_prior - model.share),
            )
            model = cls(reliabilities, float(class_prior))
            if max_change < _TOLERANCE:
                break
        return model

    def chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes."""
        posteriors = _sigmoid(_logit(self.share) + votes @ _logit(self.reliabilities))
        return np.where(votes.any(axis=1), posteriors, UNSUPPORTED_PROBABILITY)


def fit_classifier(
    label_model: LabelModel,
    votes: np.ndarray,
    categorical_features: np.ndarray,
    cardinality: int,
    counts: np.ndarray,
) -> list[list[float]]:
    """Fit logistic regression to the label model's probabilities and return one log-odds table per feature.

    The features are each vote plus 1, whether any vote was cast, and each categorical feature. A row's log
    odds are the sum of its table entries. The L2 penalty shrinks the weights towards the label model,
    which therefore determines predictions for unseen cases.
    """
    prior = [
        *(
            np.array([-log_odds, 0, log_odds])
            for log_odds in _logit(label_model.reliabilities)
        ),
        _logit(np.array([UNSUPPORTED_PROBABILITY, label_model.share])),
        *(np.zeros(cardinality) for _ in categorical_features.T),
    ]
    codes = np.column_stack([votes + 1, votes.any(axis=1), categorical_features])
    design = np.hstack(
        [
            np.eye(len(table))[column]
            for table, column in zip(prior, codes.T, strict=True)
        ]
    )
    targets = label_model.chances(votes)
    prior_weights = np.concatenate(prior)
    weights = prior_weights.copy()
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - targets)) + _PENALTY * (
            weights - prior_weights
        )
        hessian = design.T * (
            counts * probs * (1 - probs)
        ) @ design + _PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(abs(step).max(), 1)
        if abs(step).max() < _TOLERANCE:
            break
    return [
        table.tolist()
        for table in np.split(weights, np.cumsum([len(table) for table in prior])[:-1])
    ]


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
