"""Positive-unlabelled (PU) learning: logistic regression without negative labels.

The unlabelled data is a mixture of positives and negatives. The class prior (the fraction of
positives) is estimated first with best-bin estimation (Garg et al., 2021). The negative risk is
then the loss on the unlabelled data minus the prior-weighted loss on the positives, constrained to
be non-negative (Kiryo et al., 2017).

Feature matrices have one row per example, and the first column is a constant for the intercept.
``ceilings`` holds the upper bound for each weight.
"""

from collections.abc import Callable

import numpy as np

STEPS = 400
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-3
# Probability that the sampling error of the prior exceeds its confidence bound.
CONFIDENCE_DELTA = 0.1


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, ceilings: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk for the given class ``prior``."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        pos_as_neg_loss, pos_as_neg_grad = _negative_class_loss(positives, weights)
        unlabelled_loss, unlabelled_grad = _negative_class_loss(unlabelled, weights)
        pos_grad = pos_as_neg_grad - pos_mean
        neg_grad = unlabelled_grad - prior * pos_as_neg_grad
        # A negative-class risk below zero indicates overfitting, so reverse that term's gradient.
        if unlabelled_loss < prior * pos_as_neg_loss:
            return prior * pos_grad - neg_grad
        return prior * pos_grad + neg_grad

    pos_mean = positives.mean(axis=0)
    return _run_projected_adam(compute_gradient, ceilings)


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, ceilings: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data.

    Assumes that above some score threshold of a positive-vs-unlabelled classifier, all unlabelled
    rows are positive. The prior is then the fraction of unlabelled rows above the threshold divided
    by the fraction of positives above it. The threshold minimises this ratio plus its sampling
    error. Two-fold cross-fitting keeps overfitting from biasing the estimate.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 1.0
    folds = [(positives[start::2], unlabelled[start::2]) for start in (0, 1)]
    splits = (folds, folds[::-1])
    estimates = [
        _best_bin_estimate(_fit_naive_classifier(*train, ceilings), *holdout)
        for train, holdout in splits
    ]
    return float(np.clip(np.mean(estimates), 0.01, 1))


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's positive-class probability. Identical rows get exactly equal values."""
    return _sigmoid((features * weights).sum(axis=1, dtype=np.float64))


def _fit_naive_classifier(
    positives: np.ndarray, unlabelled: np.ndarray, ceilings: np.ndarray
) -> np.ndarray:
    """Fit a classifier that treats all unlabelled rows as negative and return its weights."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _negative_class_loss(positives, weights)[1]
            - pos_mean
            + _negative_class_loss(unlabelled, weights)[1]
        )

    pos_mean = positives.mean(axis=0)
    return _run_projected_adam(compute_gradient, ceilings)


def _best_bin_estimate(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray
) -> float:
    pos_scores, unlabelled_scores = (
        np.sort(probabilities(sample, weights)) for sample in (positives, unlabelled)
    )
    pos_tail_prob = 1 - np.searchsorted(pos_scores, pos_scores) / len(positives)
    unlabelled_tail_prob = 1 - np.searchsorted(unlabelled_scores, pos_scores) / len(
        unlabelled
    )
    error_bound = sum(
        np.sqrt(np.log(4 / CONFIDENCE_DELTA) / (2 * len(sample)))
        for sample in (positives, unlabelled)
    )
    best_bin = np.argmin((unlabelled_tail_prob + error_bound) / pos_tail_prob)
    return unlabelled_tail_prob[best_bin] / pos_tail_prob[best_bin]


def _negative_class_loss(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient when every row is labelled negative.

    Subtracting the mean feature vector gives the gradient for positive labels.
    """
    logits = features @ weights.astype(features.dtype)
    return np.logaddexp(0, logits).mean(), _sigmoid(logits) @ features / len(features)


def _run_projected_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], ceilings: np.ndarray
) -> np.ndarray:
    """Run projected Adam with linear learning rate decay."""
    weights, first_moment, second_moment = np.zeros((3, len(ceilings)))
    for step in range(1, STEPS + 1):
        grad = gradient_fn(weights)
        grad[1:] += WEIGHT_DECAY * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.minimum(
            weights - LEARNING_RATE * (1 - step / STEPS) * update, ceilings
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
