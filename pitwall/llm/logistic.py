"""Fit logistic regression on an in-memory sample and score rows with Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.expressions import constant_array

_MAX_ITERATIONS = 50


class LinearModel(NamedTuple):
    """Log-odds as a linear function of features."""

    weights: np.ndarray
    bias: float

    def of(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def of_values(self, features: Column) -> Column:
        """Return the log-odds for a dense array of feature values."""
        terms = F.zip_with(
            features,
            constant_array(self.weights.tolist(), "double"),
            lambda x, w: x * w,
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)

    def of_slots(self, indices: Column) -> Column:
        """Return the log-odds for a sparse binary vector, given the indices of its non-zero features."""
        weights = constant_array(self.weights.tolist(), "double")
        return F.aggregate(
            indices, F.lit(self.bias), lambda acc, index: acc + weights[index]
        )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression using Newton's method with step halving.

    `penalty` is the L2 regularization strength. Empty input produces zero weights and bias.
    """
    is_active = features.any(axis=0)
    design = np.column_stack([features[:, is_active], np.ones(len(features))])
    l2_penalties = np.append(np.full(is_active.sum(), penalty), 1e-3)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -(design @ weights)))
        gradient = (
            design.T @ (sample_weights * (probs - targets)) + l2_penalties * weights
        )
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + np.diag(l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    feature_weights = np.zeros(len(is_active))
    feature_weights[is_active] = weights[:-1]
    return LinearModel(feature_weights, float(weights[-1]))


def average_and_calibrate(
    models: Sequence[LinearModel],
    features: np.ndarray,
    targets: np.ndarray,
    folds: np.ndarray,
) -> LinearModel:
    """Average cross-validation models and apply Platt scaling fitted on their out-of-fold scores.

    Calibration is skipped unless both classes are present.
    """
    weights, bias = (np.mean(params, axis=0) for params in zip(*models))
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    if not n_positive or not n_negative:
        return LinearModel(weights, float(bias))
    oof_scores = np.choose(folds, [model.of(features) for model in models])
    smoothed_targets = np.where(
        targets == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    calibrator = fit_logistic(
        oof_scores[:, None], smoothed_targets, np.ones(len(targets)), penalty=1.0
    )
    if calibrator.weights[0] < 0:
        # A worse-than-chance model has no signal, so fall back to the class prior instead of inverting it.
        return LinearModel(
            np.zeros_like(weights), float(np.log((n_positive + 1) / (n_negative + 1)))
        )
    return LinearModel(
        weights * calibrator.weights[0],
        float(bias * calibrator.weights[0] + calibrator.bias),
    )
