"""Calibrated logistic regression over sets of hashed features, fitted on a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hazeline.llm.arrays import from_blobs, row_sums
from hazeline.llm.views import FEATURE_BITS

MAX_FEATURES = 256

# Chi-squared critical value for p = 0.001 with one degree of freedom.
_CHI_SQUARE_THRESHOLD = 10.83
_MIN_DOCUMENTS = 2
_L2_PENALTY = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with Laplace smoothing so that empty input gives 0."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_weights(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit one weight per column, followed by a bias, using damped Newton steps with L2 regularization toward ``prior``."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    weights = prior.astype(float)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + _L2_PENALTY / 2 * np.square(candidate - prior).sum()
        )

    for _ in range(30):
        probabilities = sigmoid(design @ weights)
        current_loss = loss(weights)
        gradient = design.T @ (probabilities - labels) + _L2_PENALTY * (weights - prior)
        scaled_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled_design.T @ scaled_design + _L2_PENALTY * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < 1e-3:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class Classifier:
    """A linear classifier whose logit is a bias plus the weights of the selected ``features`` present in a document."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fitted(cls, view: pa.Array, labels: np.ndarray) -> "Classifier":
        """Select the top features by a chi-squared test against the labels, and fit their weights."""
        features, offsets = from_blobs(view, np.int32)
        doc_freq = np.bincount(features, minlength=1 << FEATURE_BITS)
        positive_freq = np.bincount(
            features[np.repeat(labels, np.diff(offsets))], minlength=len(doc_freq)
        )
        candidates = np.flatnonzero(
            (doc_freq >= _MIN_DOCUMENTS) & (doc_freq < len(labels))
        )
        base_rate = sigmoid(log_odds(labels))
        variance = (
            doc_freq[candidates]
            * (1 - doc_freq[candidates] / max(len(labels), 1))
            * base_rate
            * (1 - base_rate)
        )
        chi_square = (
            np.square(positive_freq[candidates] - base_rate * doc_freq[candidates])
            / variance
        )
        top_idx = np.argsort(-chi_square, kind="stable")[:MAX_FEATURES]
        selected = np.sort(
            candidates[top_idx[chi_square[top_idx] >= _CHI_SQUARE_THRESHOLD]]
        )

        hit_idx = np.flatnonzero(np.isin(features, selected, kind="table"))
        inputs = np.zeros((len(labels), len(selected)))
        inputs[
            np.searchsorted(offsets, hit_idx, "right") - 1,
            np.searchsorted(selected, features[hit_idx]),
        ] = 1
        *weights, bias = fit_weights(
            inputs, labels, np.append(np.zeros(len(selected)), log_odds(labels))
        )
        return cls(selected, np.array(weights), bias)

    def calibrated(self, view: pa.Array, labels: np.ndarray) -> "Classifier":
        """Calibrate the log odds on held-out labels (Platt scaling)."""
        scale, shift = fit_weights(self.logits(view), labels, np.array([1, 0]))
        return Classifier(
            self.features, scale * self.weights, scale * self.bias + shift
        )

    def logits(self, view: pa.Array) -> np.ndarray:
        features, offsets = from_blobs(view, np.int32)
        is_selected = np.zeros(1 << FEATURE_BITS, bool)
        is_selected[self.features] = True
        hit_idx = np.flatnonzero(is_selected.take(features))
        weights = self.weights[np.searchsorted(self.features, features[hit_idx])]
        return self.bias + row_sums(weights, np.searchsorted(hit_idx, offsets))
