"""Support vector machines with naive Bayes features (NBSVM), from Wang and Manning, "Baselines and Bigrams" (2012)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Training stops when no example violates its optimality condition by more than this fraction of the margin.
TOLERANCE = 0.05
MAX_EPOCHS = 100


@dataclass(frozen=True)
class NaiveBayesSvm:
    """A linear SVM whose examples are sets of feature buckets.

    An example's feature vector is the L2-normalised log-count ``ratios`` of its buckets, plus a constant 1.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        is_positive: np.ndarray,
        num_buckets: int,
        cost: float,
    ) -> "NaiveBayesSvm":
        """Minimise half the squared weight norm plus ``cost`` times the total hinge loss, by dual coordinate descent.

        Each step solves exactly for one example's dual variable (Hsieh et al., 2008). Shuffling uses a fixed seed.
        """
        ratios = log_count_ratios(examples, is_positive, num_buckets)
        signs = np.where(is_positive, 1.0, -1.0)
        alphas = np.zeros(len(examples))
        weights = np.zeros(num_buckets)
        bias = 0.0
        rng = np.random.default_rng(0)
        vectors = [
            (ratios[buckets] / (np.linalg.norm(ratios[buckets]) or 1)).astype(
                np.float32
            )
            for buckets in examples
        ]
        for _ in range(MAX_EPOCHS):
            max_violation = 0.0
            for index in rng.permutation(len(examples)):
                buckets, vector, sign, old_alpha = (
                    examples[index],
                    vectors[index],
                    signs[index],
                    alphas[index],
                )
                gradient = sign * (weights.take(buckets) @ vector + bias) - 1
                if (gradient < 0 and old_alpha < cost) or (
                    gradient > 0 and old_alpha > 0
                ):
                    alphas[index] = min(
                        max(old_alpha - gradient / (vector @ vector + 1), 0), cost
                    )
                    delta = sign * (alphas[index] - old_alpha)
                    weights[buckets] += delta * vector
                    bias = bias + delta
                    max_violation = max(max_violation, abs(gradient))
            if max_violation < TOLERANCE:
                break
        return cls(ratios, weights, bias)

    @classmethod
    def from_bytes(cls, data: bytes) -> "NaiveBayesSvm":
        params = np.frombuffer(data, "<f4")
        return cls(*params[:-1].reshape(2, -1), float(params[-1]))

    def to_bytes(self) -> bytes:
        """Serialise the ratios, weights and bias as little-endian float32."""
        return (
            np.concatenate([self.ratios, self.weights, [self.bias]])
            .astype("<f4")
            .tobytes()
        )

    def margins(
        self, example_idx: np.ndarray, buckets: np.ndarray, count: int
    ) -> np.ndarray:
        """Return the signed margins of ``count`` examples, given as parallel arrays of example indices and buckets."""
        ratios = self.ratios.take(buckets)
        norms = np.sqrt(np.bincount(example_idx, ratios * ratios, count))
        dot_products = np.bincount(
            example_idx, ratios * self.weights.take(buckets), count
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def log_count_ratios(
    examples: Sequence[np.ndarray], is_positive: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in positive versus negative examples, or 0 if unseen.

    Smoothing adds two pseudo-counts, split in proportion to the class totals. Add-one smoothing would bias every rare
    bucket towards the minority class.
    """
    counts = np.zeros((2, num_buckets))
    for buckets, label in zip(examples, is_positive, strict=True):
        counts[int(label), buckets] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = (counts + 2 * totals / totals.sum()) / totals
    return np.log(frequencies[1] / frequencies[0]) * counts.any(axis=0)


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) to map margins to probabilities, and return the slope and intercept."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(MAX_EPOCHS):
        probabilities = sigmoid(coefficients @ inputs)
        hessian = inputs * probabilities * (
            1 - probabilities
        ) @ inputs.T + 0.1 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs @ (probabilities - targets))
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
