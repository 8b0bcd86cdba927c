"""Logistic regression on hashed binary features, trained online with FTRL-Proximal.

The update rule is from McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
"""

from dataclasses import dataclass

import numpy as np

_SLOT_DTYPE = np.dtype([("feature", np.uint64), ("z", np.float32), ("n", np.float32)])


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters.

    Attributes:
        alpha, beta: the per-coordinate learning rate is alpha / (beta + sqrt(n)), where n is the sum of
            squared gradients.
        l1, l1_growth: the per-coordinate L1 penalty is l1 + l1_growth * sqrt(n). Pure-noise gradients sum to about
            sqrt(n), so the second term also keeps the weights of frequent but uninformative features at zero.
        prior: the predicted probability before any training.
        table_bits: the hash table holds at most 2 ** table_bits features.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l1_growth: float = 2.0
    l2: float = 0.0
    prior: float = 0.1
    table_bits: int = 22

    @property
    def first_intercept(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -margin))


class FtrlLearner:
    """An online learner backed by a fixed-size hash table.

    Each slot stores its feature's hash, so a benign feature never inherits the weight of a colliding one.
    On a collision, the new feature evicts the stored one if its gradient exceeds the accumulated ``z`` in magnitude.
    """

    def __init__(self, settings: FtrlSettings):
        self._settings = settings
        self._table = np.zeros(1 << settings.table_bits, _SLOT_DTYPE)
        self._intercept_n = 0.0
        self.intercept = settings.first_intercept

    def learn(self, features: np.ndarray, label: int) -> None:
        """Update the model with one example. ``features`` must be distinct."""
        slot_indices = (features & np.uint64(len(self._table) - 1)).view(np.int64)
        slots = self._table.take(slot_indices)
        is_match = slots["feature"] == features
        z = slots["z"] * is_match
        n = slots["n"] * is_match
        weights = self._weights(z, n)
        gradient = float(sigmoid(self.intercept + weights.sum()) - label)

        update_indices = np.flatnonzero(is_match | (np.abs(slots["z"]) < abs(gradient)))
        slots["feature"] = features
        slots["n"] = n + gradient**2
        slots["z"] = (
            z
            + gradient
            - (np.sqrt(slots["n"]) - np.sqrt(n)) / self._settings.alpha * weights
        )
        self._table.put(slot_indices[update_indices], slots.take(update_indices))
        # The intercept is unregularised, so the update reduces to gradient descent with a per-coordinate rate.
        self._intercept_n += gradient**2
        self.intercept -= gradient / (self._settings.beta + self._intercept_n**0.5)

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the features with non-zero weights, in ascending order, and their weights."""
        nonzero_slots = np.sort(
            self._table[np.abs(self._table["z"]) > self._penalty(self._table["n"])],
            order="feature",
        )
        return nonzero_slots["feature"].copy(), self._weights(
            nonzero_slots["z"], nonzero_slots["n"]
        )

    def _penalty(self, n: np.ndarray) -> np.ndarray:
        return self._settings.l1 + self._settings.l1_growth * np.sqrt(n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        settings = self._settings
        excess = np.maximum(np.abs(z) - self._penalty(n), 0)
        return -np.copysign(excess, z) / (
            (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        )
