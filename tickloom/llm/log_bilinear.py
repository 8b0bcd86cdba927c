"""A log-bilinear model of the next symbol given the previous two, trained by noise-contrastive estimation (NCE).

The model and its training are from Mnih and Teh, "A Fast and Simple Algorithm for Training Neural
Probabilistic Language Models" (ICML 2012). Each context embedding is multiplied by the matrix for its position, and
the sum predicts the next symbol's embedding. A symbol's score is its bias plus its dot product with that prediction.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

CONTEXT_SIZE = 2

# Small groups of tokens share noise samples, so the noise terms can be computed as matrix products.
_GROUP_TOKENS = 32
_NOISE_SAMPLES = 16
_STEP_TOKENS = 2048
_LEARNING_RATE = 0.3
# The initial sum of squared gradients keeps updates small for symbols seen only once or twice.
_ADAGRAD_INITIAL_ACCUMULATOR = 10.0


@dataclass(frozen=True)
class LogBilinear:
    """
    Attributes:
        prior: each symbol's unigram probability. Used as the noise distribution, and its logarithm as the bias.
        parameters: the stacked context embeddings, target embeddings and position matrices.
    """

    prior: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, prior: np.ndarray, dimensions: int, seed: int) -> Self:
        """Initialize a model that predicts the prior in every context."""
        contexts = np.random.default_rng(seed).normal(0, 0.1, (len(prior), dimensions))
        parts = [
            contexts,
            np.zeros_like(contexts),
            *[np.eye(dimensions)] * CONTEXT_SIZE,
        ]
        return cls(prior, np.concatenate(parts, dtype=np.float32))

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        contexts, targets, positions = np.split(
            self.parameters, [len(self.prior), 2 * len(self.prior)]
        )
        return (
            contexts,
            targets,
            positions.reshape(CONTEXT_SIZE, -1, positions.shape[1]),
        )

    def log_normalisers(self) -> np.ndarray:
        """Compute the log of the softmax denominator for every pair of context symbols.

        Since exp(a + b) = exp(a) * exp(b), one matrix product of the two per-position tables gives them all.
        """
        contexts, targets, positions = (
            part.astype(np.float64) for part in self.parts()
        )
        lag1, lag2 = (np.exp(contexts @ position @ targets.T) for position in positions)
        lag1 *= self.prior
        return np.log(lag1 @ lag2.T).astype(np.float32)

    def log_probabilities(
        self, history: np.ndarray, symbols: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the normalised ln P(symbol | history). ``history`` has one row per position, most recent first."""
        contexts, targets, positions = self.parts()
        scores = np.einsum(
            "td,td->t",
            _predict(contexts @ positions, history),
            targets.take(symbols, axis=0),
        )
        return np.log(self.prior[symbols]) + scores - log_normalisers[*history]

    def nce_gradient(
        self, history: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss. ``noise`` has one row of samples per equal-sized group of ``symbols``."""
        contexts, targets, positions = self.parts()
        num_groups, num_samples = noise.shape
        predicted = _predict(contexts @ positions, history)
        grouped = predicted.reshape(num_groups, -1, predicted.shape[1])
        true_vectors = targets.take(symbols, axis=0)
        noise_vectors = targets.take(noise, axis=0)
        # The bias cancels against the noise probability, which leaves only the number of samples.
        true_error = (
            _nce_data_probability(
                np.einsum("td,td->t", predicted, true_vectors), num_samples
            )[:, None]
            - 1
        )
        noise_error = _nce_data_probability(
            grouped @ noise_vectors.transpose(0, 2, 1), num_samples
        )

        grad_predicted = true_error * true_vectors + (
            noise_error @ noise_vectors
        ).reshape(predicted.shape)
        grad_projected = np.stack(
            [_sum_by_symbol(row, grad_predicted, len(contexts)) for row in history]
        )
        grad_targets = _sum_by_symbol(symbols, true_error * predicted, len(targets))
        grad_targets += _sum_by_symbol(
            noise, noise_error.transpose(0, 2, 1) @ grouped, len(targets)
        )
        grad_contexts = (grad_projected @ positions.transpose(0, 2, 1)).sum(axis=0)
        return np.concatenate(
            [grad_contexts, grad_targets, *(contexts.T @ grad_projected)]
        )


class NceTrainer:
    """Trains a copy of a model with minibatch AdaGrad."""

    def __init__(self, model: LogBilinear, seed: list[int]):
        self.model = LogBilinear(model.prior, model.parameters.copy())
        self.tokens = 0
        self._random = np.random.default_rng(seed)
        self._squares = np.full_like(model.parameters, _ADAGRAD_INITIAL_ACCUMULATOR)

    def learn(self, history: np.ndarray, symbols: np.ndarray) -> None:
        """Run one training pass over the tokens in random order. A few are repeated to pad the last group."""
        num_groups = -(-len(symbols) // _GROUP_TOKENS)
        order = np.resize(
            self._random.permutation(len(symbols)), (num_groups, _GROUP_TOKENS)
        )
        noise_counts = self._random.multinomial(
            num_groups * _NOISE_SAMPLES, self.model.prior
        )
        noise = self._random.permutation(
            np.repeat(np.arange(len(noise_counts)), noise_counts)
        ).reshape(num_groups, -1)
        num_steps = -(-len(symbols) // _STEP_TOKENS)
        for batch_indices, batch_noise in zip(
            np.array_split(order, num_steps), np.array_split(noise, num_steps)
        ):
            gradient = self.model.nce_gradient(
                history[:, batch_indices.ravel()],
                symbols[batch_indices.ravel()],
                batch_noise,
            )
            self._squares += gradient**2
            self.model.parameters[:] -= (
                _LEARNING_RATE * gradient / np.sqrt(self._squares)
            )
        self.tokens += len(symbols)


def _predict(projected: np.ndarray, history: np.ndarray) -> np.ndarray:
    lag1, lag2 = (table.take(row, axis=0) for table, row in zip(projected, history))
    return lag1 + lag2


def _nce_data_probability(scores: np.ndarray, num_samples: int) -> np.ndarray:
    return 1 / (1 + num_samples * np.exp(-scores))


def _sum_by_symbol(
    symbols: np.ndarray, vectors: np.ndarray, num_symbols: int
) -> np.ndarray:
    dimensions = vectors.shape[-1]
    sums = np.zeros(num_symbols * dimensions, vectors.dtype)
    np.add.at(
        sums,
        (symbols.reshape(-1, 1) * dimensions + np.arange(dimensions)).ravel(),
        vectors.ravel(),
    )
    return sums.reshape(num_symbols, dimensions)
