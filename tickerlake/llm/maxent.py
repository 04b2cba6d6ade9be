"""A maximum-entropy model for next-symbol prediction, with hashed features and a class-factored softmax.

A symbol ID is split into `NUM_LEVELS` digits: its class, its subclass and its index in the subclass. Each digit has
its own softmax, so a prediction computes 48 outputs rather than 4,096. The logits are the log priors from the corpus
plus one weight row per context feature, selected by hashing the feature and the preceding digits.
See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for
Training Large Scale Neural Network Language Models" (2011).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tickerlake.llm.arrays import HASH_MULTIPLIER, rolling_hashes

_DIGIT_BITS = 4
BRANCHING_FACTOR = 1 << _DIGIT_BITS
NUM_LEVELS = 3
NUM_SYMBOLS = BRANCHING_FACTOR**NUM_LEVELS
# Context lags for each feature: a bigram, a trigram, and skip-bigrams with gaps of one and two tokens.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

# Maps (concatenated symbols, text offsets) to per-symbol probabilities.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]

_BATCH_SIZE = 4_096
# A row's step size decays with the square root of its visit count plus this pseudocount.
_PRIOR_VISITS = 25
_MAX_VISITS = 1 << 30


@dataclass
class MaxEnt:
    """Maximum-entropy model parameters. `visits` counts how often each row of `weights` was used in training."""

    log_shares: list[np.ndarray]
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> Self:
        """Create a model that predicts each symbol in proportion to its mass, regardless of context."""
        padded = np.pad(
            masses.astype(float), (0, NUM_SYMBOLS - len(masses)), constant_values=1e-12
        )
        level_masses = [
            padded.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1).sum(axis=2)
            for level in range(NUM_LEVELS)
        ]
        log_priors = [
            np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)
            for mass in level_masses
        ]
        num_rows = len(FEATURE_TEMPLATES) << hash_bits
        return cls(
            log_priors,
            np.zeros((num_rows, BRANCHING_FACTOR), np.float32),
            np.zeros(num_rows, np.int64),
        )

    def copy(self) -> Self:
        """Return a task-local copy for training. NumPy's scatter-add is many times slower on unpickled arrays."""
        visits = np.minimum(self.visits, _MAX_VISITS).astype(np.uint32)
        return type(self)(self.log_shares, _align_to_cache_lines(self.weights), visits)

    def scorer(self) -> Scorer:
        """Return a function that computes each symbol's probability given the preceding symbols in its text.

        The current weights are exponentiated once up front, and the function multiplies the results.
        """
        exp_weights = _align_to_cache_lines(np.exp(self.weights))
        priors = list(map(np.exp, self.log_shares))

        def predict_proba(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            probs = np.ones(len(symbols))
            for batch, level, parents, digits, rows in self._decisions(
                self._features(symbols, offsets), symbols
            ):
                scores = priors[level].take(parents, axis=0)
                for template_rows in rows:
                    scores *= exp_weights.take(template_rows, axis=0)
                probs[batch] *= scores.take(
                    np.arange(0, scores.size, BRANCHING_FACTOR) + digits
                ) / np.einsum("ij->i", scores)
            return probs

        return predict_proba

    def train(
        self, symbols: np.ndarray, offsets: np.ndarray, learning_rate: float
    ) -> None:
        """Run one pass of stochastic gradient ascent over the symbols in shuffled mini-batches.

        The gradient is observed minus expected counts. When a batch hits a row several times, its expected counts are
        estimated by scaling up one hit. This is unbiased in a shuffled batch and avoids a scatter-add of whole rows.
        """
        order = np.random.default_rng(len(symbols)).permutation(len(symbols))
        features = self._features(symbols, offsets).take(order, axis=1)
        row_dtype = np.dtype((np.void, self.weights.strides[0]))
        for _, level, parents, digits, rows in self._decisions(
            features, symbols[order]
        ):
            hits, steps = self._visit(rows, learning_rate)
            weights = self.weights.take(rows, axis=0)
            scores = self.log_shares[level].take(parents, axis=0)
            for template_weights in weights:
                scores += template_weights
            np.exp(scores, out=scores)
            scales = steps * hits / np.einsum("ij->i", scores)
            for template_rows, template_weights, step, scale in zip(
                rows, weights, steps, scales, strict=True
            ):
                template_weights -= scale[:, None] * scores
                self.weights.view(row_dtype).put(
                    template_rows, template_weights.view(row_dtype)
                )
                np.add.at(
                    self.weights.ravel(), (template_rows << _DIGIT_BITS) + digits, step
                )

    def _visit(
        self, rows: np.ndarray, learning_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Increment the visit counts, and return each row's hit count in this batch and its step size."""
        previous_visits = self.visits.take(rows)
        np.add.at(self.visits, rows.ravel(), self.visits.dtype.type(1))
        visits = self.visits.take(rows)
        hits = (visits - previous_visits).astype(np.float32)
        return hits, np.minimum(
            learning_rate / np.sqrt(visits.astype(np.float32) + _PRIOR_VISITS), 1 / hits
        )

    def _decisions(self, features: np.ndarray, symbols: np.ndarray) -> Iterator[tuple]:
        """Yield (batch slice, level, parent node IDs, target digits, weight rows per template) per batch and level."""
        parent_rows = self._row_of(
            np.arange(NUM_SYMBOLS, (NUM_LEVELS + 1) * NUM_SYMBOLS, dtype=np.uint64)
            * HASH_MULTIPLIER
        )
        for start in range(0, len(symbols), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            for level, level_rows in enumerate(
                parent_rows.reshape(NUM_LEVELS, NUM_SYMBOLS)
            ):
                prefixes = symbols[batch] >> _DIGIT_BITS * (NUM_LEVELS - level - 1)
                parents = prefixes >> _DIGIT_BITS
                yield batch, level, parents, prefixes & BRANCHING_FACTOR - 1, features[
                    :, batch
                ] ^ level_rows.take(parents)

    def _features(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each position's context to a row index per template. Texts are left-padded with a start symbol."""
        positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        features = np.empty((len(FEATURE_TEMPLATES), len(symbols)), np.int64)
        for i, lags in enumerate(FEATURE_TEMPLATES):
            features[i] = i * len(self.weights) // len(FEATURE_TEMPLATES)
            for lag in lags:
                hashes = rolling_hashes(
                    np.arange(NUM_SYMBOLS + 2) + lag * 2 * NUM_SYMBOLS, 2
                )
                features[i] ^= self._row_of(hashes)[
                    np.where(positions >= lag, np.roll(symbols, lag), NUM_SYMBOLS)
                ]
        return features

    def _row_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to row indices within one template, using their high bits."""
        return (
            hashes
            >> np.uint64(
                65 - (len(self.weights) // len(FEATURE_TEMPLATES)).bit_length()
            )
        ).view(np.int64)


def _align_to_cache_lines(rows: np.ndarray) -> np.ndarray:
    """Return a copy aligned so that each row occupies exactly one CPU cache line."""
    buffer = np.empty(rows.size + BRANCHING_FACTOR, np.float32)
    start = -buffer.ctypes.data % rows.strides[0] // buffer.itemsize
    aligned = buffer[start : start + rows.size].reshape(rows.shape)
    aligned[:] = rows
    return aligned
