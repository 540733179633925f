"""A hashed maximum-entropy model for next-symbol prediction, with a hierarchical softmax.

Symbols are the leaves of a class tree. A symbol's probability is the product of one small softmax
per level: its class, its subclass within that class, and so on. Each softmax combines a frequency
prior with one weight row per context feature. Rows are indexed by feature hashing, so the model
has a fixed size (Mikolov et al., "Strategies for training large scale neural network language
models", 2011; Goodman, "Classes for fast maximum entropy training", 2001).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np

from rxsieve.llm.arrays import HASH_MULTIPLIER, mix64, segment_ids

_WIDTH_BITS = 4
WIDTH = 1 << _WIDTH_BITS
LEVELS = 3
SYMBOLS = WIDTH**LEVELS
# Lookback distances per feature: a bigram, a trigram, and a skip-gram that omits the last token.
FEATURES = ((1,), (1, 2), (2,))

_TABLE_BITS = 14
_MINI_BATCH = 2048
_MAX_LOGIT = 25
# Pseudo-count added to each row's update count to damp its first gradient steps.
_PRIOR_COUNT = 16
_ROW_DTYPE = np.dtype((np.void, 4 * WIDTH))

ROWS = LEVELS * len(FEATURES) << _TABLE_BITS


def context_hashes(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a context hash per feature and token. Contexts never cross text boundaries."""
    positions = np.arange(len(symbols)) - offsets[segment_ids(offsets)]
    hashes = np.zeros((len(FEATURES), len(symbols)), np.int64)
    for feature, distances in zip(hashes, FEATURES):
        for distance in distances:
            feature *= SYMBOLS + 1
            feature += np.where(
                positions >= distance, np.roll(symbols, distance), SYMBOLS
            )
    return mix64(hashes.view(np.uint64) + np.uint64(1))


@dataclass(frozen=True)
class MaxEntModel:
    """Per-level class ``priors``, hashed ``weights`` and per-row update counts (``uses``)."""

    priors: tuple[np.ndarray, ...]
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray) -> "MaxEntModel":
        """Create a unigram model with probabilities proportional to ``frequencies``."""
        priors = []
        for level in range(LEVELS):
            child_counts = frequencies.reshape(WIDTH**level, WIDTH, -1).sum(axis=2)
            probs = child_counts / np.maximum(
                child_counts.sum(axis=1, keepdims=True), 1
            )
            priors.append(probs.astype(np.float32))
        return cls(
            tuple(priors),
            np.zeros((ROWS, WIDTH), np.float32),
            np.zeros(ROWS, np.float32),
        )

    def copy(self) -> "MaxEntModel":
        """Return a copy that can be trained without mutating this model."""
        # ``np.add.at`` is ten times slower with the dtype object of an unpickled array.
        return MaxEntModel(
            self.priors, self.weights.copy(), self.uses.view(np.float32).copy()
        )

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes each symbol's log10 probability given its context."""
        # Multiplying precomputed exponentials is far cheaper than exponentiating per token.
        exp_weights = np.exp(np.clip(self.weights, -_MAX_LOGIT, _MAX_LOGIT))

        def log10_probabilities(
            contexts: np.ndarray, symbols: np.ndarray
        ) -> np.ndarray:
            probabilities = np.ones(len(symbols))
            for level, start in product(
                range(LEVELS), range(0, len(symbols), _MINI_BATCH)
            ):
                batch = slice(start, start + _MINI_BATCH)
                features, scores, targets = self._choices(
                    level, contexts[:, batch], symbols[batch]
                )
                for rows in features:
                    scores *= exp_weights.take(rows, axis=0)
                probabilities[batch] *= scores.take(targets)
                probabilities[batch] /= np.einsum("ij->i", scores)
            return np.log10(probabilities)

        return log10_probabilities

    def learn(self, contexts: np.ndarray, symbols: np.ndarray, rate: float) -> None:
        """Run one epoch of gradient ascent, scaling each row's step by 1 / sqrt(update count)."""
        stride = -(-len(symbols) // _MINI_BATCH)
        # Strided sampling mixes tokens from different texts in each mini-batch.
        batches = [
            (contexts[:, i::stride].copy(), symbols[i::stride].copy())
            for i in range(stride)
        ]
        last_writer = np.empty(ROWS, np.int16)
        # Levels share no weights, and training one at a time keeps its weights in the CPU cache.
        for level, batch in product(range(LEVELS), batches):
            features, error, targets = self._choices(level, *batch)
            weights = [self.weights.take(rows, axis=0) for rows in features]
            logits = reduce(np.add, weights).clip(-_MAX_LOGIT, _MAX_LOGIT)
            error *= np.exp(logits, out=logits)
            error *= 1 / np.einsum("ij->i", error)[:, None]
            error.ravel()[targets] -= 1
            for rows, current in zip(features, weights):
                np.add.at(self.uses, rows, np.float32(1))
                steps = np.float32(-rate) / np.sqrt(self.uses.take(rows) + _PRIOR_COUNT)
                self._add(
                    rows,
                    current,
                    np.multiply(error, steps[:, None], out=logits),
                    last_writer,
                )

    def _add(
        self,
        rows: np.ndarray,
        current: np.ndarray,
        updates: np.ndarray,
        last_writer: np.ndarray,
    ) -> None:
        """Scatter-add ``updates`` to the weight ``rows``, whose existing values are ``current``.

        Whole rows are written back, so the last write wins when ``rows`` contains duplicates. Only
        the overwritten updates need the slow element-wise ``np.add.at``.
        """
        current += updates
        self.weights.view(_ROW_DTYPE).put(rows, current.view(_ROW_DTYPE))
        token_indices = np.arange(len(rows), dtype=last_writer.dtype)
        last_writer.put(rows, token_indices)
        overwritten = np.flatnonzero(last_writer.take(rows) != token_indices)
        # View the floats as complex numbers to update two weights per operation.
        pairs = updates.take(overwritten, axis=0).view(np.complex64)
        pair_indices = rows[overwritten] * (WIDTH // 2) + np.arange(WIDTH // 2)[:, None]
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            pair_indices.T.ravel(),
            pairs.ravel(),
        )

    def _choices(
        self, level: int, contexts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return weight row indices per feature, and each token's priors and flat target index."""
        nodes = symbols >> _WIDTH_BITS * (LEVELS - 1 - level)
        parents = nodes >> _WIDTH_BITS
        children = nodes & WIDTH - 1
        hashed = (contexts + parents.astype(np.uint64)) * HASH_MULTIPLIER >> np.uint64(
            64 - _TABLE_BITS
        )
        tables = level * len(FEATURES) + np.arange(len(FEATURES))
        features = hashed.view(np.int64) + (tables[:, None] << _TABLE_BITS)
        priors = self.priors[level].take(parents, axis=0)
        return features, priors, np.arange(len(symbols)) * WIDTH + children
