"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

An n-gram is a row of code points. Its probability is its discounted relative frequency in its
context, plus the backoff weight times the probability of the n-gram without its first character.
Lower orders use continuation counts: the number of distinct characters seen before the n-gram
(Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rxsieve.llm.arrays import HASH_MULTIPLIER

# Approximate number of Unicode letters, over which the mass for unseen characters is distributed.
ALPHABET_SIZE = 1 << 17
_FALLBACK_DISCOUNT = 0.75


def gram_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row, seeded with the n-gram length."""
    hashes = np.full(len(ngrams), ngrams.shape[1] << 32, np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class SortedHashArray:
    """A map from hashes to floats that uses 12 bytes per entry."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, chunks: Sequence[tuple[np.ndarray, np.ndarray]]) -> "SortedHashArray":
        """Build a map by concatenating and sorting ``(hashes, values)`` chunks."""
        hashes, values = map(np.concatenate, zip(*chunks))
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up ``hashes`` by binary search, which is fastest if they are also sorted."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(
            self.hashes[indices] == hashes, self.values[indices], np.float32(default)
        )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``freed``)."""

    shares: SortedHashArray
    freed: SortedHashArray

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate all orders from a non-empty array of distinct highest-order n-grams."""
        discounted_probs, backoff_weights = [], []
        while ngrams.shape[1]:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _FALLBACK_DISCOUNT
            contexts, context_ids = np.unique(
                gram_hashes(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs.append(
                (gram_hashes(ngrams), (counts - discount) / totals[context_ids])
            )
            backoff_weights.append(
                (contexts, discount * np.bincount(context_ids) / totals)
            )

            suffix_hashes = gram_hashes(ngrams[:, 1:])
            _, first_idx, counts = np.unique(
                suffix_hashes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(
            SortedHashArray.of(discounted_probs), SortedHashArray.of(backoff_weights)
        )


class GramBatch:
    """A batch of n-grams, hashed and sorted once for lookup in multiple models."""

    def __init__(self, ngrams: np.ndarray):
        self._orders = [
            [
                np.unique(gram_hashes(part), return_inverse=True)
                for part in (suffix, suffix[:, :-1])
            ]
            for suffix in (
                ngrams[:, -order:] for order in range(1, ngrams.shape[1] + 1)
            )
        ]

    def probabilities(self, model: CharacterModel) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probability = np.float64(1 / ALPHABET_SIZE)
        for (ngrams, ngram_ids), (contexts, context_ids) in self._orders:
            backoff_prob = model.freed.get(contexts, 1)[context_ids] * probability
            probability = model.shares.get(ngrams, 0)[ngram_ids] + backoff_prob
        return probability
