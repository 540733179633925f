"""Suffix sorting for repetitive texts using prefix-free parsing.

A rolling hash selects short trigger strings. A phrase extends from one trigger through the next,
so identical passages parse into identical phrases, and no phrase suffix longer than a trigger is a
prefix of another. Two text suffixes can therefore be compared by their phrase suffixes, with ties
broken by the phrase sequences that follow (Boucher et al., "Prefix-free parsing for building big
BWTs", 2019). Only the dictionary of distinct phrases and the short phrase sequence need a full
suffix sort.
"""

from dataclasses import dataclass

import numpy as np

from rxsieve.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    segment_ids,
    pack,
    range_minima,
    concat_ranges,
    run_start_mask,
    stable_argsort,
    unpack,
)

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_INVERSE_HASH_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
_MAX_TRIGGER_BYTES = 10
_PHRASES_PER_WINDOW = 12


class RollingHash:
    """A polynomial rolling hash that hashes any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        powers = np.cumprod(np.full(len(data), HASH_MULTIPLIER))
        np.cumsum(_BYTE_HASHES.take(data) * powers, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.full(len(data) + 1, _INVERSE_HASH_MULTIPLIER)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of ``data[start:end]`` for each (start, end) pair."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` bytes."""
        return self.between(slice(-width), slice(width, None))


@dataclass(frozen=True)
class Parse:
    """Phrase boundaries for a batch of texts. Adjacent phrases in a text overlap by one trigger."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    between_triggers: np.ndarray

    @classmethod
    def of(cls, hashes: RollingHash, offsets: np.ndarray, window_size: int) -> "Parse":
        """Parse texts into phrases, targeting about a dozen per ``window_size`` bytes."""
        width = min(_MAX_TRIGGER_BYTES, 1 + window_size // 8)
        spacing = max(2, window_size // _PHRASES_PER_WINDOW)
        triggers = np.flatnonzero(
            hashes.sliding(width) < np.uint64((1 << 64) // spacing)
        )
        text_ends = offsets[np.searchsorted(offsets, triggers, "right")]
        is_trigger = np.zeros(offsets[-1] + 1, bool)
        is_trigger[triggers[triggers + width <= text_ends]] = True

        is_start = is_trigger.copy()
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        per_text = np.searchsorted(bounds, offsets)
        is_last = np.zeros(len(bounds), bool)
        is_last[per_text] = True
        starts, is_last = bounds[:-1], is_last[1:]
        return cls(
            starts,
            bounds[1:] + width * ~is_last,
            per_text,
            is_trigger[starts] & ~is_last,
        )


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start offset of every ``window_size``-byte window that fits within one text."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def rank_suffixes(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Compute each suffix's rank in the generalised suffix array by prefix doubling.

    Suffixes stop at sequence boundaries. Suffixes whose first ``depth`` symbols match share the
    minimum rank of their group. Each iteration sorts only the suffixes that are still tied.
    """
    count = len(symbols)
    tied = positions = np.arange(count)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - positions

    def extend_keys(ranks: np.ndarray, step: int, base: int) -> np.ndarray:
        return ranks[tied] * base + ranks.take(tied + step, mode="clip") * (
            suffix_lengths[tied] > step
        )

    # Packed symbols can stand in for ranks while they fit in one integer, which avoids sorting.
    keys, prefix_len = symbols.astype(np.int64) + 1, 1
    while 2 * prefix_len <= depth and (base := int(keys.max(initial=1)) + 1) < 1 << 20:
        keys = extend_keys(keys, prefix_len, base)
        prefix_len = 2 * prefix_len

    ranks = np.empty(count, np.int64)
    while len(tied):
        order = stable_argsort(keys)
        tied, is_run_start = tied[order], run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(positions * is_run_start) + 1
        if prefix_len == depth:
            break
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True)) & (
            suffix_lengths[tied] >= prefix_len
        )
        tied, positions = tied[still_tied], positions[still_tied]
        step = min(prefix_len, depth - prefix_len)
        keys = extend_keys(ranks, step, count + 1)
        prefix_len = prefix_len + step
    return ranks - 1


def sort_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of at least ``window_size`` bytes by their first ``window_size`` bytes.

    Returns the sorted start offsets and a mask of the windows that equal their predecessor.
    """
    parse = Parse.of(RollingHash(data), offsets, window_size)
    sizes = parse.ends - parse.starts
    phrases = pack(
        data[concat_ranges(parse.starts, sizes)], lengths_to_offsets(sizes)
    ).dictionary_encode()
    dictionary_bytes, entry_offsets = unpack(phrases.dictionary)
    dictionary_starts = entry_offsets[phrases.indices.to_numpy()]
    dictionary_ranks = rank_suffixes(dictionary_bytes, entry_offsets, window_size)

    parse_order = stable_argsort(
        rank_suffixes(dictionary_ranks[dictionary_starts], parse.per_text, window_size)
    )
    parse_ranks = np.zeros(len(parse_order) + 1, np.int64)
    parse_ranks[parse_order] = np.arange(len(parse_order))
    text_ends = offsets[segment_ids(parse.per_text) + 1]
    max_lengths = np.minimum(text_ends - parse.starts, window_size)
    lcp = _adjacent_lcp_lengths(
        data, parse.starts[parse_order], max_lengths[parse_order]
    )

    starts = window_starts(offsets, window_size)
    phrase_idx = segment_ids(np.append(parse.starts, len(data)))[starts]
    suffix_ranks = dictionary_ranks[
        (dictionary_starts - parse.starts)[phrase_idx] + starts
    ]
    order = stable_argsort(
        suffix_ranks * len(parse_ranks) + parse_ranks[phrase_idx + 1]
    )
    starts = starts[order]
    phrase_idx = phrase_idx[order]
    matches_prev = ~run_start_mask(suffix_ranks[order])

    # If matching phrase suffixes are shorter than the window, the following bytes must match too.
    partial_matches = np.flatnonzero(
        matches_prev & (parse.ends[phrase_idx] - starts < window_size)
    )
    left_successor = phrase_idx[partial_matches - 1] + 1
    right_successor = phrase_idx[partial_matches] + 1
    required_lcp = starts[partial_matches] + window_size - parse.starts[right_successor]
    successor_lcp = range_minima(
        lcp, parse_ranks[left_successor], parse_ranks[right_successor]
    )
    matches_prev[partial_matches] = successor_lcp >= required_lcp
    return starts, matches_prev


def _adjacent_lcp_lengths(
    data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes.

    Each result is capped at the smaller of the pair's ``max_lengths``.
    """
    words = sliding_uint64_view(data)
    limits = np.minimum(max_lengths[:-1], max_lengths[1:])
    lcp = np.zeros(len(limits), np.int64)
    active = np.arange(len(limits))
    while len(active):
        prefix_len = lcp[active]
        difference = (
            words[starts[active] + prefix_len] ^ words[starts[active + 1] + prefix_len]
        )
        prefix_len += np.bitwise_count(~difference & difference - np.uint64(1)) // 8
        lcp[active] = prefix_len
        active = active[(difference == 0) & (prefix_len < limits[active])]
    return np.minimum(lcp, limits)
