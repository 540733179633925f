"""Elias-Fano encoding: stores n sorted integers below u in about 2 + log2(u / n) bits each.

The low bits of each value are stored verbatim. The high bits are stored in unary: value i sets
bit ``high + i`` of a bit vector. Reading value i requires finding the i-th set bit (*select*),
which starts from the sampled 32-bit position of every 256th set bit and scans word by word.
"""

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_INTERVAL = 256
_HEADER = struct.Struct("<4I")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of fewer than 2^30 unsigned integers, with random access."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode ``values``, raising ``ValueError`` unless they are non-decreasing."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs ascending numbers")
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0

        lows = np.empty((count, low_bits), bool)
        for bit in range(low_bits):
            lows[:, bit] = (values >> np.uint64(bit)) & _ONE
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        highs = np.zeros(set_bits.max(initial=0) + 1, bool)
        highs[set_bits] = True
        samples = set_bits[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(
            count, low_bits, _pack_bits(lows.ravel()), _pack_bits(highs), samples
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the whole sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} numbers")
        highs = (self._select(indices) - indices).astype(np.uint64)
        word_idx, shift = np.divmod(indices * self.low_bits, 64)
        shift = shift.astype(np.uint64)
        lows = self.lows[word_idx] >> shift | self.lows[word_idx + 1] << _ONE << (
            np.uint64(63) - shift
        )
        return highs << np.uint64(self.low_bits) | lows & np.uint64(
            (1 << self.low_bits) - 1
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ``ranks``."""
        sample_idx, to_skip = np.divmod(ranks, _SAMPLE_INTERVAL)
        word_idx, shift = np.divmod(self.samples[sample_idx].astype(np.int64), 64)
        bits = (
            self.highs[word_idx] >> shift.astype(np.uint64) << shift.astype(np.uint64)
        )
        while len(pending := np.flatnonzero(np.bitwise_count(bits) <= to_skip)):
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word_idx[pending] += 1
            bits[pending] = self.highs[word_idx[pending]]

        positions = 64 * word_idx
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip[in_upper_half] -= lower_popcount[in_upper_half]
            bits[in_upper_half] >>= np.uint64(half_width)
            positions[in_upper_half] += half_width
        return positions

    def to_bytes(self) -> bytes:
        """Serialize as four 32-bit sizes, low words, high words and samples, all little-endian."""
        header = _HEADER.pack(
            self.count, self.low_bits, len(self.lows), len(self.highs)
        )
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes` from a binary stream."""
        count, low_bits, low_word_count, high_word_count = _HEADER.unpack(
            stream.read(_HEADER.size)
        )
        sample_count = -(-count // _SAMPLE_INTERVAL)
        lows = np.frombuffer(stream.read(8 * low_word_count), "<u8", low_word_count)
        highs = np.frombuffer(stream.read(8 * high_word_count), "<u8", high_word_count)
        samples = np.frombuffer(stream.read(4 * sample_count), "<u4", sample_count)
        return cls(count, low_bits, lows, highs, samples)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, with a padding word so that any read can span two words."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
