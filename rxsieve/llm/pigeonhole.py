"""Hamming-distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of at least -1, with the thresholds
summing to ``max_distance - m + 1``. Two fingerprints within ``max_distance`` are then within the
threshold in at least one partition (Qin et al., "GPH: similarity search in Hamming space", 2018).
Any such allocation finds every pair, so each fingerprint uses the one with the fewest expected
candidates. In particular, it can skip a partition in which its value is a hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsieve.llm.arrays import lengths_to_offsets
from rxsieve.llm.tasks import Batches, sum_over_batches, map_batches
from rxsieve.scaling.hot_keys import find_hot_keys
from rxsieve.scaling.joins import salted_join

BITS = 64

_HISTOGRAM_BITS = 16
_PROBES_PER_BATCH = 1 << 18


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    as_bytes = fingerprints.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, BITS)


def partition_bits(
    cooccurrence: np.ndarray, count: int, num_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into evenly sized partitions.

    ``cooccurrence[i, j]`` is the number of fingerprints, out of ``count``, with bits i and j set.
    """
    means = cooccurrence.diagonal() / count
    std = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence / count - np.outer(means, means)) / np.outer(
        std, std
    )
    np.fill_diagonal(correlation, 0)

    remaining, groups = list(range(BITS)), []
    for size in map(len, np.array_split(remaining, num_partitions)):
        group = [
            remaining.pop(
                correlation[np.ix_(remaining, remaining)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                remaining.pop(
                    correlation[np.ix_(remaining, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost valid thresholds by dynamic programming over partitions.

    ``costs[partition, fingerprint, threshold + 1]`` covers thresholds up to the maximum distance.
    Returns ``thresholds[partition, fingerprint]``.
    """
    num_partitions, count, num_thresholds = costs.shape
    min_costs = costs[0]
    allocations = np.zeros(costs.shape, np.int64)
    allocations[0] = np.arange(num_thresholds)
    for partition in range(1, num_partitions):
        prev_costs = min_costs
        min_costs = np.empty_like(min_costs)
        for budget in range(num_thresholds):
            totals = costs[partition, :, : budget + 1] + prev_costs[:, budget::-1]
            allocations[partition, :, budget] = totals.argmin(axis=1)
            min_costs[:, budget] = totals.min(axis=1)

    thresholds = np.empty((num_partitions, count), np.int64)
    budgets = np.full(count, num_thresholds - 1)
    for partition in reversed(range(num_partitions)):
        thresholds[partition] = allocations[partition, np.arange(count), budgets] - 1
        budgets -= thresholds[partition] + 1
    return thresholds


def _mask(bits) -> int:
    """Return a signed 64-bit mask with only ``bits`` set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _chunks(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _chunk_values(matrix: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return matrix[:, chunk] @ (1 << np.arange(len(chunk)))


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with histograms of their values across all fingerprints.

    For each chunk of the bits, ``nearby[value, d]`` is the fraction of fingerprints at Hamming
    distance d from ``value``.
    """

    bits: list[int]
    nearby: list[np.ndarray]

    def costs(self, matrix: np.ndarray, count: int) -> np.ndarray:
        """Estimate probes plus candidates for each threshold, assuming independent chunks."""
        num_bins = self.nearby[0].shape[1]
        probs = np.zeros((len(matrix), num_bins))
        probs[:, 0] = 1
        for chunk, histogram in zip(_chunks(self.bits), self.nearby):
            chunk_probs = histogram[_chunk_values(matrix, chunk)]
            convolved = [
                np.sum(probs[:, : d + 1] * chunk_probs[:, d::-1], 1)
                for d in range(num_bins)
            ]
            probs = np.column_stack(convolved)
        probe_counts = [float(math.comb(len(self.bits), d)) for d in range(num_bins)]
        return np.pad(np.cumsum(count * probs + probe_counts, axis=1), ((0, 0), (1, 0)))

    def probes(
        self, fingerprints: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches pairing each fingerprint with every probe value within its threshold."""
        for distance in range(min(thresholds.max(), len(self.bits)) + 1):
            flips = np.array(
                [_mask(subset) for subset in combinations(self.bits, distance)]
            )
            queries = fingerprints[thresholds >= distance]
            for batch in np.array_split(
                queries, 1 + len(queries) * len(flips) // _PROBES_PER_BATCH
            ):
                values = (batch[:, None] & _mask(self.bits)) ^ flips
                yield np.repeat(batch, len(flips)), values.ravel()


def plan_partitions(
    fingerprints: DataFrame, count: int, max_distance: int
) -> list[BitPartition]:
    """Partition the bits by correlation across ``fingerprints`` and build distance histograms.

    Partitions of about log2(count) bits produce few false positives per bucket, so larger tables
    get fewer, wider partitions.
    """

    def count_pairs(batch: pa.RecordBatch) -> np.ndarray:
        matrix = bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
        return (matrix.T @ matrix).astype(np.int64).ravel()

    cooccurrence = sum_over_batches(fingerprints, count_pairs, BITS * BITS).reshape(
        BITS, BITS
    )
    num_partitions = min(max(2, BITS // count.bit_length()), max_distance + 1)
    groups = partition_bits(cooccurrence, count, num_partitions)
    chunks = [chunk for group in groups for chunk in _chunks(group)]

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        matrix = bit_matrix(batch["fingerprint"].to_numpy())
        return np.concatenate(
            [
                np.bincount(_chunk_values(matrix, chunk), minlength=1 << len(chunk))
                for chunk in chunks
            ]
        )

    offsets = lengths_to_offsets([1 << len(chunk) for chunk in chunks])
    probs = iter(
        np.split(
            sum_over_batches(fingerprints, count_values, offsets[-1]) / count,
            offsets[1:-1],
        )
    )
    return [
        BitPartition(
            group,
            [_distance_histogram(next(probs), max_distance) for _ in _chunks(group)],
        )
        for group in groups
    ]


def _distance_histogram(probs: np.ndarray, max_distance: int) -> np.ndarray:
    histogram = np.zeros((len(probs), max_distance + 1), np.float32)
    histogram[:, 0] = probs
    for bit in range(len(probs).bit_length() - 1):
        histogram[:, 1:] += histogram[np.arange(len(probs)) ^ 1 << bit, :-1]
    return histogram


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs ``fingerprint`` > ``neighbour`` within Hamming distance ``max_distance``.

    The ``fingerprint`` column must contain distinct non-null longs. The input is scanned several
    times, so it should be materialised. Because it is deduplicated, each fingerprint has a bounded
    number of matches, regardless of how many documents share it.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    count = max(1, fingerprints.count())
    partitions = plan_partitions(fingerprints, count, max_distance)
    partitions_bc = fingerprints.sparkSession.sparkContext.broadcast(partitions)

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            batch_fingerprints = batch["fingerprint"].to_numpy()
            matrix = bit_matrix(batch_fingerprints)
            costs = np.stack(
                [partition.costs(matrix, count) for partition in partitions_bc.value]
            )
            for part_idx, thresholds in enumerate(allocate_thresholds(costs)):
                for queries, values in partitions_bc.value[part_idx].probes(
                    batch_fingerprints, thresholds
                ):
                    part = np.full(len(values), part_idx, np.int32)
                    yield pa.record_batch(
                        {"part": part, "value": values, "fingerprint": queries}
                    )

    values = F.array(
        *(F.col("fingerprint").bitwiseAND(_mask(part.bits)) for part in partitions)
    )
    index = fingerprints.select(
        F.posexplode(values).alias("part", "value"),
        F.col("fingerprint").alias("neighbour"),
    )
    probes = map_batches(
        fingerprints, generate_probes, "part int, value long, fingerprint long"
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("neighbour")))
    is_match = (F.col("fingerprint") > F.col("neighbour")) & (distance <= max_distance)
    hot_keys = find_hot_keys(index, ["part", "value"], count)
    pairs = salted_join(index, probes, ["part", "value"], "inner", is_match, hot_keys)
    return pairs.select("fingerprint", "neighbour").distinct()
