"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rxsieve.llm import pigeonhole, queries
from rxsieve.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    local_connected_components,
)
from rxsieve.session import session_settings
from tests.llm import corpus


def _fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _brute_force_matches(rows: list[dict]) -> Counter:
    fingerprints = [_fingerprint(row["text"]) for row in rows]
    groups = []
    for fp in set(fingerprints):
        matches = [
            group
            for group in groups
            if any((fp ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            {fp}.union(*matches)
        ]
    expected = Counter()
    for group in groups:
        members = [
            (row["doc_id"], fp) for row, fp in zip(rows, fingerprints) if fp in group
        ]
        group_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((doc_id, f"{fp:016x}", group_id) for doc_id, fp in members)
    return expected


def _make_corpus_with_near_duplicates() -> list[dict]:
    rng = random.Random(0)
    words = corpus.prose(0, 500).split()
    rows = corpus.make_edge_case_documents()
    for doc_id in rng.sample(range(100, 999), 60):
        words[rng.randrange(len(words))] = str(doc_id)
        rows.append(corpus.make_document(doc_id, " ".join(words)))
    return rows + [
        corpus.make_document(1000 + n, "a THIRD of all rows") for n in range(40)
    ]


def test_fingerprints_match_reference():
    for text in [corpus.make_garbled_text(n, n) for n in range(80)] + [
        corpus.prose(0, 70_000)
    ]:
        assert simhash(text.encode()) % 2**64 == _fingerprint(text)


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 50, 5)) ** 3, axis=2
    )
    valid = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        cheapest = min(
            valid, key=lambda choice: costs[[0, 1, 2], query, np.add(choice, 1)].sum()
        )
        assert tuple(thresholds) == cheapest


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.random((2000, 2)) < 0.5, 32) ^ (rng.random((2000, 64)) < 0.2)
    groups = pigeonhole.partition_bits(bits.T.astype(int) @ bits, len(bits), 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def _fingerprint_table(spark, fingerprints):
    return spark.createDataFrame(pa.table({"fingerprint": fingerprints})).repartition(3)


def test_skewed_partition_is_skipped_for_hot_key(spark):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000)
    fingerprints[:15_000] &= -1 << 16
    partitions = pigeonhole.plan_partitions(
        _fingerprint_table(spark, fingerprints), len(fingerprints), 3
    )
    (skewed_index,) = [
        n for n, part in enumerate(partitions) if sorted(part.bits) == list(range(16))
    ]
    matrix = pigeonhole.bit_matrix(fingerprints)
    costs = np.stack([part.costs(matrix, len(fingerprints)) for part in partitions])
    thresholds = pigeonhole.allocate_thresholds(costs)[skewed_index]
    assert set(thresholds[:15_000]) == {-1} and np.mean(thresholds[15_000:] == 0) > 0.99


@pytest.mark.parametrize("max_distance", [0, 2, 7])
def test_finds_all_hamming_pairs_in_dense_clusters(spark, as_if_huge, max_distance):
    rng = np.random.default_rng(max_distance)
    flips = np.packbits(rng.random((900, 64)) < 0.05).view(np.int64)
    fingerprints = np.unique(rng.integers(-(2**63), 2**63, 3).repeat(300) ^ flips)
    is_match = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    pairs = pigeonhole.find_hamming_pairs(
        _fingerprint_table(spark, fingerprints), max_distance
    )
    assert (
        sorted(map(list, pairs.collect()))
        == fingerprints[np.argwhere(np.tril(is_match, -1))].tolist()
    )


def test_connected_components_map_shuffled_chains_to_min_node():
    chains = (
        np.random.default_rng(0)
        .permutation(np.arange(-1500, 1500) << 50)
        .reshape(3, -1)
    )
    nodes, roots = local_connected_components(
        np.array([chains[:, :-1].ravel(), chains[:, 1:].ravel()])
    )
    assert dict(zip(nodes, roots)) == {
        node: chain.min() for chain in chains for node in chain
    }


@pytest.mark.parametrize("links_at_once", [1, 10_000])
def test_groups_include_transitive_matches(
    spark, as_if_huge, monkeypatch, links_at_once
):
    monkeypatch.setattr("rxsieve.llm.simhash._BATCHES_OF_LINKS", 1)
    rows = _make_corpus_with_near_duplicates()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_at_once}
    ):
        groups = near_duplicate_groups(
            corpus.with_conflicting_columns(corpus.create_df(spark, rows))
        )
    expected = _brute_force_matches(rows)
    assert (
        max(Counter(group_id for _, group_id in {row[1:] for row in expected}).values())
        > 3
    )
    assert Counter(map(tuple, groups.collect())) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    rows = _make_corpus_with_near_duplicates()
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and deduplicated.exceptAll(docs).isEmpty()
    )
    # Two different texts share doc_id 5, and each is the representative of its own group.
    expected_ids = [5, *{group_id for _, _, group_id in _brute_force_matches(rows)}]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        expected_ids
    )


def test_query_matches_reference_on_sample_data(spark, small_dir):
    groups = queries.run_simhash_groups(spark, small_dir).collect()
    assert Counter(map(tuple, groups)) == _brute_force_matches(
        corpus.read_rows(small_dir)
    )
