"""Near-duplicate detection using SimHash fingerprints linked by Hamming distance.

Documents are deduplicated by fingerprint before the search, so a group of exact duplicates costs
as much as a single document, and its pairs are never enumerated.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxsieve.llm.documents import row_key, unique_column_name, document_text
from rxsieve.llm.pigeonhole import BITS, bit_matrix, find_hamming_pairs
from rxsieve.llm.tasks import Batches, map_batches, make_text_udf
from rxsieve.scaling.graphs import connected_components
from rxsieve.scaling.joins import salted_join
from rxsieve.workspace import materialize_result, scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
# Per-batch bit counts are summed as uint16 and must not overflow.
_SHINGLES_PER_BATCH = (1 << 16) - 1
_EDGES_PER_TASK = 500_000
_BATCHES_OF_LINKS = 100


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _fingerprint(spark: SparkSession, shingle_words: int) -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return make_text_udf(spark, hash_texts, "long")(document_text().cast("binary"))


def local_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the 2 x N array ``edges`` and the smallest node in each one's component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while np.any((roots := parents[node_indices.reshape(edges.shape)])[0] != roots[1]):
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while np.any(parents != parents[parents]):
            parents = parents[parents]
    return nodes, nodes[parents]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Return ``node`` to ``hub`` edges with the same connectivity but much shorter paths.

    Each task contracts a bounded number of edges locally, which saves distributed iterations.
    """

    def contract(batches: Batches) -> Batches:
        while chunk := list(islice(batches, _BATCHES_OF_LINKS)):
            nodes, hubs = local_connected_components(
                np.hstack([np.array(batch.columns) for batch in chunk])
            )
            yield pa.record_batch({"node": nodes, "hub": hubs})

    edges = scratch_table(edges)
    coalesced = edges.coalesce(1 + edges.count() // _EDGES_PER_TASK)
    return map_batches(coalesced, contract, "node long, hub long")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``leader``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def assign_representatives() -> DataFrame:
        fingerprint = _fingerprint(docs.sparkSession, shingle_words).alias(
            "fingerprint"
        )
        hashed = scratch_table(docs.select(row_key().alias("key"), fingerprint))
        sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
        distinct = scratch_table(
            hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )

        edges = _contract_edges(find_hamming_pairs(distinct, max_distance))
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        components = scratch_table(components.join(distinct, "fingerprint"))
        min_keys = components.groupBy("component").agg(
            F.min("first").alias("first_linked")
        )
        labeled = salted_join(
            components.drop("first"), min_keys, ["component"], "inner"
        )
        representatives = distinct.join(labeled, "fingerprint", "left").select(
            "fingerprint", F.coalesce("first_linked", "first")["key"].alias("leader")
        )
        return salted_join(hashed, representatives, ["fingerprint"], "inner")

    return materialize_result(docs.sparkSession, assign_representatives)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is
    exact. ``component_id`` is the smallest id in the row's connected component, including its own.

    Null and empty texts have fingerprint 0 and are matched normally. Rows with a null id still
    connect other rows, but ``component_id`` is null only if all ids in the component are null.
    Duplicate rows are preserved, extra columns are ignored, and empty input gives an empty result.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by :func:`near_duplicate_groups`.

    A row with the smallest id is kept; null ids sort last.
    """
    key_col = unique_column_name(docs, "key")
    count_col = unique_column_name(docs, "copies")
    representatives = scratch_table(
        _with_representatives(docs, shingle_words, max_distance)
        .filter(F.col("key") == F.col("leader"))
        .groupBy(F.col("key").alias(key_col))
        .agg(F.count("*").alias(count_col))
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    deduplicated = keyed_docs.join(
        representatives.filter(F.col(count_col) == 1), key_col, "left_semi"
    )
    duplicate_keys = representatives.filter(F.col(count_col) > 1)
    if not duplicate_keys.isEmpty():
        # Salt the join: AQE does not split a skewed join whose output is grouped by the join key.
        duplicates = salted_join(
            keyed_docs, duplicate_keys.select(key_col), [key_col], "left_semi"
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)
