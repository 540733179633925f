"""Approximate nearest neighbour search with 2-stable projections and a chi-square stopping test.

Vectors are projected onto m Gaussian directions. The squared distance between two projections is
then the true squared distance times a chi-square variable with m degrees of freedom. Each query
searches a kd-tree of the projections with an expanding radius and computes exact distances to the
candidates. It stops once any point closer than its k-th nearest would have been visited with the
requested confidence (Sun et al., "SRS: solving c-approximate nearest neighbor queries in high
dimensional Euclidean space with a tiny index", 2014).

Spark hash-partitions the vectors into shards and the queries into blocks. Each task indexes one
shard for one block, and the per-shard top-k results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsieve.llm.kd_tree import IncrementalSearch, KdTree, squared_norms
from rxsieve.llm.tasks import ship_library

_SHELL_GROWTH = 1.3
_PAIRS_PER_BATCH = 1 << 18
_VALUES_PER_BATCH = 1 << 14
# Sets the minimum search radius, since projections of equal vectors can differ by rounding error.
_RELATIVE_TOLERANCE = 1e-24


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    half = value / 2
    cdf = math.erf(math.sqrt(half)) if dof % 2 else -math.expm1(-half)
    for lower_dof in range(2 - dof % 2, dof, 2):
        cdf -= half ** (lower_dof / 2) * math.exp(
            -half - math.lgamma(lower_dof / 2 + 1)
        )
    return cdf


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below_target = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below_target else (low, middle)
    return high


class ProjectedIndex:
    """A kd-tree index over random projections of ``vectors``, which must be non-empty."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        self._directions = np.random.default_rng(seed).normal(
            size=(vectors.shape[1], projections)
        )
        self._tree = KdTree(vectors @ self._directions)
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's approximate ``k`` nearest neighbours, excluding its own id.

        Returns parallel arrays of query indices, point indices and distances.
        """
        critical_ratio = chi_square_quantile(confidence, self._directions.shape[1])
        projected = queries @ self._directions
        tree_search = IncrementalSearch(self._tree, projected)
        radii = _RELATIVE_TOLERANCE * squared_norms(projected)
        kth_distance = np.full(len(queries), np.inf)
        top_k = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

        while not np.isnan(radii).all():
            query_idx, point_idx = tree_search.widen(radii)
            distances = self._distances(queries, query_idx, point_idx)
            eligible = (distances <= kth_distance[query_idx]) & (
                self._ids[point_idx] != query_ids[query_idx]
            )
            candidates = (query_idx[eligible], point_idx[eligible], distances[eligible])
            query_idx, point_idx, distances = map(np.append, top_k, candidates)

            order = np.lexsort((self._ids[point_idx], distances, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_k = tuple(
                column[order[rank < k]] for column in (query_idx, point_idx, distances)
            )
            kth = order[rank == k - 1]
            kth_distance[query_idx[kth]] = distances[kth]

            next_radii = tree_search.nearest_unseen()
            stop_radii = critical_ratio * kth_distance**2
            expanded = np.minimum(
                np.maximum(radii, next_radii) * _SHELL_GROWTH, stop_radii
            )
            radii = np.where(
                np.isfinite(next_radii) & (next_radii <= stop_radii), expanded, np.nan
            )
        return top_k

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        self.verified += len(point_idx)
        squared_distances = np.empty(len(point_idx))
        step = 1 + _VALUES_PER_BATCH // queries.shape[1]
        for batch in (
            slice(start, start + step) for start in range(0, len(point_idx), step)
        ):
            differences = self._vectors.take(point_idx[batch], axis=0)
            differences -= queries.take(query_idx[batch], axis=0)
            squared_distances[batch] = squared_norms(differences)
        return np.sqrt(squared_distances)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().cast(pa.float64())
    return values.to_numpy().reshape(len(table), -1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    projections: int = 16,
    confidence: float = 0.98,
    shard_rows: int = 16_384,
    block_queries: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank`` (1-based,
    ties broken by ascending id), ``vec_id`` and ``score``, the double-precision Euclidean distance
    between the original vectors. Every vector is indexed, and each true neighbour is found with
    probability at least ``confidence``.

    A query never matches its own id or vectors of a different dimension. Rows are dropped if the
    id is null, or the vector is null, all zeros, or contains a null or non-finite value. Duplicate
    rows count as separate neighbours but are deduplicated as queries; different vectors sharing an
    id are ranked separately. Extra columns are ignored. The result is empty if either input is.
    """
    if min(k, projections, shard_rows, block_queries) < 1 or not 0 < confidence < 1:
        raise ValueError("sizes must be positive, and confidence between 0 and 1")
    ship_library(vectors.sparkSession)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    row_hash = F.xxhash64("vec_id", "embedding")

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        group_keys = {"dimensions": F.size("embedding"), "shard": shard, "block": block}
        return df.withColumns(group_keys).groupBy(*group_keys)

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(row_hash, num_buckets).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(block):
            index = ProjectedIndex(
                shard["vec_id"].to_numpy(),
                _to_embedding_matrix(shard),
                projections,
                seed,
            )
            ids = block["vec_id"].to_numpy()
            embeddings = _to_embedding_matrix(block)
            step = 1 + _PAIRS_PER_BATCH // len(shard)
            for start in range(0, len(block), step):
                batch = slice(start, start + step)
                query_idx, point_idx, distances = index.search(
                    ids[batch], embeddings[batch], k, confidence
                )
                results.append((start + query_idx, point_idx, distances))
        query_idx, point_idx, distances = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query_id": block["vec_id"].take(query_idx),
                "query": block["query"].take(query_idx),
                "vec_id": shard["vec_id"].take(point_idx),
                "copies": shard["count"].take(point_idx),
                "score": distances,
            }
        )

    vector_counts = (
        _filter_valid_vectors(vectors).groupBy("vec_id", "embedding").count()
    )
    distinct_queries = (
        _filter_valid_vectors(queries).distinct().withColumn("query", row_hash)
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return (
        group_by_shard_and_block(
            vector_counts, hash_bucket(num_shards), explode_buckets(num_blocks)
        )
        .cogroup(
            group_by_shard_and_block(
                distinct_queries, explode_buckets(num_shards), hash_bucket(num_blocks)
            )
        )
        .applyInArrow(
            search_shard,
            "query_id long, query long, vec_id long, copies long, score double",
        )
        .withColumn(
            "copies", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
