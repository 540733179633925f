"""Tests for approximate nearest neighbour search against brute-force distances."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rxsieve.llm import queries
from rxsieve.llm.kd_tree import IncrementalSearch, KdTree
from rxsieve.llm.nearest_neighbours import (
    ProjectedIndex,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.llm import corpus


def _vectors(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(pa.table([list(ids), list(vectors)], schema=schema))


def _distances(query_points, points):
    return np.linalg.norm(query_points[:, None] - points, axis=2)


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 7, 6.346), (0.99, 16, 32.000)],
)
def test_chi_square_quantiles_match_reference_table(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("count", [1, 33, 1000])
def test_incremental_search_returns_points_between_successive_radii(count):
    points, query_points = np.split(
        np.random.default_rng(count).normal(size=(count + 5, 3)), [count]
    )
    sq_distances = _distances(query_points, points) ** 2
    search = IncrementalSearch(KdTree(points), query_points)
    inner = -1
    for outer in (0.1, 1, 4, 99):
        matches = sorted(np.column_stack(search.widen(np.full(5, outer))).tolist())
        assert (
            matches
            == np.argwhere((inner < sq_distances) & (sq_distances <= outer)).tolist()
        )
        inner = outer
    assert np.isinf(search.nearest_unseen()).all()


def test_search_terminates_early_and_meets_recall_target():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 48)).repeat(100, axis=0) + 0.2 * rng.normal(
        size=(5000, 48)
    )
    ids = np.arange(len(vectors))
    ground_truth = _distances(vectors[::50], vectors).argsort(axis=1)[:, 1:11]
    scan_fractions = []
    for confidence in (0.5, 0.98):
        index = ProjectedIndex(ids, vectors, projections=8, seed=0)
        query_indices, neighbours, _ = index.search(
            ids[::50], vectors[::50], 10, confidence
        )
        assert (ground_truth[query_indices] == neighbours[:, None]).sum() >= (
            confidence - 0.01
        ) * ground_truth.size
        scan_fractions.append(index.verified / len(ground_truth) / len(vectors))
    assert scan_fractions[0] < scan_fractions[1] < 0.05


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [(0, [1, 0]), (9, [1, 0]), *[(7, [4, 4])] * 2, (3, [4, -4]), (4, [1, 0, 0])]
    rows += [(None, [1, 1]), *enumerate(invalid_vectors, start=20)]
    vectors = corpus.with_conflicting_columns(_vectors(spark, rows))
    query_vectors = vectors.filter("vec_id IS NULL OR vec_id NOT IN (3, 7, 9)")
    neighbours = nearest_neighbours(
        vectors, query_vectors.union(query_vectors), shard_rows=4, block_queries=9
    )
    assert sorted(neighbours.collect()) == [
        (0, 1, 9, 0),
        (0, 2, 3, 5),
        (0, 3, 7, 5),
        (0, 4, 7, 5),
    ]
    assert nearest_neighbours(vectors, _vectors(spark, [])).isEmpty()
    assert nearest_neighbours(_vectors(spark, []), vectors).isEmpty()


def test_duplicate_vectors_are_ranked_by_id_across_shards(spark):
    points = np.random.default_rng(0).normal(size=(900, 20)).astype(np.float32)
    points[::3] = points[0]
    vectors = _vectors(spark, list(enumerate(points)))
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id = 6"), k=4, shard_rows=100
    )
    assert sorted(neighbours.collect()) == [
        (6, 1, 0, 0),
        (6, 2, 3, 0),
        (6, 3, 9, 0),
        (6, 4, 12, 0),
    ]


def test_recall_and_scores_on_sample_data(spark, medium_dir):
    rows = sorted(
        corpus.read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    distances = _distances(points, points)
    np.fill_diagonal(distances, np.inf)
    kth_distances = np.sort(distances, axis=1)[:, 9]

    vectors = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    all_neighbours = nearest_neighbours(
        vectors, vectors, shard_rows=200, block_queries=300
    )
    for result, step in [
        (all_neighbours, 1),
        (queries.run_nearest_neighbours(spark, medium_dir), 100),
    ]:
        query_ids, ranks, neighbour_ids, scores = map(
            np.array, zip(*sorted(result.collect()))
        )
        assert query_ids.tolist() == np.arange(0, len(rows), step).repeat(10).tolist()
        assert scores == pytest.approx(distances[query_ids, neighbour_ids], rel=1e-14)
        assert (np.diff(scores)[np.diff(ranks) == 1] >= 0).all()
        assert (
            np.mean(distances[query_ids, neighbour_ids] <= kth_distances[query_ids])
            >= 0.95
        )
