"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from shelfshift.llm import queries
from shelfshift.llm.corpus import read_table
from shelfshift.llm.kd_tree import KdTree
from shelfshift.llm.neighbours import (
    ProjectedIndex,
    SearchOptions,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tests.comparison import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_nearest_neighbours(
    vectors: dict, query_ids: list[int]
) -> dict[tuple[int, int], float]:
    neighbours = {}
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        neighbours |= {(query_id, vec_id): distance for distance, vec_id in ranked[:10]}
    return neighbours


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.99, 10) == pytest.approx(23.209, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


@pytest.mark.parametrize("size", [1, 9, 700])
def test_kd_tree_yields_all_points_in_distance_order(size):
    points = np.random.default_rng(size).integers(0, 6, (size, 3)).astype(float)
    indices, distances = map(
        np.concatenate,
        zip(*KdTree(points, leaf_size=8).nearest_first(np.full(3, 1.5), 4)),
    )
    assert sorted(indices) == [*range(size)]
    assert (
        distances.tolist()
        == ((points[indices] - 1.5) ** 2).sum(axis=1).tolist()
        == sorted(distances)
    )


def test_search_stops_early_on_well_separated_clusters():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(200, 64)), 20, axis=0) + rng.normal(
        scale=0.1, size=(4000, 64)
    )
    ids, _, num_comparisons = ProjectedIndex(
        np.arange(4000), vectors, SearchOptions()
    ).nearest(0, vectors[0])
    assert [(0, vec_id) for vec_id in ids] == [
        *brute_force_nearest_neighbours(dict(enumerate(vectors)), [0])
    ]
    assert num_comparisons < 200


def test_recall_on_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    expected = brute_force_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    sharded_result = find_nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id % 100 = 0"),
        SearchOptions(shard_rows=300, block_rows=6),
    )
    for result in (queries.nearest_embeddings(spark, data_dir), sharded_result):
        actual = {(row.query_id, row.vec_id): row.score for row in result.collect()}
        assert len(actual) == len(expected) and len(
            actual.keys() & expected
        ) >= 0.97 * len(expected)
        assert actual == pytest.approx(
            {(a, b): math.dist(vectors[a], vectors[b]) for a, b in actual}, rel=1e-14
        )


def test_breaks_ties_by_smallest_id(spark):
    duplicates = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500, 0, -1)], SCHEMA
    )
    neighbours = find_nearest_neighbours(
        duplicates, duplicates.filter("vec_id = 2"), SearchOptions(k=3, shard_rows=200)
    )
    assert_same_rows(neighbours, [(2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 4, 0.0)])


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [4.0, 5.0]),
        (2, [3.0, 3.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 2.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    vectors = vectors.selectExpr(
        "*", "'extra' AS length", "'extra' AS shard", "'extra' AS score"
    )
    assert_same_rows(
        find_nearest_neighbours(vectors, vectors), [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    )
    assert find_nearest_neighbours(vectors.limit(0), vectors).collect() == []
