"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np

from barscreen.llm.dimension_scan import (
    Vectors,
    compute_pruning_thresholds,
    prune_candidates,
)
from barscreen.llm.neighbours import build_index, exact_neighbours, nearest_neighbours
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def test_recall_with_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 40)) * rng.lognormal(0, 0.3, (3000, 1))
    points[::3] = points[0]
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = build_index(vectors, shard_size=100)
    queries = vectors.filter("vec_id % 20 = 0")
    assert index.shards.selectExpr("max(length(ids)) / 8").first()[0] < 150

    scores = {
        query: (points * points[query]).cumsum(axis=1)[:, -1]
        for query in range(0, 3000, 20)
    }
    expected = {
        query: [
            vec_id
            for vec_id in np.argsort(-query_scores, kind="stable")
            if vec_id != query
        ][:10]
        for query, query_scores in scores.items()
    }
    exact = sorted(exact_neighbours(index, queries, 10).collect())
    assert [row.vec_id for row in exact] == [
        vec_id for ids in expected.values() for vec_id in ids
    ]

    approx = sorted(nearest_neighbours(index, queries, 10).collect())
    assert [row[:2] for row in approx] == [
        (query, rank) for query in expected for rank in range(1, 11)
    ]
    assert approx == sorted(
        approx, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(row.score == scores[row.query_id][row.vec_id] for row in approx)
    assert np.mean([row.vec_id in expected[row.query_id] for row in approx]) >= 0.93


def test_racks_are_balanced_and_match_index_layout(spark):
    points = np.random.default_rng(2).normal(size=(3000, 16))
    points[::3] = points[0]
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = build_index(vectors, rack_bytes=40_000)
    layout = index.layout
    shards = index.shards.collect()
    for shard in shards:
        list_range = layout.lists_in(shard.rack)
        assert list_range.start <= shard.list < list_range.stop
        assert shard.rack in layout.racks_of(np.array([shard.list]))
    counts = np.bincount(
        [shard.rack for shard in shards], [len(shard.ids) / 8 for shard in shards]
    )
    assert counts.sum() == 3000 and counts.max() < 1.3 * layout.rack_size < 300
    assert len(counts) < len(layout.sizes) / 2


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, start=10), (None, [1.0, 1.0])]
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (3, [2.0]),
        (2, [2.0, 0.0]),
        (4, [-1.0, -1.0]),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    queries = vectors.filter("vec_id NOT IN (2, 3, 4)")
    neighbours = nearest_neighbours(build_index(vectors), queries, 20).collect()
    assert sorted(map(tuple, neighbours)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -3.0),
    ]


def test_skips_duplicate_vectors_that_cannot_reach_top_k():
    values = np.eye(16)[[0, 1, 0, 0, 2, 0, 0, 1]]
    shard = Vectors.rotate(np.array([9, 8, 7, 6, 5, 4, 3, 2]), values, np.eye(16))
    assert shard.contenders(2).ids.tolist() == [8, 6, 5, 4, 3, 2]


def test_partial_distances_prune_most_candidates_with_high_recall():
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    queries = Vectors.rotate(-np.arange(1, 101), rng.normal(size=(100, 64)), rotation)
    shard = Vectors.rotate(np.arange(2000), rng.normal(size=(2000, 64)), rotation)
    scores = queries.values @ shard.values.T
    kth_scores = np.sort(scores, axis=1)[:, -10]
    partial_thresholds = compute_pruning_thresholds(64, 0.002)[:-1]
    query_idx, candidate_idx = prune_candidates(
        queries, kth_scores, shard, 10, partial_thresholds
    )
    assert len(query_idx) < 0.2 * scores.size
    assert (
        scores[query_idx, candidate_idx] >= kth_scores[query_idx]
    ).sum() >= 0.99 * 1000
