"""Tests for KD-tree inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from meterlake.llm.kd_search import KDNode, ShardIndex, top_inner_products
from tests.llm.corpora import embeddings, collect_sorted_rows


@pytest.mark.parametrize(("dimension", "levels"), [(3, 2), (16, 1_000)])
def test_top_k_is_exact_across_shards_and_blocks_with_ties(spark, dimension, levels):
    points = (
        np.random.default_rng(1).integers(-levels, levels + 1, (3_000, dimension))
        / levels
    )
    points[1_000:2_000] = points[0]
    vectors = embeddings(spark, enumerate(points.tolist()))
    queries = vectors.where("vec_id % 3 = 0")

    result_df = top_inner_products(
        queries, vectors, k=5, task_components=600 * dimension
    )

    quantised = np.floor(1024 * points).astype(int)
    expected = []
    for query in range(0, len(points), 3):
        scores = quantised @ quantised[query]
        top_k = [row for row in np.argsort(-scores, kind="stable")[:6] if row != query][
            :5
        ]
        expected += [
            (query, rank, row, scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e300, 1.0],
    ]
    rows = [
        (1, [1.0, -0.0001]),
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    vectors = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert collect_sorted_rows(
        top_inner_products(vectors.where("vec_id != 3"), vectors)
    ) == [
        (1, 1, 2, 1024 * 512),
        (1, 2, 3, 0),
        (2, 1, 1, 1024 * 512),
        (2, 2, 1, 1024 * 512),
        (2, 3, 3, 0),
    ]


def test_scores_beyond_double_precision_are_ranked_exactly(spark):
    points = [[2**30, n % 7 - 3, n % 11] for n in range(300)]
    points += [[1, 2, 3], [2**40, 0, 1], [2**41, 0, 1], [-(2**62), 1, 0]]
    vectors = embeddings(
        spark, [(n, [x / 1024 for x in point]) for n, point in enumerate(points)]
    )

    def compute_score(left, right):
        inner_product = sum(x * y for x, y in zip(points[left], points[right]))
        return min(max(inner_product, -(2**63)), 2**63 - 1)

    expected = []
    for query in range(290, len(points)):
        candidates = sorted(
            (-compute_score(query, row), row)
            for row in range(len(points))
            if row != query
        )
        expected += [
            (query, rank, row, -neg_score)
            for rank, (neg_score, row) in enumerate(candidates[:10], 1)
        ]
    assert (
        collect_sorted_rows(top_inner_products(vectors.where("vec_id >= 290"), vectors))
        == expected
    )


def test_bounding_boxes_are_tight_and_split_at_median():
    points = np.random.default_rng(2).normal(size=(1_000, 4))
    leaves = KDNode.around(points, 16).leaves()
    assert sorted(np.concatenate([leaf.rows for leaf in leaves])) == list(range(1_000))
    for leaf in leaves:
        leaf_points = points[leaf.rows]
        assert len(leaf_points) in (15, 16) and list(leaf.corners) == [
            *leaf_points.min(0),
            *leaf_points.max(0),
        ]


def test_bounds_prune_most_points_and_high_min_score_prunes_all():
    points = np.floor(np.random.default_rng(3).normal(size=(50_000, 4)) * 1_000)
    index = ShardIndex(np.arange(len(points)), points)
    query = points[:1]

    _, top_ids = index.best(np.array([-1]), query, np.array([-math.inf]), 10)
    assert list(top_ids[0]) == list(np.argsort(-points @ query[0], kind="stable")[:10])
    assert 0 < (n_scored := index.scored) < len(points) / 5

    scores, _ = index.best(np.array([-1]), query, np.array([1e12]), 10)
    assert np.isneginf(scores).all() and index.scored == n_scored
