"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pytest

from meterlake.llm import embedding_dedup
from meterlake.llm.cross_polytope import CrossPolytopeHash, hadamard, normalise_rows
from meterlake.llm.embedding_dedup import find_embedding_duplicates
from meterlake.llm.tiles import merge_buckets
from meterlake.sources.scratch import ScratchTables, create_local_dataframe
from tests.llm.corpora import find_connected_components, embeddings, collect_sorted_rows


def rotate_vectors(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(32)]
        for row in range(32)
    ]
    columns = np.random.default_rng(1).normal(size=(32, 5))
    assert hadamard(columns.copy()) == pytest.approx(matrix @ columns)


def test_multiprobe_needs_fewer_tables_and_bucket_count_scales_with_input():
    single_probe, multiprobe, large_scale = (
        CrossPolytopeHash.tuned(count, 64, 0.9, 0.99, probes, 0)
        for count, probes in ((10**4, 1), (10**4, 8), (10**10, 8))
    )
    assert multiprobe.tables < single_probe.tables / 3
    assert large_scale.bits == multiprobe.bits + 20 and large_scale.tables < 100


def test_edges_and_components_match_brute_force_with_skewed_buckets(many_tasks):
    rng = np.random.default_rng(2)
    chain = [normalise_rows(rng.normal(size=(1, 48)))]
    while len(chain) < 40:
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    cluster = rotate_vectors(np.repeat(chain[0], 300, axis=0), 0.95, rng)
    points = np.vstack(
        [rng.normal(size=(400, 48)), *chain, cluster, np.repeat(cluster[:2], 80, 0)]
    )
    points = rng.permutation(points)
    adjacency = (normalise_rows(points) @ normalise_rows(points).T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )

    vectors = embeddings(many_tasks, enumerate(points.tolist()))
    result_df = find_embedding_duplicates(vectors, recall=1 - 1e-7, block_vectors=40)

    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), c, n == c) for n, c in component_ids.items()
    ]


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    originals = normalise_rows(rng.normal(size=(2_000, 64)))
    rotated = [
        rotate_vectors(originals[:1_000], 0.900_001, rng),
        rotate_vectors(originals[1_000:], 0.899_999, rng),
    ]
    vectors = embeddings(
        spark, enumerate(np.vstack([originals * 7, *rotated]).tolist())
    )
    degrees = np.array(
        collect_sorted_rows(find_embedding_duplicates(vectors), "vec_id", "n_links")
    )[:, 1]
    assert degrees[:1_000].mean() >= 0.98 and not degrees[1_000:2_000].any()
    assert list(degrees[:2_000]) == list(degrees[2_000:]) and degrees.max() == 1


def test_near_duplicates_are_not_shuffled_for_every_shared_bucket(spark, monkeypatch):
    original_gather_tiles = embedding_dedup.gather_tiles
    row_counts = []

    def gather_tiles_spy(assignments_df):
        row_counts.append(assignments_df.count())
        return original_gather_tiles(assignments_df)

    monkeypatch.setattr(embedding_dedup, "gather_tiles", gather_tiles_spy)
    rng = np.random.default_rng(4)
    points = rotate_vectors(
        np.repeat(normalise_rows(rng.normal(size=(100, 64))), 5, axis=0), 0.995, rng
    )
    result_df = find_embedding_duplicates(embeddings(spark, enumerate(points.tolist())))
    assert collect_sorted_rows(result_df) == [
        (n, 4, n - n % 5, n % 5 == 0) for n in range(500)
    ]
    assert sum(row_counts) < 8 * 500


def test_merges_buckets_only_when_row_count_decreases(spark):
    high_overlap = [
        (bucket, node, node == 1) for bucket in (1, 2, 3) for node in (1, 2)
    ]
    low_overlap = [
        (bucket, node, True)
        for bucket in (4, 5)
        for node in (3, 10 * bucket, 11 * bucket)
    ]
    no_active_pairs = [(6, 1, True), (7, 1, False), (7, 3, False)]
    members = create_local_dataframe(
        spark,
        high_overlap + low_overlap + no_active_pairs,
        "bucket long, node long, is_active boolean",
    )
    with ScratchTables() as scratch:
        assert collect_sorted_rows(merge_buckets(members, 2, scratch)) == [
            (1, 1, True),
            (1, 2, True),
            *low_overlap,
        ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300]),
        (2, [1e-300]),
        (3, [-1.0]),
        (3, [2.0, 0.1]),
    ]
    vectors = embeddings(
        spark, [*rows, (None, [1.0]), (None, [1.0]), *enumerate(invalid_vectors, 10)]
    )
    assert collect_sorted_rows(find_embedding_duplicates(vectors)) == [
        (None, 0, None, True),
        *[(n, 2, 1, n == 1) for n in (1, 2, 3)],
        *[(n, 0, n, True) for n in range(10, 22)],
    ]
