"""Tests for the Jaccard similarity join and its filters against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import jaccard_join, shingles
from meterlake.llm.jaccard_join import (
    BlockLimits,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from meterlake.llm.shingles import Similarity, shingle_sets
from tests.llm.corpora import (
    find_connected_components,
    documents,
    generate_text,
    make_near_duplicate,
    collect_sorted_rows,
)


def reference_shingles(text, words):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - words + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + words]) for start in starts}


def are_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAÉé\xa0\0 \t\r\n"), max_size=5), st.integers(1, 5)
)
def test_hashed_shingles_and_bitmaps_are_consistent_with_reference_sets(texts, words):
    hashed_sets = shingle_sets(pa.array(["a", *texts]), words)
    reference_sets = [reference_shingles(text, words) for text in ["a", *texts]]
    bitmaps = shingles.build_bitmaps(hashed_sets)
    assert hashed_sets.sizes.tolist() == list(map(len, reference_sets))
    assert (
        shingles.hamming_distances(bitmaps[:1], bitmaps)
        == shingles.hamming_distances(bitmaps, bitmaps)[0]
    ).all()
    for a, b in product(np.flatnonzero(hashed_sets.sizes), repeat=2):
        assert shingles.intersection_size(hashed_sets[a], hashed_sets[b]) == len(
            reference_sets[a] & reference_sets[b]
        )
        assert shingles.hamming_distances(bitmaps, bitmaps)[a, b] <= len(
            reference_sets[a] ^ reference_sets[b]
        )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_similar_sets_of_any_size_stay_within_signature_mismatch_limit(threshold):
    texts = [" ".join(map(str, range(size))) for size in range(150)]
    parts_by_size = [{} for _ in texts]
    for parts in Similarity(1, threshold).parts(shingle_sets(pa.array(texts), 1)):
        for row, size in enumerate(parts.sets):
            parts_by_size[size][parts.band[row]] = (
                set(parts.signatures[row]),
                parts.allowance[row],
            )
    for small, large in combinations(range(len(texts)), 2):
        if are_similar(set(range(small)), set(range(large)), threshold):
            band = max(parts_by_size[small])
            (small_sigs, small_limit), (large_sigs, large_limit) = (
                parts_by_size[small][band],
                parts_by_size[large][band],
            )
            assert (
                len(small_sigs - large_sigs)
                <= min(small_limit, large_limit)
                < len(small_sigs)
            )


@pytest.mark.parametrize(
    ("similarity", "blocks"),
    [(Similarity(3, 0.9), BlockLimits()), (Similarity(5, 0.8), BlockLimits(6, 900))],
)
def test_groups_match_brute_force(many_tasks, similarity, blocks):
    rng = random.Random(1)
    passage = generate_text(40, "shared")
    texts = [f"{passage} {generate_text(n % 30, n)}" for n in range(90)] + [
        passage
    ] * 150
    for size in (4, 12, 30, 55, 80, 120, 400):
        base = generate_text(size, ("base", size))
        texts += [
            make_near_duplicate(base, rng.choice([15, 30, 60, 200]), (size, n))
            for n in range(30)
        ]
        texts += [base[: len(base) * twentieths // 20] for twentieths in range(12, 21)]
    rng.shuffle(texts)
    sets = [reference_shingles(text, similarity.words) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b) for a, b in pairs if are_similar(sets[a], sets[b], similarity.threshold)
    ]

    result_df = find_similar_groups(
        documents(many_tasks, enumerate(texts)), similarity, blocks
    )

    component_ids = find_connected_components(range(len(sets)), edges)
    assert collect_sorted_rows(result_df) == [
        (n, len(sets[n]), component_ids[n]) for n in component_ids
    ]


def test_finds_all_similar_pairs_of_distinct_texts(many_tasks):
    texts = [
        make_near_duplicate(generate_text(200, n % 2), 50 + n, n) for n in range(80)
    ]
    sets = [reference_shingles(text, 5) for text in texts]
    expected = [
        (b, a, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(80), 2)
        if are_similar(sets[a], sets[b], 0.8)
    ]
    docs = documents(many_tasks, enumerate([*texts, texts[7], texts[7]]))
    actual = collect_sorted_rows(find_similar_pairs(docs, blocks=BlockLimits(6)))
    assert len(expected) > 500 and actual == [*sorted(expected), (80, 7, 1), (81, 7, 1)]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_gather_tiles = jaccard_join.gather_tiles
    row_counts = []

    def gather_tiles_spy(assignments_df):
        row_counts.append(assignments_df.count())
        return original_gather_tiles(assignments_df)

    monkeypatch.setattr(jaccard_join, "gather_tiles", gather_tiles_spy)
    base = generate_text(150, 1)
    docs = documents(
        spark, [(n, make_near_duplicate(base, 150, n)) for n in range(2_000)]
    )
    assert (
        collect_sorted_rows(
            find_similar_groups(docs, blocks=BlockLimits(8)), "component_id"
        )
        == [(0,)] * 2_000
    )
    assert sum(row_counts) < 8 * 2_000


def test_handles_edge_case_rows_and_pairs_exactly_at_threshold(spark):
    ten_words = "a b c d e f g h i j"
    long_text = generate_text(150_000, 1)
    rows = [(1, None), (2, None), (3, ""), (4, " \n")]
    rows += [(5, ten_words), (6, ten_words[:-2].upper()), (7, ten_words[4:])]
    rows += [
        (8, long_text),
        (9, f"{long_text} more"),
        (None, ten_words, None),
        (10, "É"),
        (11, "é"),
    ]
    rows += [
        (12, "x y"),
        (12, "x y"),
        (13, "p q"),
        (14, "x\ty"),
        (14, "q p"),
        (14, "other words"),
    ]
    n_shingles = len(reference_shingles(long_text, 1))
    assert collect_sorted_rows(
        find_similar_groups(documents(spark, rows), Similarity(1, 0.9))
    ) == [
        (None, 10, None),
        *[(n, 0, n) for n in (1, 2, 3, 4)],
        *[(5, 10, 5), (6, 9, 5), (7, 8, 7)],
        *[(8, n_shingles, 8), (9, n_shingles + 1, 8), (10, 1, 10), (11, 1, 11)],
        *[(n, 2, 12) for n in (12, 12, 13, 14, 14, 14)],
    ]


def test_keeps_one_row_per_near_duplicate_group(spark):
    story = generate_text(200, 1)
    rows = [
        (5, story),
        (5, story),
        (6, make_near_duplicate(story, 100, 1)),
        (7, "a"),
        (7, "b"),
        (8, None),
    ]
    docs = documents(spark, [*rows, (9, None), (None, story), (None, story)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (None, story),
        (None, story),
        (5, story),
        (7, "b"),
        (8, None),
        (9, None),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected
