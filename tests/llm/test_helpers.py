"""Tests for shared operator utilities: batching, hashing, tiling and connected components."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from meterlake.llm import arrays, tasks, tiles
from meterlake.llm.columns import PassthroughColumns
from meterlake.llm.components import connected_components
from meterlake.sources.scratch import ScratchTables, create_local_dataframe
from tests.llm.corpora import find_connected_components


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é", max_size=12), max_size=8))
def test_words_do_not_cross_text_boundaries(texts):
    text_bytes = arrays.RaggedArray.of_bytes(pa.array(["skipped", *texts])[1:])
    starts, lengths = arrays.find_words(text_bytes)
    words = [
        bytes(text_bytes.values[start : start + n]).decode()
        for start, n in zip(starts.values, lengths)
    ]
    assert [words[a:b] for a, b in pairwise(starts.offsets)] == [
        (t or "").split() for t in texts
    ]


def test_slice_hash_depends_on_full_content_and_not_position():
    slices = [b"\0" * n for n in range(300)] + [b"a" * n + b"b" for n in range(300)]
    slice_bytes = arrays.RaggedArray.of_bytes(pa.array(slices + slices[::-1]))
    hashes = arrays.hash_slices(
        slice_bytes.values, slice_bytes.offsets[:-1], slice_bytes.sizes
    ).tolist()
    assert hashes == hashes[::-1] and len(set(hashes)) == len(slices)


def test_text_batches_are_balanced_by_byte_size():
    batches = tasks.slice_texts_by_bytes(
        pa.array(["ab", None, "cd", "e" * 9, "f", "", "ghi", "j"]), 4
    )
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4), st.integers(1, 6))
def test_rebatching_does_not_split_key_groups(keys, batch_rows, min_rows):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    rebatched = [
        batch["key"].to_pylist()
        for batch in tasks.rebatch_by_keys(batches, ["key"], min_rows)
    ]
    assert sum(rebatched, []) == sorted(keys) and all(
        a[-1] < b[0] for a, b in pairwise(rebatched)
    )


def test_added_column_replaces_existing_columns_case_insensitively(spark):
    passthrough = PassthroughColumns(
        spark.sql("SELECT 1 AS text, 2 AS SCORE, 3 AS score, 4 AS helper"), "text"
    )
    result_df = passthrough.rows.withColumns({"score": lit(5), "helper": lit(6)})
    assert passthrough.restore(result_df, "score").first().asDict() == {
        "text": 1,
        "helper": 4,
        "score": 5,
    }


def test_each_pair_with_an_active_member_is_compared_in_one_bounded_tile(spark):
    buckets = {1: (200, 60), 2: (50, 1), 3: (3, 1), 4: (40, 0), 5: (1, 1)}
    rows = [
        (b, n, n < n_active)
        for b, (size, n_active) in buckets.items()
        for n in range(size)
    ]
    members = create_local_dataframe(
        spark, rows, "bucket long, node long, is_active boolean"
    )
    with ScratchTables() as scratch:
        assignments_pdf = tiles.assign_tiles(members, lit(0.1), scratch).toPandas()
    comparison_counts = Counter()
    for (bucket, low, high), tile in assignments_pdf.sort_values("node").groupby(
        list(tiles.TILE_KEY)
    ):
        assert len(tile) <= 40
        for left, right in combinations(tile.itertuples(), 2):
            is_compared = left.is_active and (low == high or left.block != right.block)
            comparison_counts[bucket, left.node, right.node] += is_compared
    assert +comparison_counts == Counter(
        (bucket, left, right)
        for bucket, (size, n_active) in buckets.items()
        for left in range(n_active)
        for right in range(left + 1, size)
    )


def test_connected_components_of_long_path_and_large_star_graphs(many_tasks):
    path = np.random.default_rng(1).permutation(300).tolist()
    star_edges = [(2_000, n) for n in range(1_000, 2_000)] + [
        (n, -5) for n in range(3_000, 4_000)
    ]
    edges = [*pairwise(path), *star_edges, *star_edges[:9], (7, 7)]
    edges_df = create_local_dataframe(
        many_tasks, edges, "node long, other long"
    ).repartition(8, "node", "other")
    nodes = {node for edge in edges for node in edge}
    assert dict(connected_components(edges_df).collect()) == find_connected_components(
        nodes, edges
    )
