"""Near-duplicate detection for embeddings using cross-polytope LSH with exact pair verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from meterlake.llm.arrays import RaggedArray
from meterlake.llm.components import connected_components, local_connected_components
from meterlake.llm.cross_polytope import CrossPolytopeHash
from meterlake.llm.tasks import Columns, group_slices, map_batches, rebatch_by_keys
from meterlake.llm.tiles import TILE_KEY, assign_tiles, gather_tiles, merge_buckets
from meterlake.llm.vectors import (
    as_matrix,
    count_and_dimension,
    filter_finite_vectors,
    deduplicate_by_id,
)
from meterlake.sources.scratch import ScratchTables

HASH_BATCH_COMPONENTS = 2**17


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    probes: int = 4,
    block_vectors: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked only if their double-precision cosine similarity is at least
    ``min_cosine``. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. ``n_links`` counts direct neighbours, ``component_id`` is
    the smallest id in the connected component, and ``kept`` flags the vector with that id.

    Identical vectors are hashed and compared once. In every hash table, each vector probes
    ``probes`` buckets, including its primary bucket. Vectors are shuffled for comparison only when
    a probe hits another vector's primary bucket, in tiles of at most two blocks of about
    ``block_vectors`` each. Near-duplicates share most of their buckets, so those are merged first.

    Vectors that are null, empty or zero, or contain a null or non-finite component, match nothing.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Rows
    with a null id produce a single row with ``kept`` set and a null ``component_id``. Other columns
    are ignored, and empty input gives an empty result.
    """
    if not (
        0 < min_cosine <= 1
        and 0 < recall < 1
        and 1 <= probes <= 64
        and block_vectors > 0
    ):
        raise ValueError(
            "need 0 < min_cosine <= 1, 0 < recall < 1, 1 to 64 probes, blocks above 0"
        )
    valid = filter_finite_vectors(vectors).where(exists("embedding", lambda x: x != 0))
    with ScratchTables() as scratch:
        digest = struct(
            *(xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab")
        )
        valid = scratch.store(deduplicate_by_id(valid).withColumn("digest", digest))
        min_id = F.min("vec_id").alias("node")
        copy_count = count("*").alias("copies")
        distinct = scratch.store(
            valid.groupBy("digest", "embedding").agg(min_id, copy_count)
        )
        num_vectors, dimension = count_and_dimension(distinct)
        hashing = CrossPolytopeHash.tuned(
            num_vectors, dimension, min_cosine, recall, probes, seed
        )
        hashed = scratch.store(
            map_batches(
                distinct,
                partial(_hash_vectors, hashing=hashing, dimension=dimension),
                "node long, copies long, vector binary, buckets array<long>",
            )
        )
        tiles = _build_tiles(hashed, probes, block_vectors, scratch)
        verify = partial(_verify_tiles, min_cosine=min_cosine)
        edges = scratch.store(
            map_batches(tiles, verify, "node long, other long, links long")
        )
        nodes = (
            distinct.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(connected_components(edges), "node", "left")
            .select(
                "digest",
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("component", "node").alias("component_id"),
            )
        )
        nodes = scratch.store(nodes.where(col("n_links") > 0))
        matched = valid.join(nodes, "digest").drop("digest", "embedding")
        matched = scratch.keep(scratch.store(matched))

    ids = vectors.select(col("vec_id").cast("long")).distinct()
    component_id = coalesce("component_id", "vec_id")
    return ids.join(matched, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], hashing: CrossPolytopeHash, dimension: int
) -> Iterator[Columns]:
    chunk_size = max(HASH_BATCH_COMPONENTS // hashing.width, 1)
    for chunk in (
        batch[i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        vectors = as_matrix(chunk["embedding"], dimension)
        # Scaling by a power of two prevents overflow when squaring and leaves cosines unchanged.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        buckets = hashing.buckets(vectors)
        offsets = np.arange(len(chunk) + 1)
        yield (
            chunk["node"],
            chunk["copies"],
            RaggedArray(vectors.ravel(), offsets * dimension).to_binary(),
            pa.ListArray.from_arrays(offsets * buckets[0].size, buckets.ravel()),
        )


def _build_tiles(
    hashed: DataFrame, probes: int, block_vectors: int, scratch: ScratchTables
) -> DataFrame:
    """Group colliding vectors into tiles for comparison.

    The ``meetings`` column encodes each vector's bucket memberships as ``2 * bucket + is_active``.
    """
    probed = hashed.select("node", posexplode("buckets").alias("probe", "bucket"))
    members = probed.select(
        "bucket", "node", (col("probe") % probes == 0).alias("is_active")
    )
    members = merge_buckets(members, block_vectors, scratch)
    membership_code = 2 * col("bucket") + col("is_active").cast("long")
    memberships = members.groupBy("node").agg(
        collect_list(membership_code).alias("meetings")
    )
    assignments = assign_tiles(members, lit(1 / block_vectors), scratch)
    return gather_tiles(
        assignments.join(hashed.drop("buckets").join(memberships, "node"), "node")
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[Columns]:
    """Yield each matched vector's node id, local component root and link count, per tile."""
    for batch in rebatch_by_keys(batches, TILE_KEY):
        nodes, copies, bucket, block = (
            batch[name].to_numpy() for name in ("node", "copies", "bucket", "block")
        )
        is_active = batch["is_active"].to_numpy(zero_copy_only=False)
        is_low, is_high = (
            block == batch[name].to_numpy() for name in ("low_block", "high_block")
        )
        vectors = RaggedArray.of_bytes(batch["vector"], np.float64).values.reshape(
            len(batch), -1
        )
        sq_norms = np.square(vectors).sum(axis=1)
        code_lists = batch["meetings"]
        memberships = RaggedArray.of_sizes(
            code_lists.flatten().to_numpy(), code_lists.value_lengths().to_numpy()
        )
        link_counts = np.zeros(len(batch), np.int64)
        root_ids = nodes.copy()
        for tile in group_slices(batch, TILE_KEY):
            low, high = (
                np.flatnonzero(mask[tile]) + tile.start for mask in (is_low, is_high)
            )
            cosines = (
                vectors[low]
                @ vectors[high].T
                / np.sqrt(sq_norms[low, None] * sq_norms[high])
            )
            left, right = np.nonzero((cosines >= min_cosine) & (low[:, None] < high))
            if not len(left):
                continue
            pairs = np.stack([low[left], high[right]])
            pairs = pairs[:, is_active[pairs].any(axis=0)]
            pairs = _filter_first_collisions(pairs, memberships, bucket[tile.start])
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
            roots = local_connected_components(
                tile.stop - tile.start, *(pairs - tile.start)
            )
            root_ids[tile] = nodes[tile][roots]
        yield nodes[link_counts > 0], root_ids[link_counts > 0], link_counts[
            link_counts > 0
        ]


def _filter_first_collisions(
    pairs: np.ndarray, memberships: RaggedArray, bucket: int
) -> np.ndarray:
    """Drop pairs that also collide in a lower-numbered bucket, so each pair is counted once."""
    rows, endpoints = np.unique(pairs, return_inverse=True)
    row_memberships = memberships.take(rows)
    earlier = row_memberships.where(row_memberships.values < 2 * bucket)
    buckets, bucket_idx = np.unique(earlier.values >> 1, return_inverse=True)
    row_idx = earlier.owners
    is_active = earlier.values & 1
    num_words = len(rows) // 64 + 1
    # Bitsets with one bit per row. Inactive members of a bucket collide only with its active
    # members; active members collide with all members.
    bucket_bitsets = np.zeros((2, len(buckets), num_words), np.int64)
    np.bitwise_or.at(
        bucket_bitsets[0], (bucket_idx, row_idx // 64), is_active << row_idx % 64
    )
    np.bitwise_or.at(bucket_bitsets[1], (bucket_idx, row_idx // 64), 1 << row_idx % 64)
    has_collided = np.zeros((len(rows), num_words), np.int64)
    np.bitwise_or.at(has_collided, row_idx, bucket_bitsets[is_active, bucket_idx])
    left, right = endpoints.reshape(pairs.shape)
    return pairs[:, (has_collided[left, right // 64] >> right % 64) & 1 == 0]
