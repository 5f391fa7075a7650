"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in tiles within a size band. Bit counts on hashed bitmaps give an upper bound on
each pair's overlap, and only pairs that pass this filter have their sorted arrays intersected.

Tiling a whole band would be quadratic in the corpus size, so each band is first reduced to buckets
of sets that share a rare part of their shingles. Every filter is exact: there are no false
negatives, and nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    first,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from meterlake.llm.arrays import RaggedArray
from meterlake.llm.columns import PassthroughColumns
from meterlake.llm.components import connected_components
from meterlake.llm.jaccard_candidates import buckets, find_candidates
from meterlake.llm.shingles import (
    Similarity,
    build_bitmaps,
    hamming_distances,
    intersection_size,
    shingle_sets,
)
from meterlake.llm.tasks import (
    Columns,
    rebatch_by_bytes,
    group_slices,
    map_batches,
    rebatch_by_keys,
)
from meterlake.llm.tiles import TILE_KEY, assign_tiles, gather_tiles
from meterlake.operators.lookup import Lookup
from meterlake.sources.scratch import ScratchTables, materialize_as_table

SHINGLE_SETS_SCHEMA = "node long, size int, digest binary, shingles binary"
EDGES_SCHEMA = "node long, other long, jaccard double"


@dataclass(frozen=True)
class BlockLimits:
    """Approximate limits on sets and shingles per block, whichever is reached first.

    A tile holds at most two blocks.
    """

    sets: int = 256
    shingles: int = 2**20

    def share(self) -> Column:
        return greatest(lit(1 / self.sets), col("size") / self.shingles)


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    blocks: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Group similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the connected component. Text is split on ASCII
    whitespace, with A to Z lower-cased. Shingles are compared by 64-bit hash, and the threshold is
    inclusive. Already connected sets aren't compared, so huge near-duplicate groups stay cheap.

    A text shorter than the shingle length has one shingle. A text that is null or has no words has
    no shingles and matches nothing. Texts are never truncated. A row with a null id matches nothing
    and has a null ``component_id``. Rows that share an id are treated as one document, which can
    match on any of its texts. Other columns are ignored, and empty input gives an empty result.
    """
    with ScratchTables() as scratch:
        join = _JaccardJoin(docs, similarity, blocks, scratch)
        edges = join.spanning_links().drop("jaccard").unionByName(join.copies())
        components = connected_components(edges)
        sizes = materialize_as_table(join.sets.select("node", "size"))
    return sizes.join(components, "node", "left").select(
        col("node").alias("doc_id"),
        col("size").cast("long").alias("n_shingles"),
        coalesce("component", "node").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    blocks: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return all similar pairs as ``doc_id``, the smaller ``other_id`` and their ``jaccard`` score.

    Documents with identical shingle sets are represented by the smallest id; the rest are paired
    only with that id, with similarity 1. Edge cases are handled as in ``find_similar_groups``,
    which is much cheaper for large near-duplicate groups.
    """
    with ScratchTables() as scratch:
        join = _JaccardJoin(docs, similarity, blocks, scratch)
        edges = join.all_links().unionByName(
            join.copies().withColumn("jaccard", lit(1.0))
        )
        pairs = edges.where(col("node") != col("other")).select(
            greatest("node", "other").alias("doc_id"),
            least("node", "other").alias("other_id"),
            "jaccard",
        )
        return materialize_as_table(pairs.distinct())


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep only the document with the smallest id in each group from ``find_similar_groups``.

    If several rows share that id, the one with the greatest text is kept. All rows with a null id
    are kept.
    """
    id_stats = (
        find_similar_groups(docs, similarity)
        .groupBy("doc_id")
        .agg(
            count("component_id").alias("rows"),
            bool_or(col("component_id") < col("doc_id")).alias("goes"),
        )
    )
    ids_to_dedup = Lookup.of(
        id_stats.where(col("goes") | (col("rows") > 1)).drop("rows")
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    deduplicated = passthrough.rows.join(ids_to_dedup.side, "doc_id", "anti")
    repeated_ids = ids_to_dedup.part(~col("goes"), "doc_id")
    if repeated_ids.table.count():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("text"))
        )
        ranked = passthrough.rows.join(repeated_ids.side, "doc_id", "semi").withColumn(
            "place", row_number
        )
        deduplicated = deduplicated.unionByName(
            ranked.where(col("place") == 1).drop("place")
        )
    return passthrough.restore(deduplicated)


class _JaccardJoin:
    """Materializes a corpus's shingle sets and finds the edges between similar sets."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        blocks: BlockLimits,
        scratch: ScratchTables,
    ) -> None:
        self._similarity = similarity
        self._share = blocks.share()
        self._scratch = scratch
        texts = docs.select(col("doc_id").cast("long").alias("node"), "text")
        candidates = Lookup.of(find_candidates(texts, similarity)).side.withColumn(
            "is_suspect", lit(True)
        )
        compute_sets = partial(_compute_shingle_sets, words=similarity.words)
        self.sets = scratch.store(
            map_batches(
                texts.join(candidates, "node", "left"),
                compute_sets,
                SHINGLE_SETS_SCHEMA,
            )
        )
        agg_exprs = [
            F.min("node").alias("node"),
            *(first(n).alias(n) for n in ("size", "shingles")),
        ]
        by_digest = self.sets.dropna(subset="digest").groupBy("digest")
        self._distinct = scratch.store(by_digest.agg(*agg_exprs))
        self._members = scratch.store(buckets(self._distinct, similarity, scratch))

    def copies(self) -> DataFrame:
        """Return an edge from each candidate to the smallest id with an identical shingle set."""
        representatives = self._distinct.select("digest", col("node").alias("other"))
        return self.sets.join(representatives, "digest").select("node", "other")

    def all_links(self) -> DataFrame:
        """Return every edge between distinct sets, once per bucket they share."""
        return self._compare(
            _as_singleton_components(self._members), skips_connected=False
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of the edges between distinct sets that preserves connected components.

        In an oversized bucket, each set is first compared with a single hub. Sets that match the
        same hub are already connected, so comparisons within the bucket's largest such group (its
        ``core``) are skipped.
        """
        members = self._members
        store = self._scratch.store
        hub = F.min("node").alias("hub")
        load = F.sum(self._share).alias("load")
        hubs = store(members.groupBy("bucket").agg(hub, load).where(col("load") > 2))
        if not hubs.count():
            return self._compare(_as_singleton_components(members))

        hub_members = members.join(hubs, "bucket").select(
            col("hub").alias("bucket"), "node", "size"
        )
        is_hub = col("node") == col("bucket")
        hub_edges = self._compare(
            _as_singleton_components(store(hub_members.distinct()), is_hub)
        )

        labels = hub_edges.groupBy("node").agg(F.min("other").alias("label"))
        label = coalesce("label", "node")
        members = store(members.join(labels, "node", "left").withColumn("label", label))
        most_common_label = max_by("label", struct("count", "label")).alias("core")
        core_labels = store(
            members.groupBy("bucket", "label")
            .count()
            .groupBy("bucket")
            .agg(most_common_label)
        )
        is_outside_core = col("label") != col("core")
        members = store(
            members.join(core_labels, "bucket").withColumn("is_active", is_outside_core)
        )
        return hub_edges.unionByName(self._compare(members.drop("core")))

    def _compare(self, members: DataFrame, skips_connected: bool = True) -> DataFrame:
        """Find edges from active members to differently labelled members of the same bucket."""
        assignments = assign_tiles(members, self._share, self._scratch)
        tiles = gather_tiles(
            assignments.join(self._distinct.drop("digest"), ["node", "size"])
        )
        find_edges = partial(
            _find_tile_edges,
            similarity=self._similarity,
            skips_connected=skips_connected,
        )
        return self._scratch.store(map_batches(tiles, find_edges, EDGES_SCHEMA))


def _as_singleton_components(
    members: DataFrame, is_active: Column | bool = True
) -> DataFrame:
    """Label each member as its own component."""
    return members.withColumns({"label": col("node"), "is_active": lit(is_active)})


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[Columns]:
    """Yield each text's shingle set size, plus the set and its 128-bit digest for candidates."""
    for batch in rebatch_by_bytes(batches):
        sets = shingle_sets(batch["text"], words)
        candidates = sets.where(
            np.repeat(np.asarray(batch["is_suspect"].is_valid()), sets.sizes)
        )
        digests = [
            xxhash.xxh3_128_digest(candidates[i]) if n else None
            for i, n in enumerate(candidates.sizes)
        ]
        yield batch["node"], sets.sizes, digests, candidates.to_binary()


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, skips_connected: bool
) -> Iterator[Columns]:
    for batch in rebatch_by_keys(batches, TILE_KEY):
        nodes, labels, block = (
            batch[name].to_numpy() for name in ("node", "label", "block")
        )
        is_low = (block == batch["low_block"].to_numpy()) & np.asarray(
            batch["is_active"]
        )
        is_high = block == batch["high_block"].to_numpy()
        all_sets = RaggedArray.of_bytes(batch["shingles"], np.uint64)
        edges = []
        for tile in group_slices(batch, TILE_KEY):
            sets = all_sets.take(tile)
            tile_labels = labels[tile].copy()
            for left, right in _filter_pairs_by_bitmap(
                sets, is_low[tile], is_high[tile], similarity
            ):
                if tile_labels[left] == tile_labels[right]:
                    continue
                overlap = intersection_size(sets[left], sets[right])
                size_sum = len(sets[left]) + len(sets[right])
                if similarity.is_reached(overlap, size_sum):
                    edges.append(
                        (
                            nodes[tile][right],
                            nodes[tile][left],
                            overlap / (size_sum - overlap),
                        )
                    )
                    if skips_connected:
                        tile_labels[tile_labels == tile_labels[right]] = tile_labels[
                            left
                        ]
        if edges:
            yield list(map(list, zip(*edges)))


def _filter_pairs_by_bitmap(
    sets: RaggedArray, is_low: np.ndarray, is_high: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield each unique (low, high) pair whose bitmap overlap bound meets the threshold."""
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(is_high)
    if len(low) and len(high):
        bitmaps = build_bitmaps(sets)
        size_sums = sets.sizes[low, None] + sets.sizes[high]
        max_overlap = (size_sums - hamming_distances(bitmaps[low], bitmaps[high])) // 2
        is_canonical = (low[:, None] < high) | ~is_low[high]
        left, right = np.nonzero(
            is_canonical & similarity.is_reached(max_overlap, size_sums)
        )
        yield from zip(low[left].tolist(), high[right].tolist())
