"""Split each bucket's pairwise comparisons into size-bounded tiles, regardless of bucket size.

Bucket members are hash-partitioned into blocks, and a tile contains one or two blocks. Pairs exist
only as matrix entries within a tile; they are never materialised as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterlake.sources.scratch import ScratchTables

TILE_KEY = ("bucket", "low_block", "high_block")


def merge_buckets(
    members: DataFrame, block_size: int, scratch: ScratchTables
) -> DataFrame:
    """Merge heavily overlapping buckets so that a group of near-duplicates is compared once.

    ``members`` has ``bucket``, ``node`` and ``is_active``, and is evaluated twice. Buckets with the
    same minimum node are merged if that reduces their tile row count. The merged bucket takes the
    lowest bucket id and marks all members active, so no candidate pair is lost. Buckets with no
    pairs to compare are dropped.
    """
    size, n_active = col("size"), col("actives")

    def estimate_tile_rows(n_active: Column) -> Column:
        return size + n_active / block_size * (2 * size - n_active)

    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("hub"),
        count("*").alias("size"),
        count_if("is_active").alias("actives"),
    )
    candidate_buckets = scratch.store(bucket_stats.where((size > 1) & (n_active > 0)))
    candidate_members = scratch.store(
        members.join(candidate_buckets.select("bucket", "hub"), "bucket")
    )
    unmerged_costs = candidate_buckets.groupBy("hub").agg(
        F.sum(estimate_tile_rows(n_active)).alias("rows_apart"),
        F.min("bucket").alias("union"),
    )
    merged_sizes = candidate_members.groupBy("hub").agg(
        count_distinct("node").alias("size")
    )
    merges = unmerged_costs.join(merged_sizes, "hub").where(
        estimate_tile_rows(size) < col("rows_apart")
    )
    reassigned = candidate_members.join(
        scratch.store(merges.select("hub", "union")), "hub", "left"
    ).select(
        coalesce("union", "bucket").alias("bucket"),
        "node",
        (col("is_active") | isnotnull("union")).alias("is_active"),
    )
    return scratch.store(reassigned.distinct())


def assign_tiles(
    members: DataFrame, block_fraction: Column, scratch: ScratchTables
) -> DataFrame:
    """Replicate members so each active one shares exactly one tile with every other in its bucket.

    ``members`` has ``bucket``, ``node`` and ``is_active``, and is evaluated twice.
    ``block_fraction`` is the fraction of a block that a member occupies. The result adds the
    ``TILE_KEY`` columns and the member's own ``block``. A single-block tile compares its members
    with each other; a two-block tile compares the low block, whose members are all active, with the
    high block. Buckets with no pairs to compare are dropped.
    """
    is_active = col("is_active")
    capped_fraction = least(block_fraction, lit(1.0))
    needs_split = F.sum(capped_fraction) > 2

    def count_blocks(condition: Column) -> Column:
        return when(
            needs_split, ceil(F.sum(when(condition, capped_fraction).otherwise(0)))
        )

    layouts = members.groupBy("bucket").agg(
        ((count("*") > 1) & bool_or(is_active)).alias("has_pairs"),
        coalesce(count_blocks(is_active), lit(1)).alias("active_blocks"),
        coalesce(count_blocks(~is_active), lit(0)).alias("passive_blocks"),
    )
    layouts = scratch.store(layouts.where("has_pairs").drop("has_pairs"))

    active_blocks = col("active_blocks")
    passive_blocks = col("passive_blocks")
    block = col("block")
    member_hash = xxhash64("bucket", "node")
    own_block = when(
        is_active | (passive_blocks == 0), pmod(member_hash, active_blocks)
    ).otherwise(active_blocks + pmod(member_hash, passive_blocks))
    partner_blocks = sequence(
        lit(0),
        active_blocks + when(block < active_blocks, passive_blocks).otherwise(0) - 1,
    )
    return (
        members.join(layouts, "bucket")
        .withColumn("block", own_block)
        .withColumn("partner", explode(partner_blocks))
        .select(
            *members.columns,
            "block",
            least(block, "partner").alias("low_block"),
            greatest(block, "partner").alias("high_block"),
        )
    )


def gather_tiles(dealt: DataFrame) -> DataFrame:
    """Repartition by tile key and sort each tile's members by block, then node."""
    return dealt.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block", "node")
