"""Exact maximum inner product search, using one KD-tree per shard of vectors."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from meterlake.llm.tasks import ship_library
from meterlake.llm.vectors import (
    as_matrix,
    count_and_dimension,
    filter_finite_vectors,
    deduplicate_by_id,
)
from meterlake.sources.scratch import materialize_as_table

LEAF_POINTS = 128

# Nearby queries traverse the tree in batches of this size, so one matrix product scores a leaf.
TRAVERSAL_BATCH_QUERIES = 64

# Every integer below this is exactly representable as a double.
MAX_EXACT_DOUBLE_INT = 2.0**53

LONG = np.iinfo(np.int64)
NO_ID = LONG.max
HITS_SCHEMA = "query_id long, vec_id long, score long"


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    task_components: int = 2**21,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component ``x`` is quantised to ``floor(scale * x)`` and the score is the inner product of
    these integers, so rounding error cannot affect the ranking. Ranks start at 1, and ties go to
    the smaller id. A query never matches the vector with its own id, and returns fewer than ``k``
    rows only if there are not enough vectors.

    Vectors are hash-partitioned into shards and queries into blocks, each of about
    ``task_components`` values. A query first searches one shard. Its k-th score there becomes a
    lower bound for all other shards, which prune subtrees that can't reach it and return only
    vectors that do.

    Rows are skipped if they have a null id, a null vector, a null or non-finite component, or a
    ``scale * x`` that overflows 64 bits. Scores are clamped to the range of a long. Shorter vectors
    are zero-padded. Queries are deduplicated by id; duplicate vectors are returned once per
    occurrence. Other columns are ignored, and empty input gives an empty result.
    """
    if min(k, scale, task_components) < 1:
        raise ValueError("k, scale and task_components must be positive")
    spark = vectors.sparkSession
    ship_library(spark)
    points = filter_finite_vectors(vectors)
    valid_queries = materialize_as_table(
        deduplicate_by_id(filter_finite_vectors(queries))
    )
    (num_points, num_queries), dimensions = zip(
        *map(count_and_dimension, (points, valid_queries))
    )
    dimension = max(dimensions)
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = max(math.ceil(num_points * dimension / task_components), parallelism)
    num_blocks = max(math.ceil(num_queries * dimension / task_components), 1)

    def search_shard(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        return _search_shard(query_table, point_table, k, scale, dimension)

    def search(
        query_df: DataFrame, point_df: DataFrame, num_partitions: int, *keys: str
    ) -> DataFrame:
        query_df, point_df = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (query_df, point_df)
        )
        return query_df.cogroup(point_df).applyInArrow(search_shard, HITS_SCHEMA)

    points = points.withColumn("shard", _hash_bucket("shard", num_shards))
    initial_queries = valid_queries.withColumns(
        {"shard": _hash_bucket("shard", num_shards), "floor": lit(-math.inf)}
    )
    initial_hits = materialize_as_table(
        search(initial_queries, points, num_shards, "shard")
    )

    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    min_scores = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    fanout_queries = (
        valid_queries.join(min_scores, "vec_id", "left")
        .withColumn("floor", coalesce(col("floor").cast("double"), lit(-math.inf)))
        .withColumns(
            {
                "block": _hash_bucket("block", num_blocks),
                "shard": _explode_buckets(num_shards),
            }
        )
        .where(col("shard") != _hash_bucket("shard", num_shards))
    )
    replicated_points = points.withColumn("block", _explode_buckets(num_blocks))
    num_partitions = max(
        num_shards,
        min(
            num_shards * num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    )
    hits = initial_hits.unionByName(
        search(fanout_queries, replicated_points, num_partitions, "shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class KDNode:
    """A KD-tree node: the minimum bounding box of its points, split at the median unless a leaf."""

    rows: np.ndarray
    corners: np.ndarray
    halves: tuple[KDNode, ...]

    @classmethod
    def around(
        cls, points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
    ) -> KDNode:
        rows = np.arange(len(points)) if rows is None else rows
        node_points = points[rows]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        children = ()
        if len(rows) > leaf_size:
            middle = len(rows) // 2
            order = np.argpartition(node_points[:, np.argmax(high - low)], middle)
            splits = np.split(rows[order], [middle])
            children = tuple(cls.around(points, leaf_size, split) for split in splits)
        return cls(rows, np.concatenate([low, high]), children)

    @cached_property
    def extent(self) -> float:
        """The maximum absolute value of any component in the bounding box."""
        return np.abs(self.corners).max()

    def leaves(self) -> list[KDNode]:
        return [leaf for child in self.halves for leaf in child.leaves()] or [self]


class ShardIndex:
    """A KD-tree over integer-valued vectors."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_POINTS
    ) -> None:
        self._ids, self._points = ids, points
        self._root = KDNode.around(points, leaf_size)
        self.scored = 0

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top ``k`` points that meet its minimum score.

        Unfilled slots have a score of negative infinity. Nodes are visited best-first, and only for
        queries whose current k-th score does not exceed the node's upper bound.
        """
        l1_norms = np.abs(queries).sum(axis=1)
        fits_double = l1_norms.max() * self._root.extent < MAX_EXACT_DOUBLE_INT
        scores = np.full((len(queries), k), -np.inf, float if fits_double else object)
        hit_ids = np.full((len(queries), k), NO_ID)
        min_scores = _score_lower_bounds(min_scores)
        # The highest-scoring corner of a bounding box takes the minimum on axes where the query is
        # negative, and the maximum elsewhere.
        sign_split = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        heap = [(0.0, 0, self._root, np.full(len(queries), np.inf))]
        while heap:
            _, _, node, upper_bounds = heapq.heappop(heap)
            active_rows = np.flatnonzero(upper_bounds >= min_scores)
            if not len(active_rows):
                continue
            for child in node.halves:
                tolerance = 1e-12 * child.extent * l1_norms
                upper_bounds = np.maximum(
                    sign_split @ child.corners + tolerance, LONG.min
                )
                heapq.heappush(
                    heap,
                    (
                        -upper_bounds[active_rows].max(),
                        child.rows[0],
                        child,
                        upper_bounds,
                    ),
                )
            if node.halves:
                continue
            matmul = (
                np.matmul
                if l1_norms.max() * node.extent < MAX_EXACT_DOUBLE_INT
                else _exact_matmul
            )
            ids = self._ids[node.rows]
            points = self._points[node.rows]
            products = matmul(queries[active_rows], points.T)
            self.scored += products.size
            is_candidate = (products >= min_scores[active_rows, None]) & (
                ids != query_ids[active_rows, None]
            )
            has_candidates = is_candidate.any(axis=1)
            if has_candidates.any():
                rows = active_rows[has_candidates]
                is_candidate = is_candidate[has_candidates]
                merged_scores = np.hstack(
                    [
                        scores[rows],
                        np.where(is_candidate, products[has_candidates], -np.inf),
                    ]
                )
                merged_ids = np.hstack(
                    [hit_ids[rows], np.where(is_candidate, ids, NO_ID)]
                )
                top_k = np.lexsort((merged_ids, -merged_scores))[:, :k]
                scores[rows] = np.take_along_axis(merged_scores, top_k, axis=1)
                hit_ids[rows] = np.take_along_axis(merged_ids, top_k, axis=1)
                min_scores[rows] = np.maximum(
                    min_scores[rows], _score_lower_bounds(scores[rows, -1])
                )
        return scores, hit_ids


def _search_shard(
    query_table: pa.Table, point_table: pa.Table, k: int, scale: int, dimension: int
) -> pa.Table:
    (query_table, queries), (point_table, points) = (
        _quantise(table, scale, dimension) for table in (query_table, point_table)
    )
    query_ids = query_table["vec_id"].to_numpy()
    min_scores = query_table["floor"].to_numpy()
    scores = np.full((len(query_table), k), -np.inf, object)
    hit_ids = np.full((len(query_table), k), NO_ID)
    if len(query_table) and len(point_table):
        index = ShardIndex(point_table["vec_id"].to_numpy(), points)
        for query_batch in KDNode.around(queries, TRAVERSAL_BATCH_QUERIES).leaves():
            rows = query_batch.rows
            scores[rows], hit_ids[rows] = index.best(
                query_ids[rows], queries[rows], min_scores[rows], k
            )
    is_hit = scores > -np.inf
    columns = [
        np.repeat(query_ids, is_hit.sum(axis=1)),
        hit_ids[is_hit],
        scores[is_hit].astype(int),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _quantise(
    vectors: pa.Table, scale: int, dimension: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the rows whose quantised components fit in a long, along with the quantised matrix."""
    with np.errstate(over="ignore"):
        points = np.floor(scale * as_matrix(vectors["embedding"], dimension))
    fits_long = ((points >= LONG.min) & (points < -float(LONG.min))).all(axis=1)
    return vectors.filter(fits_long), points[fits_long]


def _exact_matmul(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Multiply matrices using Python integers, for the rare sums that lose precision as doubles."""
    rows, columns = (
        matrix.astype(np.int64).astype(object) for matrix in (rows, columns)
    )
    return np.clip(rows @ columns, LONG.min, LONG.max)


def _score_lower_bounds(scores: np.ndarray) -> np.ndarray:
    """Return lower bounds on the scores as doubles, even when the conversion rounds up."""
    return np.nextafter(scores.astype(float), -np.inf)


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(salt), "vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))
