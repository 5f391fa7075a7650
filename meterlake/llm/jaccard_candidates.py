"""Candidate generation for a Jaccard join: bucket sets within size bands, with no false negatives.

Within a band, each set's shingles are hash-partitioned into more parts than the maximum number of
differences between two similar sets. By the pigeonhole principle, similar sets match exactly on at
least one part, so only sets that share a part signature need to be compared. See Deng, Li, Wen and
Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    row_number,
    size,
    xxhash64,
)

from meterlake.llm.arrays import RaggedArray
from meterlake.llm.shingles import Similarity, shingle_sets
from meterlake.llm.tasks import Columns, rebatch_by_bytes, map_batches
from meterlake.sources.scratch import ScratchTables

# One row per set and band. ``edition`` distinguishes different sets with the same id, and
# ``bands`` is the number of rows for the set.
PARTS_SCHEMA = "node long, size int, edition long, bands int, band int, allowance int, signatures array<long>"


def find_candidates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return every node that may be similar to another, given rows of ``node`` and ``text``.

    A text is pruned if, in each of its bands, it has more unique parts than are allowed to differ.
    Most texts are pruned, so their shingles are never stored or shuffled. A node with multiple
    texts is always a candidate.
    """
    texts_with_id = texts.where(col("node").isNotNull())
    parts = _explode_signatures(
        texts_with_id, "text", partial(shingle_sets, words=similarity.words), similarity
    )
    group_cols = ("node", "bands", "band", "allowance")
    signature_counts = parts.groupBy("signature").agg(
        count("*").alias("holders"), *(F.min(name).alias(name) for name in group_cols)
    )
    unique_counts = (
        signature_counts.where(col("holders") == 1).groupBy(*group_cols).count()
    )
    pruned_bands = unique_counts.where(col("count") > col("allowance")).select(
        "node", "bands"
    )
    rows_and_bands = texts_with_id.select("node").unionByName(
        pruned_bands, allowMissingColumns=True
    )
    has_one_text = count_if(isnull("bands")) == 1
    is_pruned = has_one_text & count("bands").eqNullSafe(F.max("bands"))
    node_status = rows_and_bands.groupBy("node").agg(is_pruned.alias("is_cleared"))
    return node_status.where(~col("is_cleared")).select("node")


def buckets(
    sets: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> DataFrame:
    """Assign ``(node, shingles)`` rows to buckets, returning ``bucket``, ``node`` and ``size``.

    Uses prefix filtering: with parts ordered rarest first, the first part that two similar sets
    share is among the first ``allowance + 1`` of each, so parts of widely quoted passages are
    skipped. Signatures with the same minimum node id are merged into one bucket, because
    near-duplicates share most of their parts and would otherwise be compared once per shared part.
    """
    parts = _explode_signatures(
        sets, "shingles", partial(RaggedArray.of_bytes, dtype=np.uint64), similarity
    )
    signature_counts = parts.groupBy("signature").agg(
        count("*").alias("holders"), F.min("node").alias("first")
    )
    shared_parts = parts.join(
        scratch.store(signature_counts.where(col("holders") > 1)), "signature"
    )
    set_window = Window.partitionBy("node", "edition", "band")
    frequency_rank = row_number().over(
        set_window.orderBy(desc("holders"), desc("signature"))
    )
    is_rare = frequency_rank >= col("parts") - col("allowance")
    rare_parts = shared_parts.withColumn("is_rare", is_rare).where("is_rare")
    return rare_parts.select(
        xxhash64("band", "first").alias("bucket"), "node", "size"
    ).distinct()


def _explode_signatures(
    df: DataFrame,
    column: str,
    to_sets: Callable[[pa.Array], RaggedArray],
    similarity: Similarity,
) -> DataFrame:
    """Return one row per ``signature``, with its set's part count in that band as ``parts``."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, column):
            sets = to_sets(batch[column])
            primary_parts, secondary_parts = similarity.parts(sets)
            for parts in (
                parts for parts in (primary_parts, secondary_parts) if len(parts.sets)
            ):
                signatures = parts.signatures
                yield (
                    batch["node"].take(parts.sets),
                    sets.sizes[parts.sets],
                    np.bitwise_xor.reduceat(signatures.values, signatures.offsets[:-1]),
                    1 + np.isin(parts.sets, secondary_parts.sets),
                    parts.band,
                    parts.allowance,
                    pa.ListArray.from_arrays(signatures.offsets, signatures.values),
                )

    with_signatures = map_batches(
        df.select("node", column), compute_signatures, PARTS_SCHEMA
    )
    with_counts = with_signatures.withColumn("parts", size("signatures"))
    return with_counts.withColumn("signature", explode("signatures")).drop("signatures")
