"""Passage-level deduplication using content-defined chunking.

A chunk boundary depends only on the few bytes around it. A passage is therefore split into the same
chunks regardless of its position, and an insertion changes only the adjacent chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from meterlake.llm.arrays import (
    SPACE,
    hash_slices,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)
from meterlake.llm.columns import (
    TEXT_KEY,
    PassthroughColumns,
    evaluate_once,
    with_text_key,
)
from meterlake.llm.tasks import Columns, rebatch_by_bytes, map_batches
from meterlake.operators.lookup import join_null_safe
from meterlake.sources.scratch import ScratchTables

# The gear hash is h = 2 * h + GEAR_TABLE[byte]. With 16 bits, it depends on the last 16 bytes only.
GEAR_TABLE = (splitmix64(np.arange(256)) >> 48).astype(np.uint16)
GEAR_WINDOW = 16

# Padding between texts. As a UTF-8 continuation byte, it never starts a character or a chunk.
PAD_BYTE = b"\x80"

NO_BOUNDARY_HASH = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class Chunking:
    """Chunker that splits where the gear hash is a local minimum within ``reach`` bytes.

    Chunks are about ``2 * reach`` bytes long, and far more uniform than with a hash threshold.
    Line starts take priority over word starts, and word starts over other characters. Where the hash
    has no local minimum, as in a run of dashes, chunks are split at ``max_bytes``.
    """

    reach: int = 16
    max_bytes: int = 128

    def __post_init__(self) -> None:
        if not 4 <= self.reach <= self.max_bytes // 2:
            raise ValueError("reach must be from 4 to half of max_bytes")

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each chunk's source row index, start and end byte offsets, and 64-bit digest."""
        padding = PAD_BYTE * max(self.reach, GEAR_WINDOW)
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(padding.join([b"", *contents, b""]), np.uint8)
        sizes = np.array([len(content) for content in contents], np.int64)
        text_starts = sizes_to_offsets(sizes + len(padding))[:-1] + len(padding)
        is_start = self._lowest_points(data)
        is_start[text_starts[sizes > 0]] = True

        def get_chunk_bounds() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            starts = np.flatnonzero(is_start)
            rows = np.searchsorted(text_starts, starts, "right") - 1
            next_starts = np.append(starts, len(data))[1:]
            return rows, starts, np.minimum(next_starts, (text_starts + sizes)[rows])

        _, starts, ends = get_chunk_bounds()
        split_counts = (ends - starts - 1) // self.max_bytes
        forced_starts = np.repeat(
            starts, split_counts
        ) + self.max_bytes * concat_ranges(1, split_counts)
        for _ in range(3):
            forced_starts -= _is_continuation(data[forced_starts])
        is_start[forced_starts] = True
        rows, starts, ends = get_chunk_bounds()
        digests = hash_slices(data, starts, ends - starts).view(np.int64)
        return rows, starts - text_starts[rows], ends - text_starts[rows], digests

    def _lowest_points(self, data: np.ndarray) -> np.ndarray:
        prev_bytes = data[:-1]
        scores = np.full(len(data), NO_BOUNDARY_HASH, np.uint16)
        scores[1:] = gear_hashes(prev_bytes) >> 2
        scores[1:] += (
            (prev_bytes != ord("\n")).astype(np.uint16) + (prev_bytes > SPACE)
        ) << 14
        scores[_is_continuation(data)] = NO_BOUNDARY_HASH
        rolling_min, window = scores, 1
        while window < self.reach:
            step = min(window, self.reach - window)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window = window + step
        inner = scores[self.reach : -self.reach]
        is_local_min = (inner < rolling_min[: len(inner)]) & (
            inner <= rolling_min[self.reach + 1 :]
        )
        return np.pad(is_local_min, self.reach)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte, doubling the window to avoid a per-byte loop."""
    hashes, window = GEAR_TABLE.take(data), 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 128, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the corpus, ordered by id, then position.

    A passage is a run of duplicate chunks totalling at least ``min_bytes``; common phrases are
    shorter and are kept. The first occurrence of every chunk is kept, as are partial chunks at both
    ends of a passage. The result adds ``removed_bytes``, and ``removed_spans`` with each passage's
    ``start`` and ``end`` as UTF-8 byte offsets into the original text.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty unless it is
    shorter than ``min_bytes``. Long texts are never truncated. Rows that share an id are not
    deduplicated against each other, so duplicate rows get the same result. Null ids sort last.
    Empty input produces an empty result.
    """
    keyed_docs = with_text_key(docs.select(col("doc_id").cast("long"), "text"))
    # Chunking twice is cheaper than materializing a row for every few words of the corpus.
    chunks = map_batches(
        keyed_docs,
        partial(_chunk_rows, chunking=chunking),
        "doc_id long, text_hash long, start int, end int, digest long",
    )
    with ScratchTables() as scratch:
        first_doc_id = F.min("doc_id").alias("first")
        digest_counts = chunks.groupBy("digest").agg(
            count("*").alias("n"), first_doc_id
        )
        duplicate_digests = scratch.store(digest_counts.where(col("n") > 1).drop("n"))
        spans = _find_duplicate_passages(
            chunks.join(duplicate_digests, "digest"), min_bytes
        )
        spans = scratch.keep(scratch.store(spans))

    removed_spans = col("removed_spans")
    cleaned_text = evaluate_once(col("text").cast("binary"), _remove_spans)
    output_columns = {
        "text": when(isnull(removed_spans), col("text")).otherwise(cleaned_text),
        "removed_bytes": coalesce("removed_bytes", lit(0)),
        "removed_spans": coalesce(removed_spans, array()),
    }
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    joined = join_null_safe(with_text_key(passthrough.rows), spans, TEXT_KEY, "left")
    return passthrough.restore(
        joined.withColumns(output_columns), "removed_bytes", "removed_spans"
    )


def _remove_spans(content: Column) -> Column:
    segments = zip_with(
        array_prepend("removed_spans.end", 0),
        array_append("removed_spans.start", octet_length(content)),
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def _find_duplicate_passages(duplicate_chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Find the passages to remove, given duplicate chunks and the ``first`` id containing each."""
    text_window = Window.partitionBy(*TEXT_KEY)
    length = col("end") - col("start")
    first_start = F.min("start").over(Window.partitionBy(*TEXT_KEY, "digest"))
    is_first = col("doc_id").eqNullSafe(col("first")) & (col("start") == first_start)
    distinct_chunks = duplicate_chunks.repartition(*TEXT_KEY).distinct()
    later_occurrences = distinct_chunks.withColumn("is_first", is_first).where(
        ~col("is_first")
    )
    # Gaps and islands: end offset minus cumulative length is constant across contiguous chunks.
    run_id = col("end") - F.sum(length).over(text_window.orderBy("start"))
    runs = later_occurrences.withColumn("run", run_id).groupBy(*TEXT_KEY, "run")
    passages = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        passages.where(length >= min_bytes)
        .groupBy(*TEXT_KEY)
        .agg(
            F.sum(length).alias("removed_bytes"),
            sort_array(collect_list(struct("start", "end"))).alias("removed_spans"),
        )
    )


def _chunk_rows(
    batches: Iterator[pa.RecordBatch], chunking: Chunking
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        rows, *chunk_columns = chunking.chunks(batch["text"])
        yield *(batch[key].take(rows) for key in TEXT_KEY), *chunk_columns


def _is_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
