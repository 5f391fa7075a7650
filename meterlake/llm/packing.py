"""Sequence packing: combine documents into padding-free sequences with balanced training cost."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
)

from meterlake.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from meterlake.llm.tasks import Columns, map_batches, slice_texts_by_bytes
from meterlake.llm.tokenizer import load_encoder

ID_BYTES = 4
PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCES_SCHEMA = (
    "token_ids binary, cost double, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in PIECE_FIELDS)}>>"
)

SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    The training cost of a piece of ``n`` tokens is ``n + n * n / (12 * model_width)``, covering a
    transformer's dense layers plus causal attention within the piece. Documents are packed in
    shards of about ``shard_tokens`` to bound memory use per task.
    """

    max_tokens: int = 1024
    end_id: int = 0
    model_width: int = 768
    shard_tokens: int = 2**22

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.model_width, self.shard_tokens) < 1:
            raise ValueError(
                "max_tokens, model_width and shard_tokens must be positive"
            )

    def cost(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        return n_tokens + n_tokens * n_tokens / (12 * self.model_width)

    def capacities(self, n_tokens: int) -> list[int]:
        """Return sequence lengths that sum to ``n_tokens``: full sequences, then powers of two."""
        n_full, remainder = divmod(n_tokens, self.max_tokens)
        powers = (1 << bit for bit in reversed(range(remainder.bit_length())))
        return [self.max_tokens] * n_full + [
            power for power in powers if remainder & power
        ]


def pack_documents(
    docs: DataFrame, tokenizer: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    Output columns are ``sequence_id``, ``token_ids`` (little-endian uint32), the estimated ``cost``
    and the sequence's ``pieces``, used to build the attention mask. Each document is encoded as its
    tokens followed by the EOS token (``end_id``), and every token belongs to exactly one piece.

    No padding is needed: each shard ends with at most one shorter sequence per power of two.
    Partitions are packed independently and in row order, which avoids a shuffle and preserves any
    mixture the rows are sorted into. Sequence ids are unique but depend on the partitioning.

    Null or empty text encodes to just the EOS token, and null ids are passed through. Rows are not
    deduplicated. Documents of equal length are placed in input order. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, token_ids in _encode_shards(batches, encoder.value.ids, config):
            yield from _build_sequences(doc_ids, token_ids, config)

    sequences = map_batches(
        docs.select(col("doc_id").cast("long"), "text"),
        pack_partition,
        SEQUENCES_SCHEMA,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and their CRC-32.

    ``start`` is the piece's token offset in its document; ``offset`` is its offset in the sequence.
    """
    byte_offset, byte_length = (
        col(name).cast("int") * ID_BYTES for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    return pieces.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, byte_length)
    ).select(
        *("doc_id", "start", "length", crc32("token_ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "token_ids"),
    )


def assign_pieces(lengths: np.ndarray, config: PackingConfig) -> np.ndarray:
    """Return (sequence, document, start, length) assignments that fill every sequence exactly.

    Greedily assigns the longest pending piece to the lowest-cost sequence with enough capacity. If
    it fits nowhere, it fills the sequence with the most free capacity and the remainder is
    requeued. A document longer than ``max_tokens`` is therefore split into full sequences first.
    """
    free_capacity = config.capacities(int(lengths.sum()))
    costs = [0.0] * len(free_capacity)
    pending = sorted(
        (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths.tolist())
    )
    # Piece lengths never increase, so a sequence moved to the cost heap can fit any later piece.
    capacity_heap = sorted(
        (-capacity, seq_idx) for seq_idx, capacity in enumerate(free_capacity)
    )
    cost_heap: list[tuple[float, int]] = []
    assignments = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        while capacity_heap and capacity_heap[0][0] <= neg_length:
            _, seq_idx = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
        _, seq_idx = heapq.heappop(cost_heap or capacity_heap)
        length = min(-neg_length, free_capacity[seq_idx])
        assignments.append((seq_idx, doc_idx, start, length))
        free_capacity[seq_idx] -= length
        costs[seq_idx] += config.cost(length)
        if free_capacity[seq_idx]:
            heapq.heappush(capacity_heap, (-free_capacity[seq_idx], seq_idx))
        if neg_length + length:
            heapq.heappush(pending, (neg_length + length, doc_idx, start + length))
    return np.array(sorted(assignments), np.int64).reshape(-1, 4)


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], RaggedArray],
    config: PackingConfig,
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield (document ids, token ids) per shard, with the EOS token appended to each document."""
    doc_ids: list[pa.Array] = []
    token_ids: list[np.ndarray] = []
    sizes: list[np.ndarray] = []

    def build_shard() -> tuple[pa.Array, RaggedArray]:
        return pa.concat_arrays(doc_ids), RaggedArray.of_sizes(
            np.concatenate(token_ids), np.concatenate(sizes)
        )

    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], config.shard_tokens // 4):
            encoded = encode(batch["text"][row_slice])
            doc_ids.append(batch["doc_id"][row_slice])
            token_ids.append(
                np.insert(encoded.values, encoded.offsets[1:], config.end_id)
            )
            sizes.append(encoded.sizes + 1)
            if sum(map(len, token_ids)) >= config.shard_tokens:
                yield build_shard()
                doc_ids, token_ids, sizes = [], [], []
    if doc_ids:
        yield build_shard()


def _build_sequences(
    doc_ids: pa.Array, token_ids: RaggedArray, config: PackingConfig
) -> Iterator[Columns]:
    """Pack a shard and yield its sequences' token ids, costs and pieces in batches."""
    pieces = assign_pieces(token_ids.sizes, config)
    batch_ends = np.flatnonzero(np.diff(pieces[:, 0] // SEQUENCES_PER_BATCH)) + 1
    for batch in np.split(pieces, batch_ends):
        seq_idx, doc_idx, start, length = batch.T
        seq_idx = seq_idx - seq_idx[0]
        piece_offsets = sizes_to_offsets(np.bincount(seq_idx))
        token_offsets = sizes_to_offsets(length)
        tokens = token_ids.values[
            concat_ranges(token_ids.offsets[doc_idx] + start, length)
        ].astype("<u4", copy=False)
        offset = token_offsets[:-1] - token_offsets[piece_offsets[seq_idx]]
        fields = [
            doc_ids.take(doc_idx),
            start,
            length,
            token_ids.sizes[doc_idx],
            offset,
        ]
        yield (
            RaggedArray(tokens, token_offsets[piece_offsets]).to_binary(),
            np.bincount(seq_idx, config.cost(length)),
            pa.ListArray.from_arrays(
                piece_offsets, pa.StructArray.from_arrays(fields, PIECE_FIELDS)
            ),
        )
