"""Vectorized NumPy helpers for batches of texts or sets concatenated into one flat array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = 0x20

# Slices up to this length use vectorized hashing, eight bytes per step; longer ones use a loop.
SHORT_SLICE_BYTES = 128

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
        """View a string or binary column as rows of ``dtype`` values; nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray | slice) -> RaggedArray:
        sizes = self.offsets[1:][rows] - self.offsets[:-1][rows]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.offsets[:-1][rows], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving all rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in range(len(sorted_rows)):
            sorted_rows[row].sort()
        is_first = np.ones(len(sorted_rows.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def to_binary(self) -> pa.Array:
        """Serialize each row as binary, which Spark transfers much faster than a numeric array."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def find_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets and byte lengths of the space-delimited words in each text."""
    is_delimiter = np.ones(len(texts.values) + 2, bool)
    np.equal(texts.values, SPACE, out=is_delimiter[1:-1])
    before = is_delimiter[:-1].copy()
    after = is_delimiter[1:].copy()
    before[texts.offsets] = after[texts.offsets] = True
    starts = np.flatnonzero(before > is_delimiter[1:])
    ends = np.flatnonzero(after > is_delimiter[:-1])
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), ends - starts


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=1)


def leading_bytes(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the first eight bytes of each slice, zero-padded."""
    return windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection where each input bit affects all output bits."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice."""
    windows = eight_byte_windows(data)
    seeds = splitmix64(np.arange(SHORT_SLICE_BYTES + 1)).take(lengths, mode="clip")
    hashes = splitmix64(seeds ^ leading_bytes(windows, starts, lengths))
    pending = np.flatnonzero((lengths > 8) & (lengths <= SHORT_SLICE_BYTES))
    offset = 8
    while len(pending):
        next_blocks = leading_bytes(
            windows, starts[pending] + offset, lengths[pending] - offset
        )
        hashes[pending] = splitmix64(hashes[pending] ^ next_blocks)
        offset += 8
        pending = pending[lengths[pending] > offset]
    for row in np.flatnonzero(lengths > SHORT_SLICE_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(
            data[starts[row] : starts[row] + lengths[row]]
        )
    return hashes
