"""Word shingle sets, and signatures for cheaply pruning pairs that cannot be similar."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from meterlake.llm.arrays import (
    RaggedArray,
    find_words,
    hash_slices,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    translate,
)

# Lowercases ASCII letters and maps ASCII whitespace to spaces.
NORMALISATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Minimum ratio between the lower bounds of consecutive size bands.
BAND_RATIO = Fraction(3, 2)

# Multiplier on the required part count, so that a set's most frequent parts can be skipped.
PART_COUNT_FACTOR = 1.25

BITMAP_BITS_PER_SHINGLE = 2


def shingle_sets(texts: pa.Array, words: int) -> RaggedArray:
    """Return each text's distinct shingles of ``words`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    raw = RaggedArray.of_bytes(texts)
    normalised = RaggedArray(translate(raw.values, NORMALISATION_TABLE), raw.offsets)
    starts, lengths = find_words(normalised)
    # Zero-pad each text so that its shingles do not extend into the next text.
    offsets = starts.offsets[:-1] + np.arange(len(starts)) * words
    padded = np.zeros(len(lengths) + (len(starts) + 1) * words, np.uint64)
    padded[concat_ranges(offsets, starts.sizes)] = hash_slices(
        normalised.values, starts.values, lengths
    )
    hashes = padded[:-words].copy()
    for shift in range(1, words):
        hashes *= SHINGLE_HASH_MULTIPLIER
        hashes += padded[shift : shift - words]
    counts = np.maximum(starts.sizes - words + 1, np.minimum(starts.sizes, 1))
    return RaggedArray.of_sizes(
        splitmix64(hashes[concat_ranges(offsets, counts)]), counts
    ).distinct()


@dataclass(frozen=True)
class PartSignatures:
    """Part signatures for a batch of sets, each assigned to one size band.

    Any set similar to ``sets[i]`` in that band differs from it in at most ``allowance[i]`` of its
    ``signatures``.
    """

    sets: np.ndarray
    band: np.ndarray
    allowance: np.ndarray
    signatures: RaggedArray


@dataclass(frozen=True)
class Similarity:
    """Text similarity criterion: a Jaccard ``threshold`` on sets of ``words``-word shingles."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.01 <= self.threshold <= 1:
            raise ValueError("need one word at least, and a threshold from 0.01 to 1")

    @cached_property
    def _ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _band_starts(self) -> np.ndarray:
        """Size band lower bounds, spaced so similar sets fall in the same or adjacent bands."""
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(math.ceil(starts[-1] * max(BAND_RATIO, 1 / self._ratio)))
        return np.array(starts)

    def is_reached(self, overlap: ArrayLike, size_sum: ArrayLike) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return self._ratio.denominator * overlap >= self._ratio.numerator * (
            size_sum - overlap
        )

    def parts(self, sets: RaggedArray) -> Iterator[PartSignatures]:
        """Yield signatures for each set's own band, and the band below if it may contain a match.

        A pair is compared in the band of its smaller set. Each band splits the hash range into more
        parts than similar sets can have differences, so they match exactly on at least one part.
        """
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        non_empty = np.flatnonzero(sets.sizes)
        own_band = (
            np.searchsorted(self._band_starts, sets.sizes[non_empty], "right") - 1
        )
        probe_lower = numerator * sets.sizes[non_empty] <= denominator * (
            self._band_starts[own_band] - 1
        )
        for rows, band in (
            (non_empty, own_band),
            (non_empty[probe_lower], own_band[probe_lower] - 1),
        ):
            max_size = self._band_starts[band + 1] - 1
            part_counts = (
                PART_COUNT_FACTOR * (max_size * (denominator - numerator) // numerator)
            ).astype(np.int64) + 2
            max_mismatches = (
                np.minimum(sets.sizes[rows], max_size)
                * (denominator - numerator)
                // numerator
            )
            yield PartSignatures(
                rows,
                band,
                max_mismatches,
                _part_signatures(sets.take(rows), band, part_counts),
            )


def build_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, where each shingle toggles one bit."""
    width = math.ceil(BITMAP_BITS_PER_SHINGLE * sets.sizes.max() / 64) * 64
    bit_positions = sets.owners * width + (
        (sets.values & 0xFFFFFFFF) * width >> 32
    ).astype(np.int64)
    toggle_counts = np.bincount(bit_positions, minlength=len(sets) * width)
    return (
        np.packbits((toggle_counts & 1).astype(bool))
        .view(np.uint64)
        .reshape(len(sets), -1)
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise bitmap Hamming distances, a lower bound on the sets' symmetric difference."""
    if len(left) <= left.shape[1]:
        return np.stack(
            [np.bitwise_count(row ^ right).sum(axis=1, dtype=int) for row in left]
        )
    distances = np.zeros((len(left), len(right)), int)
    for left_words, right_words in zip(left.T, right.T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two arrays. Both must be non-empty and sorted ascending."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


def _part_signatures(
    sets: RaggedArray, band: np.ndarray, part_counts: np.ndarray
) -> RaggedArray:
    """Hash each part's band, index and shingles. Sets are sorted, so their parts are in order."""
    part_offsets = sizes_to_offsets(part_counts)
    part_indices = (sets.values >> 33).view(np.int64) * np.repeat(
        part_counts, sets.sizes
    ) >> 31
    part_sizes = np.bincount(
        np.repeat(part_offsets[:-1], sets.sizes) + part_indices,
        minlength=part_offsets[-1],
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets.values)])
    signatures = np.diff(prefix_sums[sizes_to_offsets(part_sizes)]) + splitmix64(
        concat_ranges(band << 40, part_counts)
    )
    return RaggedArray(signatures.view(np.int64), part_offsets)
