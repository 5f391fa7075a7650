"""Cross-polytope locality-sensitive hashing (LSH): vectors at a small angle tend to share buckets.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Three rounds of random sign flips and a Hadamard transform approximate a random rotation, given
# about MIN_WIDTH dimensions or more.
ROUNDS = 3
MIN_WIDTH = 32

# Use far more buckets than vectors to keep random collisions rare.
BUCKETS_PER_VECTOR = 64

CALIBRATION_PAIRS = 2_000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash tables of ``2 ** bits`` buckets each, for vectors zero-padded to ``width`` components.

    A bucket id encodes the nearest signed axis for each of several rotations of a vector.
    """

    width: int
    bits: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        dimension: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> CrossPolytopeHash:
        """Choose enough buckets for ``num_vectors`` and enough tables for ``recall`` at ``cosine``.

        Collision probability depends only on a pair's angle, so it is estimated from random pairs.
        """
        width = max(1 << (dimension - 1).bit_length(), MIN_WIDTH)
        table = cls(
            width,
            (BUCKETS_PER_VECTOR * max(num_vectors, 1)).bit_length(),
            1,
            probes,
            seed,
        )
        left, orthogonal = np.random.default_rng(seed).normal(
            size=(2, CALIBRATION_PAIRS, width)
        )
        left = normalise_rows(left)
        orthogonal = normalise_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_codes = table.buckets(left)[:, 0]
        right_codes = table.buckets(right)[:, 0]
        collisions = (
            ((left_codes[:, :1] == right_codes) | (right_codes[:, :1] == left_codes))
            .any(axis=1)
            .sum()
        )
        collision_prob = (
            max(collisions - 2 * math.sqrt(collisions), 1) / CALIBRATION_PAIRS
        )
        return replace(
            table, tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids to probe, indexed by vector and table.

        The vector's primary bucket comes first, followed by those most likely to hold a neighbour.
        Bucket ids are offset by table, so later tables have higher ids.
        """
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        table_buckets = [
            (t << self.bits) + self._probe(columns, t) for t in range(self.tables)
        ]
        return np.stack(table_buckets, axis=1)

    def _probe(self, columns: np.ndarray, table_index: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_index])
        num_vectors = columns.shape[1]
        rows = np.arange(columns.shape[1])[:, None]
        codes = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1), np.float32)
        for remaining_bits in range(self.bits, 0, -self.width.bit_length()):
            # The last polytope uses only as many axes as the remaining bits can encode.
            bits = min(remaining_bits, self.width.bit_length())
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (ROUNDS, self.width, 1)):
                rotated = hadamard(rotated * signs)
            axes = rotated[: 1 << (bits - 1)].T
            vertices, gaps = _top_k_with_gaps(np.hstack([axes, -axes]), self.probes)
            codes = (codes[:, :, None] << bits | vertices[:, None, :]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(num_vectors, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = codes[rows, best_probes]
            costs = costs[rows, best_probes]
        return codes


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalised fast Walsh-Hadamard transform to each column. Overwrites the input."""
    width, num_columns = columns.shape
    result = np.empty_like(columns)
    for level in range(width.bit_length() - 1):
        src, dst = (
            array.reshape(-1, 2, num_columns << level) for array in (columns, result)
        )
        np.add(src[:, 0], src[:, 1], out=dst[:, 0])
        np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
        columns, result = result, columns
    return columns


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_with_gaps(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` values and their gaps to the row maximum."""
    values, rows = np.ascontiguousarray(values), np.arange(len(values))
    top_indices, top_values = [], []
    for _ in range(min(k, values.shape[1])):
        top_indices.append(values.argmax(axis=1))
        top_values.append(values[rows, top_indices[-1]])
        values[rows, top_indices[-1]] = -np.inf
    return np.stack(top_indices, axis=1), top_values[0][:, None] - np.stack(
        top_values, axis=1
    )
