"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) for finite vectors with a non-null id."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    return typed.where(col("vec_id").isNotNull() & is_finite)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the lexicographically largest embedding."""
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension, which is at least 1."""
    count, max_dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, max(max_dimension or 0, 1)


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padded to ``dimension``."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    has_value = np.arange(dimension) < embeddings.value_lengths().to_numpy()[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix
