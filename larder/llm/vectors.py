"""Shared helpers for the embedding operators: vector validation, sampling and NumPy conversion."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, size, xxhash64


def select_id_and_vector(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    return rows.select(
        col(vec_id).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )


def has_valid_id_and_vector() -> Column:
    """Return a predicate for rows with a non-null id and a finite, nonzero vector."""
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    return coalesce(is_valid, lit(False))


def count_and_width(rows: DataFrame) -> tuple[int, int]:
    count, width = rows.agg(F.count("*"), F.max(size("vector"))).first()
    return count, width or 1


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones to ``width``."""
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def directions(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def sample_rows(rows: DataFrame, count: int, wanted: int) -> DataFrame:
    """Deterministically sample up to ``wanted`` of the ``count`` rows, regardless of partitioning."""
    sample_key = xxhash64("id", "vector") / 2.0**64 + 0.5
    return (
        rows.filter(sample_key <= (2 * wanted + 50) / max(count, 1))
        .orderBy(sample_key)
        .limit(wanted)
    )
