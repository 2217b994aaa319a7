"""Helpers for validating embeddings and converting them to NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    pmod,
    reverse,
    struct,
    xxhash64,
)

from weekledger.llm.arrays import RaggedArray
from weekledger.llm.frames import deduplicate_by_id


def select_ids_and_vectors(df: DataFrame) -> DataFrame:
    """Return one ``embedding`` per non-null ``vec_id``."""
    return deduplicate_by_id(
        df.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )


def is_valid_vector() -> Column:
    """Check that ``embedding`` is a non-zero vector with only finite components. Evaluates to null for a null vector."""
    all_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return all_finite & exists("embedding", lambda value: value != 0)


def vector_digest() -> Column:
    """Return a 128-bit hash key for ``embedding``. Spark sorts and groups it much faster than a float array."""
    return struct(xxhash64("embedding"), xxhash64(reverse("embedding"), lit(1)))


def sample_by_hash(vectors: DataFrame, n_vectors: int, sample_size: int) -> pa.Table:
    """Collect at most ``sample_size`` of the ``n_vectors`` vectors, sampled and ordered by the hash of ``vec_id``."""
    id_hash = xxhash64("vec_id")
    sample = vectors.select("vec_id", "embedding").where(
        pmod(id_hash, lit(max(n_vectors, 1))) < sample_size
    )
    return sample.orderBy(id_hash, "vec_id").limit(sample_size).toArrow()


def group_by_length(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct vector length with its row indices."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    return (
        (length, np.flatnonzero(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def as_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        RaggedArray.from_arrow(embeddings)
        .values.astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def to_normalized_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid vectors, first scaling by a power of two to avoid overflow or underflow when squaring."""
    matrix = as_matrix(embeddings)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
