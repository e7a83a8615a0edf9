"""Embeddings table preprocessing and shared helpers for the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.llm.arrays import expand_ranges, list_view


def deduplicate_by_id(embeddings: DataFrame, *columns: str) -> DataFrame:
    """Select `vec_id` and `columns`, dropping null ids and keeping the maximum row per id, ordered by `columns`."""
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.struct(*columns).alias("row")
    ).dropna(subset="vec_id")
    return df.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def is_valid_vector(vector_col: str = "embedding") -> Column:
    """Check that a vector is non-null, non-zero and finite, so that its cosine similarity is defined."""
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def content_hash(*columns: str) -> Column:
    """Return a 128-bit hash of the given columns, used as a compact key for grouping duplicates."""
    return F.struct(
        F.xxhash64(F.lit(1), *columns).alias("high"),
        F.xxhash64(F.lit(2), *columns).alias("low"),
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int | None = None
) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded to the longest vector and to at least `min_width`.

    Each row is scaled by a power of two. This leaves cosine similarities bit-identical while preventing overflow and
    underflow when components are squared.
    """
    values, offsets = list_view(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), min_width or 1)))
    matrix.ravel()[
        expand_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_pair_cosines(
    left: np.ndarray, right: np.ndarray, l_idx: np.ndarray, r_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair of rows `left[l_idx[i]]` and `right[r_idx[i]]`.

    Rounding in a matrix product varies with position. This function gives bit-identical results for a pair wherever it
    is computed, so ties and threshold comparisons do not depend on partitioning.
    """
    left_norms, right_norms = (
        np.sqrt((matrix * matrix).sum(axis=1)) for matrix in (left, right)
    )
    step = max(1, 2**19 // left.shape[1])
    dots = [
        (left[l_idx[i : i + step]] * right[r_idx[i : i + step]]).sum(axis=1)
        for i in range(0, len(l_idx), step)
    ]
    return np.concatenate([[], *dots]) / (left_norms[l_idx] * right_norms[r_idx])
