"""Embedding column helpers, and cosine similarity that is independent of position in a batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on the rounding error of a cosine similarity computed by matrix multiplication.
COSINE_TOLERANCE = 1e-12

_ELEMENTS_PER_BATCH = 1 << 18


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and finite, so cosine similarity is defined."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as matrix rows, preserving their dtype."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


class Directions:
    """Double-precision vectors with precomputed norms, for computing cosine similarity."""

    def __init__(self, matrix: np.ndarray) -> None:
        # Power-of-two scaling preserves cosines exactly and avoids over/underflow when squaring.
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        self._rows = np.ldexp(matrix.astype(np.float64, order="C"), -exponents)
        self._norms = np.sqrt((self._rows * self._rows).sum(axis=1))

    def units(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the L2-normalized vectors at `indices` (all by default)."""
        return self._rows[indices] / self._norms[indices, None]

    def cosines(
        self, idx: np.ndarray, other: "Directions", other_idx: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity for each pair of indices.

        Unlike with matrix multiplication, identical vector pairs always give identical results.
        """
        dots = np.empty(len(idx))
        batch_size = max(_ELEMENTS_PER_BATCH // self._rows.shape[1], 1)
        for start in range(0, len(idx), batch_size):
            batch = slice(start, start + batch_size)
            dots[batch] = (self._rows[idx[batch]] * other._rows[other_idx[batch]]).sum(
                axis=1
            )
        return dots / (self._norms[idx] * other._norms[other_idx])
