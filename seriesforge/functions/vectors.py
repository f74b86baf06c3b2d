"""Helpers for numeric vectors, stored as Spark array columns and processed as NumPy matrices."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def vector(values: Iterable[str]) -> str:
    """Assemble values into an array of doubles in the given order, filling nulls with 0."""
    return f"array({', '.join(f'coalesce(double({value}), 0D)' for value in values)})"


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a zero-copy matrix view of a non-empty Arrow array of equal-length lists."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
