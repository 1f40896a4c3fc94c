"""Conversions between Arrow list columns and NumPy matrices, for kernels that run on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a batch of vectors and its intermediate results fit in the CPU cache.
BATCH_ROWS = 384


def row_batches(n_rows: int) -> list[slice]:
    """Split ``n_rows`` rows into slices of at most ``BATCH_ROWS``. Returns one slice even for empty input."""
    return [
        slice(start, start + BATCH_ROWS)
        for start in range(0, max(n_rows, 1), BATCH_ROWS)
    ]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack a column of vectors into a float64 matrix. Raises ``ValueError`` if any length differs from ``dim``."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False)
    if (lengths != dim).any():
        raise ValueError(
            f"expected vectors of {dim} values, found one of {lengths[lengths != dim][0]}"
        )
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(lengths), dim)


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to an Arrow array of scalars, or a matrix to a list array with one vector per row."""
    if values.ndim == 1:
        return pa.array(values)
    n_rows, dim = values.shape
    offsets = pa.array(np.arange(n_rows + 1) * dim, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
