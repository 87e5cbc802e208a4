"""Convert between Arrow list columns and NumPy matrices for dense linear algebra on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray, num_cols: int) -> np.ndarray:
    return (
        pc.list_flatten(list_array).to_numpy().astype(np.float64).reshape(-1, num_cols)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )
