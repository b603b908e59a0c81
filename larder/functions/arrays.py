"""Arrow/NumPy conversions and pairwise distances for batches of vectors on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHE_BLOCK_CELLS = 1 << 18


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert an N-dimensional array to nested Arrow lists, one per entry of its first axis."""
    list_array = pa.array(values.ravel())
    for axis in range(values.ndim - 1, 0, -1):
        num_lists = int(np.prod(values.shape[:axis]))
        offsets = np.arange(num_lists + 1, dtype=np.int32) * values.shape[axis]
        list_array = pa.ListArray.from_arrays(offsets, list_array)
    return list_array


def masked_lists(mask: np.ndarray, values: np.ndarray) -> pa.Array:
    """Return one list per row of the boolean ``mask``, holding the ``values`` that row selects."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[np.nonzero(mask)[1]])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between the rows of ``a`` and ``b`` in one matmul."""
    left = np.column_stack([a, (a * a).sum(axis=1), np.ones(len(a))])
    right = np.column_stack([-2 * b, np.ones(len(b)), (b * b).sum(axis=1)])
    squared = left @ right.T
    return np.maximum(squared, 0, out=squared)


def cache_sized_slices(num_rows: int, num_cols: int) -> list[slice]:
    """Split the rows of a ``num_rows`` by ``num_cols`` matrix into slices that fit in CPU cache."""
    chunk_size = max(64, _CACHE_BLOCK_CELLS // max(num_cols, 1))
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]
