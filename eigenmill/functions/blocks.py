"""Conversions between Arrow batches and the NumPy blocks (one row per point) that tasks operate on."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def from_columns(batch: pa.RecordBatch | pa.Table, names: Sequence[str]) -> np.ndarray:
    """Stack the given numeric columns into a float64 matrix, converting nulls to NaN."""
    return np.stack(
        [np.asarray(batch[name], dtype=np.float64) for name in names], axis=1
    )


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix, converting nulls to NaN."""
    return np.asarray(list_array.flatten(), dtype=np.float64).reshape(-1, width)


def matrix_to_list_array(block: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(block) + 1, dtype=np.int32) * block.shape[1]
    return pa.ListArray.from_arrays(offsets, block.ravel())


def pack(block: np.ndarray, points_per_value: int = 1) -> pa.Array:
    """Serialize a block to binary values, which Spark can cache and shuffle without decoding the numbers."""
    row_offsets = np.append(np.arange(0, len(block), points_per_value), len(block))
    byte_offsets = (row_offsets * block.shape[1] * 8).astype(np.int32)
    data = np.ascontiguousarray(block, dtype=np.float64).ravel()
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(values: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize the output of `pack` as a read-only matrix view."""
    if len(values) == 0:
        return np.empty((0, width))
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_type, values.offset + len(values) + 1
    )
    return np.frombuffer(data[int(offsets[values.offset]) : int(offsets[-1])]).reshape(
        -1, width
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between two small blocks with one matrix product, exact up to rounding."""
    result = left @ (-2 * right.T)
    result += np.einsum("ij,ij->i", left, left)[:, None]
    result += np.einsum("ij,ij->i", right, right)
    return np.maximum(result, 0, out=result)
