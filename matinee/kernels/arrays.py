"""Conversion and serialization helpers for Arrow columns and NumPy arrays."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_binary(values: np.ndarray, sizes: ArrayLike) -> pa.BinaryArray:
    """Pack consecutive slices of ``values`` into blobs so Spark transfers each as one value."""
    end_offsets = np.cumsum(sizes, dtype=np.int64) * values[:1].nbytes
    offsets = pa.array(np.r_[0, end_offsets], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(end_offsets), [None, offsets, pa.py_buffer(values)]
    )


def unpack_binary(blobs: Iterable[pa.BinaryScalar], dtype: DTypeLike) -> np.ndarray:
    """Decode blobs from :func:`pack_binary` into a single flat array."""
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), dtype)


def compress_array(values: np.ndarray) -> bytes:
    """Compress ``values`` losslessly with zstd after grouping bytes by position (byte shuffle)."""
    planes = values.reshape(-1, 1).view(np.uint8).T
    shape = np.array([len(planes), len(values), values[:1].size], np.int64)
    return b"".join([shape, *(pa.compress(plane.copy(), "zstd") for plane in planes)])


def decompress_array(
    blob: pa.BinaryScalar, dtype: DTypeLike, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Decode a :func:`compress_array` blob to a flat array, selecting ``row_indices`` if given."""
    buffer = blob.as_buffer()
    shape = np.frombuffer(buffer, np.int64, count=3)
    planes = pa.decompress(buffer.slice(shape.nbytes), shape.prod(), "zstd")
    planes = np.frombuffer(planes, np.uint8).reshape(shape)
    selected = planes if row_indices is None else planes.take(row_indices, axis=1)
    return np.stack([plane.ravel() for plane in selected], axis=1).view(dtype).ravel()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices that reconstruct ``values``."""
    encoded = pa.array(values).dictionary_encode()
    unique_values, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_values, inverse[encoded.indices.to_numpy()]


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)]
    )
    return starts, np.diff(np.r_[starts, len(sorted_values)])
