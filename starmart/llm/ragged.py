"""Ragged arrays: variable-length rows stored in one flat array, with conversion to and from Arrow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, rows: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """Interpret an Arrow string or binary array without nulls as rows of ``dtype`` values."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        byte_offsets = np.frombuffer(offsets, np.int64)[rows.offset :][: len(rows) + 1]
        values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_bytes(self, dtype: DTypeLike = None) -> pa.Array:
        """Serialize each row to an Arrow binary value, casting to ``dtype`` first if given."""
        values = np.ascontiguousarray(self.values, dtype)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def merge_rows(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive offsets into a single row."""
        return RaggedArray(self.values, self.offsets[offsets])


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each flattened value within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
