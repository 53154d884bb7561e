"""Ragged arrays: variable-length rows in a flat buffer, used for texts, words and tokens."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type | str = np.uint8) -> Self:
        """Reinterpret a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, byte_offsets, data = column.buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> Self:
        """Build a ragged array from a column of numeric lists. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(), lengths)

    @classmethod
    def stacked(cls, arrays: Sequence[Self]) -> Self:
        """Stack the rows of one or more ragged arrays, preserving order."""
        lengths = np.concatenate([array.lengths() for array in arrays])
        return cls.of_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def sums(self) -> np.ndarray:
        """Sum each row of 64-bit integers, wrapping around on overflow."""
        return np.diff(prefix_sums(self.values, self.values.dtype)[self.offsets])

    def take(self, indices: np.ndarray) -> Self:
        lengths = self.lengths()[indices]
        return self.of_lengths(
            self.values[concat_ranges(self.starts[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate adjacent rows into groups bounded by the row indices in ``group_offsets``."""
        return type(self)(self.values, self.offsets[group_offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        byte_offsets = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, byte_offsets, data])

    def to_strings(self) -> pa.StringArray:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.string())


def prefix_sums(values: np.ndarray, dtype: type | np.dtype = np.int64) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = prefix_sums(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from its predecessor."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to run offsets, including the final end offset."""
    return np.append(np.flatnonzero(is_start), len(is_start))
