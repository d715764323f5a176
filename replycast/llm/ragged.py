"""Variable-length rows stored in one flat array, for vectorised NumPy operations on a whole batch of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: np.dtype) -> Self:
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> Self:
        """Create a zero-copy numeric view of a string or binary array. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stacked(cls, arrays: Sequence[Self]) -> Self:
        values, lengths = zip(
            *[(array.values, array.lengths) for array in arrays], strict=True
        )
        return cls.from_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        return RaggedArray(values, self.offsets)

    def slice(self, start: int, stop: int) -> Self:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(len(positions))
        return RaggedArray(self.values[positions], offsets)

    def filter(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def merged(self, row_offsets: np.ndarray) -> Self:
        """Concatenate the rows between consecutive ``row_offsets`` into a single row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def followed_by(self, value: int) -> Self:
        """Return a copy with ``value`` appended to each row."""
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def sums(self, dtype: np.dtype = np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def to_binary(self) -> pa.Array:
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *buffers]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)
