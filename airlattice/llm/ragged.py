"""Ragged arrays: variable-length rows stored as flat values and offsets, for vectorised text processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def bounded_spans(
    offsets: np.ndarray, max_values: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Split the rows into `(start, stop)` spans within both limits. A row over `max_values` gets its own span."""
    start = 0
    while start < len(offsets) - 1:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield start, stop
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`. Texts are stored as rows of UTF-8 bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_arrow(cls, array: pa.Array, dtype: str = "u1") -> Self:
        """Return a view of a string or binary array without nulls, reinterpreting its bytes as `dtype`."""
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
    def from_stretches(cls, parts: Sequence[Self]) -> Self:
        """Concatenate single-row parts into one row. If there is only one part, its rows are preserved."""
        return cls(
            np.concatenate([part.values for part in parts]),
            sum(part.offsets for part in parts),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def span(self, start: int, stop: int) -> Self:
        """Return a view of the rows in `[start, stop)`."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, row_indices: np.ndarray) -> Self:
        lengths = self.lengths[row_indices]
        return Ragged.from_lengths(
            self.values[concat_ranges(self.offsets[row_indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def to_binary(self) -> pa.Array:
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)
