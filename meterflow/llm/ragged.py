"""Variable-length rows stored as flat value and offset arrays for vectorized NumPy operations."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def iter_chunk_bounds(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of about ``chunk_size`` values, without splitting a row."""
    split_points = np.searchsorted(
        offsets, np.arange(chunk_size, offsets[-1], chunk_size)
    )
    return pairwise([0, *np.unique(np.append(split_points, len(offsets) - 1)).tolist()])


class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; every value belongs to a row."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: type = np.int32) -> Self:
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_bytes(cls, texts: pa.Array | Sequence[str | bytes]) -> Self:
        """Build one row of bytes per string or binary value. Values must not be null."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts)).cast(
            pa.large_binary()
        )
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def concatenate(cls, arrays: Sequence[Self]) -> Self:
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, start: int, end: int) -> Self:
        """Return the rows in ``[start, end)`` without copying their values."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> Self:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def keep(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def join(self, group_offsets: np.ndarray) -> Self:
        """Concatenate consecutive rows into one row per group, delimited by ``group_offsets``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def append(self, value: int) -> Self:
        """Return a copy with ``value`` appended to every row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one entry per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        buffers = [None, *map(pa.py_buffer, buffers)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self) -> list[str]:
        return (
            self.to_binary().cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
