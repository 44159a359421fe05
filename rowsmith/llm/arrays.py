"""NumPy views of a batch of rows, so that a task works on whole batches and not row by row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions `start .. start + length - 1` of every range, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    differs = np.ones(len(ordered), bool)
    differs[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(differs)


def slice_by_size(sizes: np.ndarray, target: int) -> Iterator[slice]:
    """Consecutive slices that cover all items. Each exceeds `target` by one item at most."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map whole numbers one-to-one to random-looking 64-bit ones, by a step of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths. Row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype: np.dtype = np.uint8) -> RaggedArray:
        """View strings or binary values, none of them null, as rows of numbers."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, rows: pa.Array) -> RaggedArray:
        return cls(
            rows.flatten().to_numpy(),
            lengths_to_offsets(rows.value_lengths().to_numpy()),
        )

    def to_binary(self) -> pa.Array:
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Other values in the same rows."""
        return RaggedArray(values, self.bounds)

    def where(self, wanted: np.ndarray) -> RaggedArray:
        """The same rows with only the wanted values."""
        places = np.flatnonzero(wanted)
        return RaggedArray(self.values[places], np.searchsorted(places, self.bounds))

    def ending_in(self, value: int) -> RaggedArray:
        """Every row with one more value at its end."""
        values = np.insert(self.values, self.bounds[1:], value)
        return RaggedArray(values, self.bounds + np.arange(len(self.bounds)))

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Per row, the total of `amounts`, which has one entry for each value."""
        totals = np.zeros(
            len(self), np.float64 if amounts.dtype.kind == "f" else np.int64
        )
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            amounts, self.bounds[:-1][filled], dtype=totals.dtype
        )
        return totals

    def tally(self, limit: int) -> tuple[RaggedArray, np.ndarray]:
        """Each row's different values, which must be below `limit`, and how often each occurs."""
        shift = int(limit - 1).bit_length()
        kind = np.uint32 if (len(self) + 1) << shift < 1 << 32 else np.uint64
        row_keys = np.arange(len(self) + 1, dtype=kind) << shift
        keys = np.sort(
            np.repeat(row_keys[:-1], self.lengths) | self.values.astype(kind)
        )
        starts = find_run_starts(keys)
        different = keys[starts]
        values = (different & ((1 << shift) - 1)).astype(np.int32)
        counts = np.diff(starts, append=len(keys))
        return RaggedArray(values, np.searchsorted(different, row_keys)), counts


@dataclass(frozen=True)
class SparseVectors:
    """One sparse vector per row: the dimensions in which it is not zero, and its entries there."""

    dimensions: RaggedArray
    entries: np.ndarray

    SCHEMA = "dimensions array<int>, entries array<float>"

    @classmethod
    def from_features(cls, features: RaggedArray, limit: int) -> SparseVectors:
        """Unit vectors of the square roots of feature counts, which damps the commonest ones."""
        dimensions, counts = features.tally(limit)
        totals = np.repeat(features.lengths.astype(np.float32), dimensions.lengths)
        return cls(dimensions, np.sqrt(counts.astype(np.float32) / totals))

    @classmethod
    def from_columns(cls, rows: pa.Table) -> SparseVectors:
        """The vectors in a table that has the columns of `SCHEMA`."""
        dimensions = RaggedArray.from_lists(rows["dimensions"].combine_chunks())
        return cls(
            dimensions, RaggedArray.from_lists(rows["entries"].combine_chunks()).values
        )

    def to_columns(self) -> dict[str, pa.Array]:
        entries = self.dimensions.with_values(self.entries.astype(np.float32))
        return {"dimensions": self.dimensions.to_lists(), "entries": entries.to_lists()}

    def __len__(self) -> int:
        return len(self.dimensions)

    def take(self, rows: np.ndarray) -> SparseVectors:
        lengths = self.dimensions.lengths[rows]
        places = ranges(self.dimensions.bounds[rows], lengths)
        dimensions = RaggedArray(
            self.dimensions.values[places], lengths_to_offsets(lengths)
        )
        return SparseVectors(dimensions, self.entries[places])

    def project(self, directions: Sequence[np.ndarray]) -> np.ndarray:
        """Every vector's dot product with every dense direction, one column per direction."""
        products = np.empty((len(self), len(directions)))
        places = self.dimensions.values.astype(np.intp)
        for column, direction in enumerate(directions):
            products[:, column] = self.dimensions.sums(direction[places] * self.entries)
        return products
