"""Executor-side NumPy helpers for hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_DENSE_COLUMNS = 2048
_MAX_SPARSE_PAIRS = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively to well-distributed 64-bit values, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to their start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding each slice's last row, is at most ``limit``."""
    bounds = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise(bounds))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


class RaggedArray(NamedTuple):
    """Variable-length lists stored in a flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty."""
        list_array = to_contiguous_array(list_array)
        lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    def to_arrow(self, null_mask: pa.Array | None = None) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values, mask=null_mask
        )

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each list as one binary value."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values.view(np.uint8))]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.from_arrow(self.to_arrow().take(indices))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each list by a boolean mask."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def distinct(self) -> RaggedArray:
        """Sort each list in ascending order and remove its duplicates."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return RaggedArray(values, self.offsets).where(is_first)

    def sums(self) -> np.ndarray:
        """Sum each list of integers or booleans. Sums of hashes wrap around on overflow."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.offsets]
        )


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the matrix of pairwise intersection sizes between two blocks of sets.

    Rare values are counted by enumerating pairs from inverted indexes, frequent values by matrix multiplication.
    """
    shape = len(left.lengths), len(right.lengths)
    values, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_index, right_index = (
        RaggedArray(
            sets.rows[np.argsort(side_codes)],
            lengths_to_offsets(np.bincount(side_codes, minlength=len(values))),
        )
        for sets, side_codes in zip((left, right), np.split(codes, [len(left.values)]))
    )
    pair_counts = left_index.lengths * right_index.lengths
    rare_codes = np.flatnonzero((pair_counts > 0) & (pair_counts <= _MAX_SPARSE_PAIRS))
    left_postings = left_index.take(rare_codes)
    right_postings = right_index.take(rare_codes[left_postings.rows])
    flat_indices = (
        np.repeat(left_postings.values, right_postings.lengths) * shape[1]
        + right_postings.values
    )
    sizes = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)

    def to_incidence_matrix(postings: RaggedArray, n_sets: int) -> np.ndarray:
        matrix = np.zeros((len(postings.lengths), n_sets), dtype=np.float32)
        matrix[postings.rows, postings.values] = 1
        return matrix

    frequent_codes = np.flatnonzero(pair_counts > _MAX_SPARSE_PAIRS)
    for start in range(0, len(frequent_codes), _DENSE_COLUMNS):
        chunk = frequent_codes[start : start + _DENSE_COLUMNS]
        sizes += (
            to_incidence_matrix(left_index.take(chunk), shape[0]).T
            @ to_incidence_matrix(right_index.take(chunk), shape[1])
        ).astype(np.int64)
    return sizes
