"""Hashing and run arithmetic on flat NumPy arrays, for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadtide.functions import ragged


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, the end included, as little-endian numbers.

    What lies beyond the end reads as 0xFF, which UTF-8 never holds.
    """
    padded = np.concatenate([data, np.full(8, 0xFF, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span. No span may be empty."""
    pieces = (sizes + 7) // 8
    at = ragged.concat_ranges(starts, pieces, 8)
    left = (starts + sizes).repeat(pieces) - at
    values = uint64_windows(data)[at] << (8 * np.maximum(8 - left, 0)).view(np.uint64)
    return segment_sums(splitmix64(splitmix64(values) + left.view(np.uint64)), pieces)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each list of whole numbers or flags, and 0 for an empty list."""
    totals = np.zeros(len(sizes), np.uint64 if values.dtype == np.uint64 else np.int64)
    filled = sizes > 0
    totals[filled] = np.add.reduceat(
        values, ragged.starts(sizes)[filled], dtype=totals.dtype
    )
    return totals


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each flat value, the number of its list."""
    return np.arange(len(sizes)).repeat(sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the size of each run of rows that are equal in all columns."""
    edges = np.zeros(len(columns[0]) + 1, bool)
    edges[0] = edges[-1] = True
    for column in columns:
        edges[1:-1] |= column[1:] != column[:-1]
    at = edges.nonzero()[0]
    return at[:-1], at[1:] - at[:-1]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that exceed the limit by at most their last row."""
    firsts, _ = find_runs(ragged.starts(weights) // limit)
    return (slice(*edges) for edges in pairwise([*firsts.tolist(), len(weights)]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge half-open spans that overlap or touch, and return them in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flag the positions below `size` that lie in one of the ordered, disjoint spans."""
    edges = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [size]])
    return (np.arange(len(edges) - 1) % 2 == 1).repeat(np.diff(edges))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
