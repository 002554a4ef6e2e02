"""Ragged arrays stored as flat NumPy values plus list sizes, to avoid per-row loops in tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array."""
    return np.cumsum(sizes) - sizes


def concat_ranges(
    start_values: np.ndarray, sizes: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate the ranges defined by each start value and size into one flat array."""
    return (start_values - starts(sizes) * step).repeat(sizes) + np.arange(
        0, sizes.sum() * step, step
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of lists totalling at most `limit` values. A longer list gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            ends.searchsorted(ends[start] - sizes[start] + limit, "right"), start + 1
        )
        yield slice(start, stop)
        start = stop


def from_arrow(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of an Arrow list array."""
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


def to_arrow(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values
    )
