"""Convex hulls and diameters of point sets stored as arrays of `[x, y]` pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, arrow_udf, transform

from roadtide.functions import geometry, ragged


def convex_hull(points: Column) -> Column:
    """Return the unordered hull vertices. Partial hulls can be concatenated and reduced again."""
    return arrow_udf(_quickhull, "array<array<double>>")(points)


def diameter(vertices: Column) -> Column:
    """Return the maximum pairwise distance. This is O(n^2), so reduce large point sets first."""

    def max_distance_from(a: Column) -> Column:
        return array_max(
            transform(vertices, lambda b: geometry.norm(a[0] - b[0], a[1] - b[1]))
        )

    return array_max(transform(vertices, max_distance_from))


def _quickhull(sets: pa.Array) -> pa.Array:
    """Run vectorized Quickhull on all sets, splitting each edge at its farthest outside point."""
    pairs = sets.flatten()
    sizes = sets.value_lengths().fill_null(0).to_numpy()
    x, y = pairs.flatten().to_numpy().reshape(-1, 2).T
    set_ids = np.arange(len(sizes)).repeat(sizes)
    x_order = np.lexsort((y, x, set_ids))
    ends = np.cumsum(sizes)
    leftmost = x_order[(ends - sizes)[set_ids]]
    rightmost = x_order[ends[set_ids] - 1]
    is_vertex = np.zeros(len(x), bool)
    is_vertex[leftmost] = is_vertex[rightmost] = True
    candidates = np.tile(np.arange(len(x)), 2)
    a = np.r_[leftmost, rightmost]
    b = np.r_[rightmost, leftmost]
    while len(candidates):
        cross = (x[b] - x[a]) * (y[candidates] - y[a]) - (y[b] - y[a]) * (
            x[candidates] - x[a]
        )
        outside = np.flatnonzero((cross > 0) & ~is_vertex[candidates])
        outside = outside[np.lexsort((-cross[outside], a[outside]))]
        candidates = candidates[outside]
        a = a[outside]
        b = b[outside]
        _, group_starts, counts = np.unique(a, return_index=True, return_counts=True)
        farthest = candidates[group_starts].repeat(counts)
        is_vertex[farthest] = True
        candidates = np.tile(candidates, 2)
        a = np.r_[a, farthest]
        b = np.r_[farthest, b]
    return ragged.to_arrow(
        pairs.filter(is_vertex), np.bincount(set_ids[is_vertex], minlength=len(sizes))
    )
