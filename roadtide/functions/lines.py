"""Column functions for polylines stored in the `xs` and `ys` array columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    expr,
    inline,
    size,
    when,
)

from roadtide.functions import ragged

# Batch size for simplification. Each point needs about 100 bytes of working memory.
POINTS_PER_BATCH = 50_000

_SEGMENT_LENGTH_SQL = "sqrt(pow(xs[i] - xs[i - 1], 2) + pow(ys[i] - ys[i - 1], 2))"


def length() -> Column:
    return expr(
        f"aggregate(sequence(1, size(xs) - 1), 0D, (so_far, i) -> so_far + {_SEGMENT_LENGTH_SQL})"
    )


def cumulative_distances() -> Column:
    """Return the cumulative distance along the line at each point. Intended for short lines."""
    append_sql = f"array_append(so_far, so_far[i - 1] + {_SEGMENT_LENGTH_SQL})"
    return expr(
        f"aggregate(sequence(1, size(xs) - 1), array(0D), (so_far, i) -> {append_sql})"
    )


def explode_points() -> Column:
    """Explode the line into one `x, y` row per point."""
    return inline(arrays_zip("xs", "ys")).alias("x", "y")


def explode_segments() -> Column:
    """Explode the line into one `x1, y1, x2, y2` row per segment."""
    endpoints = (
        expr(f"slice({axis}, {start}, size(xs) - 1)")
        for start in (1, 2)
        for axis in ("xs", "ys")
    )
    return inline(arrays_zip(*endpoints)).alias("x1", "y1", "x2", "y2")


def drop_consecutive_duplicates() -> dict[str, Column]:
    """Return `xs` and `ys` with consecutive duplicate points removed."""
    differs_from_previous = "i = 0 OR xs[i] != xs[i - 1] OR ys[i] != ys[i - 1]"
    return {
        axis: expr(f"filter({axis}, (value, i) -> {differs_from_previous})")
        for axis in ("xs", "ys")
    }


def line_substring(
    distances_col: str, start_col: str, end_col: str
) -> dict[str, Column]:
    """Return `xs` and `ys` between two distances. `distances_col` holds `cumulative_distances`."""

    def interpolate(values: Column, distance: Column) -> Column:
        idx = size(F.filter(distances, lambda d: d < distance))
        fraction = (distance - distances[idx - 1]) / (
            distances[idx] - distances[idx - 1]
        )
        interpolated = values[idx - 1] + fraction * (values[idx] - values[idx - 1])
        return array(
            when(distances[idx] == distance, values[idx]).otherwise(interpolated)
        )

    def slice_axis(values: Column) -> Column:
        interior = F.filter(
            values, lambda _, i: (distances[i] > start) & (distances[i] < end)
        )
        return concat(interpolate(values, start), interior, interpolate(values, end))

    distances = col(distances_col)
    start = col(start_col)
    end = col(end_col)
    return {axis: slice_axis(col(axis)) for axis in ("xs", "ys")}


def to_wkt() -> Column:
    """Format the line as WKT with 0.1 mm precision."""
    point_sql = "concat(CAST(x AS decimal(18, 4)), ' ', CAST(y AS decimal(18, 4)))"
    points_sql = f"array_join(zip_with(xs, ys, (x, y) -> {point_sql}), ',')"
    return expr(f"concat('LINESTRING(', {points_sql}, ')')")


def simplified_positions(tolerance: float) -> Column:
    """Return the 1-based positions of the points retained by Douglas-Peucker simplification."""

    @arrow_udf("array<int>")
    def positions(xs: pa.Array, ys: pa.Array) -> pa.Array:
        return _simplify_lines(xs, ys, tolerance)

    return positions("xs", "ys")


def _simplify_lines(xs: pa.Array, ys: pa.Array, tolerance: float) -> pa.Array:
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for batch in ragged.batch_slices(
        xs.value_lengths().fill_null(0).to_numpy(), POINTS_PER_BATCH
    ):
        (x, sizes), (y, _) = ragged.from_arrow(xs[batch]), ragged.from_arrow(ys[batch])
        starts = ragged.starts(sizes)
        retained = _douglas_peucker(x, y, starts, starts + sizes - 1, tolerance)
        line_ids = np.searchsorted(starts, retained, side="right") - 1
        chunks.append(
            ragged.to_arrow(
                (retained - starts[line_ids] + 1).astype(np.int32),
                np.bincount(line_ids),
            )
        )
    return pa.concat_arrays(chunks)


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run vectorized Douglas-Peucker on a batch of lines and return the retained point indices."""
    retained = [first, last]
    while (has_interior := last - first > 1).any():
        first, last = first[has_interior], last[has_interior]
        sizes = last - first - 1
        interior, starts = ragged.concat_ranges(first + 1, sizes), ragged.starts(sizes)
        px, py = (axis[interior] - axis[first].repeat(sizes) for axis in (x, y))
        dx, dy = ((axis[last] - axis[first]).repeat(sizes) for axis in (x, y))
        fraction = np.clip(
            (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1
        )
        dist = np.sqrt((px - fraction * dx) ** 2 + (py - fraction * dy) ** 2)
        max_dist = np.maximum.reduceat(dist, starts)
        farthest = np.minimum.reduceat(
            np.where(dist == max_dist.repeat(sizes), interior, len(x)), starts
        )
        needs_split = max_dist > tolerance
        retained.append(farthest[needs_split])
        first, last = (
            np.r_[first[needs_split], farthest[needs_split]],
            np.r_[farthest[needs_split], last[needs_split]],
        )
    return np.unique(np.concatenate(retained))
