"""Planar geometry as Column expressions.

Coordinates are in EPSG:2163, in metres. A point is two double columns, and a line is two arrays
of doubles, `xs` and `ys`, which Spark, Parquet and Arrow can all copy as raw buffers.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    signum,
    sin,
    sqrt,
    try_divide,
    when,
)

# Sphere radius and centre of the EPSG:2163 Lambert azimuthal equal-area projection.
EARTH_RADIUS_M = 6_370_997.0
CENTRE_LATITUDE = 45.0
CENTRE_LONGITUDE = -100.0

# The projection maps the whole globe onto a disc of this radius.
PLANE_RADIUS_M = 2 * EARTH_RADIUS_M


class Segment(NamedTuple):
    """A line segment of a polyline or polygon ring."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of_row(cls) -> "Segment":
        return cls(*(col(name) for name in cls._fields))

    @classmethod
    def of_struct(cls, struct: Column) -> "Segment":
        return cls(*(struct[name] for name in cls._fields))


def project(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Project degrees to EPSG:2163 metres (Snyder, Map Projections: A Working Manual, chapter 24).

    The centre's antipode maps to the entire boundary of the disc, so the bottom point is used.
    """
    sin_centre, cos_centre = (
        f(math.radians(CENTRE_LATITUDE)) for f in (math.sin, math.cos)
    )
    dlon = radians(longitude - CENTRE_LONGITUDE)
    lat = radians(latitude)
    nz = sin(lat)
    ny = cos(lat) * sin(dlon)
    nx = cos(lat) * cos(dlon)
    denominator = 1 + sin_centre * nz + cos_centre * nx
    scale = EARTH_RADIUS_M * sqrt(2 / denominator)
    is_antipode = denominator < 1e-15
    return (
        when(is_antipode, 0.0).otherwise(scale * ny),
        when(is_antipode, -PLANE_RADIUS_M).otherwise(
            scale * (cos_centre * nz - sin_centre * nx)
        ),
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`. Null maps to `low`."""
    return least(greatest(value, lit(low)), lit(high))


def norm(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the Euclidean distance between two points, given their coordinate column names."""
    return norm(col(x2) - col(x1), col(y2) - col(y1))


def distance_to_segment(x: Column, y: Column, segment: Segment) -> Column:
    dx = segment.x2 - segment.x1
    dy = segment.y2 - segment.y1
    px, py = x - segment.x1, y - segment.y1
    fraction = clamp(try_divide(px * dx + py * dy, dx * dx + dy * dy), 0.0, 1.0)
    return norm(px - fraction * dx, py - fraction * dy)


def orientation(x: Column, y: Column, segment: Segment) -> Column:
    """Return 1 if the point is left of the directed segment, -1 if right and 0 if collinear."""
    x1, y1, x2, y2 = segment
    return signum((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))


def on_segment(x: Column, y: Column, segment: Segment) -> Column:
    return _boxes_overlap(Segment(x, y, x, y), segment) & (
        orientation(x, y, segment) == 0
    )


def crosses_eastward_ray(x: Column, y: Column, edge: Segment) -> Column:
    """Check whether the point's eastward ray crosses the edge. Vertices on the ray count as below."""
    ends_above = edge.y2 > y
    return ((edge.y1 > y) != ends_above) & ((orientation(x, y, edge) > 0) == ends_above)


def segments_intersect(a: Segment, b: Segment) -> Column:
    """Check whether two segments intersect, including touching and overlapping."""
    return (
        _boxes_overlap(a, b)
        & (orientation(a.x1, a.y1, b) * orientation(a.x2, a.y2, b) <= 0)
        & (orientation(b.x1, b.y1, a) * orientation(b.x2, b.y2, a) <= 0)
    )


def _boxes_overlap(a: Segment, b: Segment) -> Column:
    return (
        (least(a.y1, a.y2) <= greatest(b.y1, b.y2))
        & (least(b.y1, b.y2) <= greatest(a.y1, a.y2))
        & (least(a.x1, a.x2) <= greatest(b.x1, b.x2))
        & (least(b.x1, b.x2) <= greatest(a.x1, a.x2))
    )
