"""Point-in-polygon and line intersection tests for regions made of rings.

A region contains a point that lies on a ring or is enclosed by an odd number of rings (the even-odd
rule), so lakes and islands need no special handling. Regions are stored as a grid index: interior
cells have no edges, exterior cells are omitted, and boundary cells store the few edges needed to
classify their points. Testing a point is therefore a single equi-join with no aggregation, which
also works on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    first,
    flatten,
    isnull,
    lead,
    lit,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from roadtide.functions import geometry, lines
from roadtide.functions.geometry import Segment
from roadtide.operators import grid
from roadtide.runtime import broadcast_if_small

CELL_M = 32_768.0


def ring_edges(vertices: DataFrame) -> DataFrame:
    """Build edges between the vertices of each `ring_id` in `seq` order, closing the ring."""
    window = Window.partitionBy("ring_id").orderBy("seq")
    next_coords = {
        f"{axis}2": coalesce(lead(axis).over(window), first(axis).over(window))
        for axis in "xy"
    }
    return vertices.withColumns(next_coords).withColumnsRenamed({"x": "x1", "y": "y1"})


def build_index(vertices: DataFrame, region_id: Column) -> DataFrame:
    """Index regions as `region_id, cell_x, cell_y, edges`, with null edges for interior cells."""
    edges = grid.explode_segment_bands(
        ring_edges(vertices).withColumn("region_id", region_id), CELL_M
    )
    edge = struct("ring_id", "seq", *Segment._fields, "last_cell")
    midline_y = (col("cell_y") + 0.5) * CELL_M
    crosses_midline = (col("y1") > midline_y) != (col("y2") > midline_y)
    boundary_cells = flatten(collect_set(sequence("first_cell", "last_cell")))
    bands = edges.groupBy("region_id", "cell_y").agg(
        collect_list(edge).alias("edges"),
        array_distinct(boundary_cells).alias("touched"),
        collect_list(when(crosses_midline, col("last_cell"))).alias("crossings"),
    )
    cells = bands.selectExpr(
        "*", "explode(sequence(array_min(touched), array_max(touched))) AS cell_x"
    )
    is_boundary = "array_contains(touched, cell_x)"
    is_interior = "size(filter(crossings, crossing -> crossing > cell_x)) % 2 = 1"
    return cells.filter(f"{is_boundary} OR {is_interior}").selectExpr(
        "region_id",
        *grid.CELL_KEY,
        f"if({is_boundary}, filter(edges, edge -> edge.last_cell >= cell_x), NULL) AS edges",
    )


def index_outline(boundary: DataFrame) -> DataFrame:
    """Index all rings of a boundary as one region."""
    return build_index(boundary, lit(0))


def index_areas(areas: DataFrame) -> DataFrame:
    """Index each `area_id` as a separate region."""
    return build_index(areas.withColumnRenamed("area_id", "ring_id"), col("ring_id"))


def _placement(x: str, y: str) -> Column:
    """Classify a point already joined to its index cell as `edge`, `inside` or `outside`."""
    point = col(x), col(y)
    on_ring = exists(
        "edges", lambda e: geometry.on_segment(*point, Segment.of_struct(e))
    )
    crossed_edges = F.filter(
        "edges", lambda e: geometry.crosses_eastward_ray(*point, Segment.of_struct(e))
    )
    return (
        when(isnull("region_id"), "outside")
        .when(isnull("edges"), "inside")
        .when(on_ring, "edge")
        .when(size(crossed_edges) % 2 == 1, "inside")
        .otherwise("outside")
    )


def with_placement(
    points: DataFrame,
    index: DataFrame,
    x: str = "x",
    y: str = "y",
    output_col: str = "placement",
) -> DataFrame:
    """Add a column classifying each point as edge, inside or outside, given one region's index."""
    joined = grid.with_cell(points, CELL_M, x, y).join(
        broadcast_if_small(index), grid.CELL_KEY, "left"
    )
    return joined.select(*points.columns, _placement(x, y).alias(output_col))


def containing_regions(points: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per point `x, y` and containing region, with `region_id` and `placement`."""
    joined = grid.with_cell(points, CELL_M).join(
        broadcast_if_small(index), grid.CELL_KEY
    )
    classified = joined.select(
        *points.columns, "region_id", _placement("x", "y").alias("placement")
    )
    return classified.filter("placement != 'outside'")


def edges_met(roads: DataFrame, index: DataFrame) -> DataFrame:
    """Return `id, region_id, ring_id, seq` per ring edge a road intersects. May have duplicates."""
    segments = grid.explode_segment_cells(
        roads.select("id", lines.explode_segments()), CELL_M
    )
    candidates = segments.join(
        broadcast_if_small(index.filter("edges IS NOT NULL")), grid.CELL_KEY
    )
    intersects = geometry.segments_intersect(
        Segment.of_row(), Segment.of_struct(col("edge"))
    )
    intersections = candidates.withColumn("edge", explode("edges")).filter(intersects)
    return intersections.select("id", "region_id", "edge.ring_id", "edge.seq")


def describe_rings(boundary: DataFrame, ring_index: DataFrame) -> DataFrame:
    """Return each ring's size and bounding box, and whether it is a hole.

    `ring_index` must index each ring as a separate region.
    """
    rings = ring_edges(boundary).groupBy("ring_id")
    rings = rings.agg(
        count("*").alias("corners"),
        F.sum(geometry.distance(*Segment._fields)).alias("perimeter_m"),
        expr("abs(sum((x1 - x2) * (y1 + y2))) / 2").alias("area_m2"),
        F.min("x1").alias("min_x"),
        F.min("y1").alias("min_y"),
        F.max("x1").alias("max_x"),
        F.max("y1").alias("max_y"),
        min_by("x1", "seq").alias("x"),
        min_by("y1", "seq").alias("y"),
    )
    enclosing_rings = containing_regions(
        rings.select("ring_id", "x", "y"), ring_index
    ).filter("region_id != ring_id AND placement = 'inside'")
    return rings.join(
        enclosing_rings.groupBy("ring_id").count(), "ring_id", "left"
    ).selectExpr(
        "ring_id",
        "corners",
        "perimeter_m",
        "area_m2",
        "coalesce(count, 0) % 2 = 1 AS is_hole",
        "min_x",
        "min_y",
        "max_x",
        "max_y",
    )
