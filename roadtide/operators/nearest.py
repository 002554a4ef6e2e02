"""Exact nearest-neighbour join from points to roads, using a multi-resolution grid.

Searching the full radius would pair a point in a city with every road in that city. Instead, each
point uses the distance to any nearby road start as an upper bound, then searches only within that
bound, on a grid with a matching cell size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    ceil,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
)

from roadtide.functions import geometry, lines
from roadtide.functions.geometry import Segment
from roadtide.operators import grid
from roadtide.runtime import (
    broadcast_if_small,
    materialize,
    materialize_observed,
    repartition_for_fanout,
)

SEARCH_RADIUS_M = 100_000.0

# Roads within this tolerance of the minimum distance are tied. Ties are broken by lowest id.
TIE_TOLERANCE_M = 0.001

# Cells searched by more points than this are split into shards of about this size.
POINTS_PER_SHARD = 200

_MIN_CELL_M = 64.0
_CELLS_PER_ROAD = 64
_CELL_KEY = ["cell_m", *grid.CELL_KEY]


def _cell_sizes(roads: DataFrame, radius: float) -> list[int]:
    """Return grid cell sizes from half the lower-quartile road length up to the radius.

    Sizes are whole metres because they are join keys. Dense areas have short roads, which lead to
    finer cells. The mean length sets a minimum size, limiting the cells an average road covers.
    """
    p25_length = percentile_approx("length_m", 0.25, 100)
    mean_length = avg("length_m")
    min_size = greatest(p25_length / 2, mean_length / _CELLS_PER_ROAD, lit(_MIN_CELL_M))
    sizes = list(roads.agg(rint(min_size).cast("int")).first())
    while 2 * sizes[-1] < radius:
        sizes.append(4 * sizes[-1])
    return sizes


def _with_search_radius(
    points: DataFrame, roads: DataFrame, sizes: Column, radius: float
) -> DataFrame:
    """Add `reach`: the smaller of the radius and the distance to a nearby road start, if any."""
    size = col("cell_m")
    nearby_cells = grid.explode_nearby_cells(
        points.withColumn("cell_m", explode(sizes)), size, size / 2
    )
    nearby_cells = materialize(nearby_cells)
    starts = roads.selectExpr("xs[0] AS x", "ys[0] AS y").withColumn(
        "cell_m", explode(sizes)
    )
    nearby_starts = grid.with_cell(starts, size).join(
        broadcast_if_small(nearby_cells.select(_CELL_KEY)), _CELL_KEY, "semi"
    )
    # Any road start in the cell gives a valid bound. The choice affects cost, not the result.
    start_per_cell = nearby_starts.groupBy(_CELL_KEY).agg(
        *(first(axis).alias(f"start_{axis}") for axis in "xy")
    )
    min_distance = F.min(geometry.distance("x", "y", "start_x", "start_y"))
    by_point = nearby_cells.join(
        start_per_cell.hint("merge"), _CELL_KEY, "left"
    ).groupBy(points.columns)
    return by_point.agg(least(min_distance, lit(radius)).alias("reach"))


def _join_on_cells(segments: DataFrame, search_cells: DataFrame) -> DataFrame:
    """Join road segments to the points that search their cell, salting the key to handle skew.

    Segments in unsearched cells are dropped before the shuffle. Segments in a hot cell are
    replicated to each shard of its points, spreading the cell's pairs across many tasks.
    """
    shard_counts = search_cells.groupBy(_CELL_KEY).agg(
        ceil(count("*") / POINTS_PER_SHARD).alias("shards")
    )
    shard_counts = broadcast_if_small(materialize(shard_counts))
    join_key = [*_CELL_KEY, "shard"]
    replicated = segments.join(shard_counts, _CELL_KEY).selectExpr(
        "*", "explode(sequence(1L, shards)) AS shard"
    )
    salted = search_cells.join(shard_counts, _CELL_KEY).selectExpr(
        "*", "pmod(hash(x, y), shards) + 1 AS shard"
    )
    return repartition_for_fanout(replicated, *join_key).join(
        repartition_for_fanout(salted, *join_key).hint("merge"), join_key
    )


def nearest_road(
    points: DataFrame,
    roads: DataFrame,
    radius: float = SEARCH_RADIUS_M,
    other_than: str = "",
) -> DataFrame:
    """Return the nearest `road_id` and its `distance_m` for each distinct point `x, y`.

    Points with no road within the radius are omitted. `other_than` optionally names a column of
    `points` holding the id of a road to exclude.
    """
    point_key = ["x", "y", other_than] if other_than else ["x", "y"]
    cell_sizes = _cell_sizes(roads, radius)
    sizes = lit(cell_sizes)
    size = col("cell_m")
    search_radius = col("reach")
    points = points.select(point_key).distinct()
    # With `other_than`, the nearby start may belong to the excluded road and give an invalid bound.
    if len(cell_sizes) > 1 and not other_than:
        points = _with_search_radius(points, roads, sizes, radius)
    else:
        points = points.withColumn("reach", lit(radius))
    points = points.withColumn(
        "cell_m", array_min(F.filter(sizes, lambda s: 2 * s >= search_radius))
    )
    search_cells, sizes_in_use = materialize_observed(
        grid.explode_nearby_cells(points, size, search_radius + 2 * TIE_TOLERANCE_M),
        collect_set(size),
    )

    segments = roads.select("id", lines.explode_segments())
    segments = segments.withColumn(
        "cell_m", explode(lit(sizes_in_use).cast("array<int>"))
    )
    candidates = _join_on_cells(
        grid.explode_segment_cells(segments, size), search_cells
    )
    if other_than:
        candidates = candidates.filter(f"id != {other_than}")
    distance = geometry.distance_to_segment(col("x"), col("y"), Segment.of_row())
    candidates = candidates.withColumn("apart", distance).filter(
        col("apart") <= search_radius + 2 * TIE_TOLERANCE_M
    )

    # Copies of a road have the same distance, so they are deduplicated here before the shuffle.
    distances = candidates.groupBy(*point_key, "apart").agg(F.min("id").alias("id"))
    distances = distances.withColumn(
        "distance_m", F.min("apart").over(Window.partitionBy(point_key))
    )
    tied = distances.filter(
        f"distance_m <= {radius}D AND apart <= distance_m + {TIE_TOLERANCE_M}D"
    )
    return tied.groupBy(*point_key, "distance_m").agg(F.min("id").alias("road_id"))


def with_network_entry(
    places: DataFrame, nearest_roads: DataFrame, topology: DataFrame
) -> DataFrame:
    """Add the nearest road and the network entry `vertex` to zip code and facility points.

    Trips start at the source of a zip code's road and end at the target of a facility's road,
    even when the other endpoint is closer.
    """
    endpoints = topology.selectExpr("id AS road_id", "source", "target")
    entries = places.join(
        endpoints.join(broadcast_if_small(nearest_roads), "road_id"), ["x", "y"], "left"
    )
    return entries.selectExpr(
        *places.columns,
        "road_id",
        "distance_m",
        "if(kind = 'zip', source, target) AS vertex",
    )
