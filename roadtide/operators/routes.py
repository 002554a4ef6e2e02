"""Derive route steps, geometries and daily driving segments from trip paths.

Each route is aggregated into one row, whose size is bounded by the route's length: it scales with
the network diameter, not with the number of roads or travellers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.window import WindowSpec

from roadtide.functions import lines, travel
from roadtide.runtime import broadcast_if_small, materialize, repartition_by_range

SIMPLIFY_TOLERANCE_M = 100_000.0

TRIP_COLUMNS = ["trip_id", "agg_cost", "num_days_drivng"]


def _route_window() -> WindowSpec:
    return Window.partitionBy("trip_id").orderBy("seq")


def _join_path_roads(paths: DataFrame, roads: DataFrame) -> DataFrame:
    """Explode paths into one row per trip and road, and join the columns of `roads`."""
    path_roads = repartition_by_range(paths, "trip_id").selectExpr(
        *TRIP_COLUMNS, "origin", "nodes", "posexplode(roads) AS (position, id)"
    )
    path_roads = path_roads.selectExpr(
        *TRIP_COLUMNS,
        "id",
        "position + 1 AS seq",
        "if(position = 0, origin, nodes[position - 1]) AS node",
        "nodes[position] AS next_node",
    )
    return path_roads.join(broadcast_if_small(roads), "id")


def steps(paths: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each route's roads in sequence, with cumulative hours and the driving day."""
    path_roads = _join_path_roads(paths, roads.select("id", "travel_cost", "length_m"))
    running_window = _route_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = _route_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = _route_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fraction = try_divide(
        F.sum("length_m").over(preceding_window), F.sum("length_m").over(full_window)
    )
    with_progress = path_roads.withColumns(
        {
            "elapsed_cost": F.sum("travel_cost").over(running_window),
            "share": coalesce(fraction, lit(0.0)),
        }
    )
    return with_progress.select(
        "trip_id",
        "seq",
        "node",
        col("id").alias("edge"),
        "next_node",
        "travel_cost",
        "elapsed_cost",
        travel.driving_day_at_fraction(col("num_days_drivng"), col("share")).alias(
            "segment_no"
        ),
    )


def route_table(paths: DataFrame, roads: DataFrame) -> DataFrame:
    """Return one row per route, sorted by trip id, with its length and road geometries in driving order."""
    path_roads = _join_path_roads(paths, roads.select("id", "length_m", "xs", "ys"))
    return (
        path_roads.groupBy("trip_id", "agg_cost")
        .agg(
            count("*").cast("int").alias("n_roads"),
            F.sum("length_m").alias("length_m"),
            sort_array(collect_list(struct("seq", "id", "xs", "ys"))).alias("roads"),
        )
        .orderBy("trip_id")
    )


def merged_lines(paths: DataFrame, roads: DataFrame, topology: DataFrame) -> DataFrame:
    """Merge each route into one line `xs, ys` from its origin, without consecutive duplicate points.

    Deduplication and length calculations run once per road and once per junction. The route's
    points, which are far more numerous, are only copied.
    """
    geoms = roads.withColumns(lines.drop_consecutive_duplicates()).join(
        topology.select("id", "source"), "id"
    )
    geoms = materialize(geoms.select("id", "source", "length_m", "xs", "ys"))
    oriented = _join_path_roads(paths, geoms).withColumns(
        {
            axis: expr(f"if(node = source, {axis}, reverse({axis}))")
            for axis in ("xs", "ys")
        }
    )
    gaps = {
        f"gap_{axis}": col(axis)[0] - lag(element_at(axis, -1)).over(_route_window())
        for axis in ("xs", "ys")
    }
    dedup_template = (
        "if(gap_xs = 0 AND gap_ys = 0, slice({0}, 2, size({0})), {0}) AS {0}"
    )
    segments = oriented.withColumns(gaps).selectExpr(
        *TRIP_COLUMNS,
        "length_m + coalesce(hypot(gap_xs, gap_ys), 0) AS length_m",
        f"struct(seq, {dedup_template.format('xs')}, {dedup_template.format('ys')}) AS piece",
    )
    routes = segments.groupBy(TRIP_COLUMNS).agg(
        F.sum("length_m").alias("length_m"),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    return routes.selectExpr(
        *TRIP_COLUMNS,
        "length_m",
        "flatten(pieces.xs) AS xs",
        "flatten(pieces.ys) AS ys",
    )


def with_line_ends(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "xs[0] AS start_x",
        "ys[0] AS start_y",
        "element_at(xs, -1) AS end_x",
        "element_at(ys, -1) AS end_y",
    )


def with_simple_line(
    merged: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_M
) -> DataFrame:
    """Add `simple`: the points of the simplified line, each with its original `point_no`."""
    point_sql = "named_struct('point_no', n, 'x', xs[n - 1], 'y', ys[n - 1])"
    with_positions = merged.withColumn("simple", lines.simplified_positions(tolerance))
    return with_positions.withColumn(
        "simple", expr(f"transform(simple, n -> {point_sql})")
    )


def day_segments(simplified: DataFrame) -> DataFrame:
    """Split each simplified line into one segment `xs, ys` per driving day."""
    routes = simplified.selectExpr(
        *TRIP_COLUMNS, "simple.x AS xs", "simple.y AS ys"
    ).withColumns(
        {
            "along": lines.cumulative_distances(),
            "bounds": travel.day_bounds(col("num_days_drivng")),
        }
    )
    days = routes.selectExpr(
        "*", "explode(sequence(1, num_days_drivng)) AS segment_no"
    ).selectExpr(
        "*",
        "bounds[segment_no - 1] * array_max(along) AS from_m",
        "bounds[segment_no] * array_max(along) AS to_m",
    )
    segments = days.withColumns(lines.line_substring("along", "from_m", "to_m"))
    derived_columns = lines.length().alias("length_m"), lines.to_wkt().alias("wkt")
    return with_line_ends(
        segments.select(*TRIP_COLUMNS, "segment_no", "xs", "ys", *derived_columns)
    )


def segments_by_trip(segments: DataFrame, simplified: DataFrame) -> DataFrame:
    """Return one row per trip, with its segments as an ordered WKT array and its simplified line."""
    ordered_wkt = sort_array(collect_list(struct("segment_no", "wkt")))["wkt"]
    wkt_by_trip = segments.groupBy("trip_id").agg(ordered_wkt.alias("travel_segments"))
    return simplified.join(wkt_by_trip, "trip_id").select(
        *TRIP_COLUMNS, "travel_segments", "simple"
    )
