"""Transform street map lines into roads with estimated travel times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnull,
    size,
    struct,
    when,
    zip_with,
)

from roadtide.functions import geometry, lines, travel, wkb
from roadtide.operators import regions
from roadtide.runtime import broadcast_if_small, materialize

ATTRIBUTE_COLUMNS = ("osm_id", "name", "highway", "other_tags")

# NaN sorts above every number in Spark, so the upper bounds catch it too.
_REJECT_REASON_SQL = """
    CASE WHEN coalesce(length(_ogr_geometry_), 0) = 0 THEN 'missing'
         WHEN line IS NULL THEN 'malformed'
         WHEN size(line.longitudes) < 2 THEN 'too_short'
         WHEN array_min(line.longitudes) < -180 OR array_max(line.longitudes) > 180
           OR array_min(line.latitudes) < -90 OR array_max(line.latitudes) > 90
         THEN 'bad_coordinate'
    END"""


def filter_major_roads(raw_lines: DataFrame) -> DataFrame:
    """Filter to road classes used for long-distance driving. The predicate is pushed down to the scan."""
    return raw_lines.filter(col("highway").isin(*travel.ROAD_SPEEDS))


def _decode(raw_lines: DataFrame) -> DataFrame:
    decoded = raw_lines.withColumn("line", wkb.decode_line(col("_ogr_geometry_")))
    return decoded.withColumn("reason", expr(_REJECT_REASON_SQL))


def projected_points(raw_lines: DataFrame) -> DataFrame:
    """Explode valid lines into one row per point, with geographic and projected coordinates."""
    valid_lines = (
        _decode(raw_lines).filter("reason IS NULL").select("ogc_fid", "line.*")
    )
    points = valid_lines.selectExpr(
        "ogc_fid", "posexplode(arrays_zip(longitudes, latitudes))"
    )
    points = points.selectExpr(
        "ogc_fid",
        "pos + 1 AS seq",
        "col.longitudes AS longitude",
        "col.latitudes AS latitude",
    )
    x, y = geometry.project(col("longitude"), col("latitude"))
    return points.withColumns({"x": x, "y": y})


def project_lines(raw_lines: DataFrame, outline: DataFrame) -> DataFrame:
    """Decode and project each line once, and flag whether it `starts_inside` the outline.

    Invalid lines have a rejection `reason` and null `xs` and `ys`. The raw geometry is retained
    only for lines that may still be rejected.
    """

    def project_point(longitude, latitude):
        x, y = geometry.project(longitude, latitude)
        return struct(x.alias("x"), y.alias("y"))

    points = when(
        isnull("reason"), zip_with("line.longitudes", "line.latitudes", project_point)
    )
    projected = _decode(raw_lines).withColumn("points", points)
    projected = projected.selectExpr("*", "points[0].x AS x", "points[0].y AS y")
    starts_inside = "reason IS NULL AND placement != 'outside'"
    return regions.with_placement(projected, outline).selectExpr(
        "ogc_fid AS id",
        *ATTRIBUTE_COLUMNS,
        "points.x AS xs",
        "points.y AS ys",
        "reason",
        f"{starts_inside} AS starts_inside",
        f"if({starts_inside}, NULL, _ogr_geometry_) AS _ogr_geometry_",
    )


def build_roads(projected: DataFrame, outline: DataFrame) -> DataFrame:
    """Return valid lines that intersect the region, unclipped, with speed and travel time in hours.

    A line that starts outside can only enter by intersecting a boundary ring, so only those lines
    are exploded into segments. The rest pass through without a shuffle.
    """
    candidates = projected.filter("reason IS NULL AND NOT starts_inside")
    intersecting_ids = regions.edges_met(candidates, outline).select("id").distinct()
    in_region = projected.filter("starts_inside").unionByName(
        candidates.join(intersecting_ids, "id", "semi")
    )
    roads = in_region.select(
        "id",
        *ATTRIBUTE_COLUMNS,
        size("xs").alias("n_points"),
        lines.length().alias("length_m"),
        travel.road_speed(col("highway")).alias("estimated_speed"),
        "xs",
        "ys",
    )
    return roads.selectExpr("*", "length_m / estimated_speed AS travel_cost")


def rejected_lines(projected: DataFrame, roads: DataFrame) -> DataFrame:
    """Return the lines excluded from `roads`, with their rejection reason and raw geometry."""
    rejected_df = projected.filter("NOT starts_inside").join(
        roads.select("id"), "id", "anti"
    )
    return rejected_df.selectExpr(
        "id AS ogc_fid",
        *ATTRIBUTE_COLUMNS,
        "coalesce(reason, 'outside') AS reason",
        "_ogr_geometry_",
    )


def border_roads(projected: DataFrame, outline: DataFrame) -> DataFrame:
    """Return one row per valid line and boundary ring that it intersects."""
    valid_lines = projected.filter("reason IS NULL")
    intersections = regions.edges_met(valid_lines, outline).groupBy("id", "ring_id")
    intersections = materialize(
        intersections.agg(count_distinct("seq").alias("edges_met"))
    )
    keys = ["id", "ring_id", "highway", "edges_met"]
    points = valid_lines.join(broadcast_if_small(intersections), "id").select(
        *keys, lines.explode_points()
    )
    return (
        regions.with_placement(points, outline)
        .groupBy(keys)
        .agg(
            expr("int(count(*)) AS n_points"),
            expr("int(count_if(placement != 'outside')) AS points_inside"),
        )
    )
