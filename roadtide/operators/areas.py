"""Road coverage and travel metrics for focus areas, which may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    collect_set,
    explode,
    sort_array,
)

from roadtide.functions import lines
from roadtide.operators import regions
from roadtide.operators.demand import (
    reservation_and_people_counts,
    sum_people_where,
    sum_columns,
)
from roadtide.runtime import broadcast_if_small, materialize


def roads_by_area(roads: DataFrame, areas: DataFrame) -> DataFrame:
    """Return `area_id, id, points_inside` for each road and each area it intersects."""
    points = regions.containing_regions(
        roads.select("id", lines.explode_points()), areas
    )
    matches = points.selectExpr("region_id AS area_id", "id", "1 AS points").union(
        regions.edges_met(roads, areas).selectExpr("region_id", "id", "0")
    )
    return matches.groupBy("area_id", "id").agg(
        F.sum("points").cast("int").alias("points_inside")
    )


def areas_of_points(reservations: DataFrame, areas: DataFrame) -> DataFrame:
    """Return `x, y, areas` for each distinct origin or destination point inside any area."""
    points = reservations.selectExpr(
        "stack(2, zip_x, zip_y, facil_x, facil_y) AS (x, y)"
    ).distinct()
    by_point = regions.containing_regions(points, areas).groupBy("x", "y")
    return by_point.agg(sort_array(collect_set("region_id")).alias("areas"))


def _with_areas(df: DataFrame, point_areas: DataFrame) -> DataFrame:
    """Add `zip_areas` and `facil_areas` as arrays, so rows can be aggregated before exploding."""
    for prefix in ("zip", "facil"):
        join_keys = [f"{prefix}_x", f"{prefix}_y"]
        areas_col = f"{prefix}_areas"
        df = df.join(
            broadcast_if_small(point_areas.toDF(*join_keys, areas_col)),
            join_keys,
            "left",
        )
        df = df.withColumn(areas_col, coalesce(areas_col, array()))
    return df


def travel_balance(stays: DataFrame, point_areas: DataFrame) -> DataFrame:
    """Count internal, outbound and inbound travellers per area and month."""
    flows = _with_areas(stays, point_areas).groupBy(
        "zip_areas", "facil_areas", "start_month"
    )
    area_id = explode(array_union("zip_areas", "facil_areas"))
    is_origin = "array_contains(zip_areas, area_id)"
    is_destination = "array_contains(facil_areas, area_id)"
    return (
        flows.agg(*reservation_and_people_counts())
        .withColumn("area_id", area_id)
        .groupBy("area_id", "start_month")
        .agg(
            *sum_columns("reservations"),
            sum_people_where(f"{is_origin} AND {is_destination}").alias(
                "internal_people"
            ),
            sum_people_where(f"NOT {is_destination}").alias("outbound_people"),
            sum_people_where(f"NOT {is_origin}").alias("inbound_people"),
        )
    )


def through_traffic(
    master: DataFrame, paths: DataFrame, area_roads: DataFrame, point_areas: DataFrame
) -> DataFrame:
    """Count travellers whose route intersects each area, and those who start and end outside it."""
    trip_roads = paths.selectExpr("trip_id", "explode(roads) AS id").join(
        broadcast_if_small(area_roads), "id"
    )
    trip_areas = materialize(trip_roads.select("trip_id", "area_id").distinct())
    flows = _with_areas(master, point_areas).groupBy(
        "trip_id", "zip_areas", "facil_areas"
    )
    is_through_trip = "NOT array_contains(concat(zip_areas, facil_areas), area_id)"
    return (
        flows.agg(*reservation_and_people_counts("numberofpeople"))
        .join(broadcast_if_small(trip_areas), "trip_id")
        .groupBy("area_id")
        .agg(
            *sum_columns("reservations", "people"),
            sum_people_where(is_through_trip).alias("through_people"),
        )
    )
