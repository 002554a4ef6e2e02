"""Regional analysis jobs for focus areas."""

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators import areas
from roadtide.plans.study import Study
from roadtide.runtime import run_concurrently


def area_roads(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write the unclipped roads that intersect each focus area, partitioned by area."""
    study = Study(spark, input_dir, **options)
    roads_df = study.areas.roads_by_area.join(study.network.roads, "id")
    columns = "area_id", "id", "highway", "length_m", "points_inside"
    rebalanced_df = roads_df.select(*columns, "xs", "ys").hint("rebalance", "area_id")
    return study.warehouse.save(
        "area_roads", rebalanced_df, folder_per="area_id"
    ).select(*columns)


def area_travel_balance(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count internal, outbound and inbound travellers per area and month."""
    study = Study(spark, input_dir, **options)
    point_areas_df = study.areas.point_areas
    return areas.travel_balance(study.bookings.stays, point_areas_df)


def area_through_traffic(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count the travellers whose routes use each area, and how many only pass through it."""
    study = Study(spark, input_dir, **options)
    routed_df, (roads_df, point_areas_df) = run_concurrently(
        spark,
        lambda: study.travel.routed,
        lambda: study.areas.build("roads_by_area", "point_areas"),
    )
    return areas.through_traffic(
        routed_df, study.travel.paths, roads_df, point_areas_df
    )
