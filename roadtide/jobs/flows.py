"""Jobs that compute daily visitor flows from home to facility."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtide.operators import demand, flows, trips
from roadtide.plans.study import Study
from roadtide.runtime import materialize, parallelism
from roadtide.sources import sinks

log = logging.getLogger(__name__)


def day_states(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Return each travel group's daily location: home, a route segment or its facility.

    Reservations without a start date cannot be located. Their count is logged and saved.
    """
    study = Study(spark, input_dir, **options)
    routed_df = study.travel.routed
    counts_df = routed_df.selectExpr(
        "count(*) AS routed", "count_if(startdate IS NULL) AS undated"
    )
    total_count, undated_count = study.warehouse.save(
        "undated_reservations", counts_df
    ).first()
    log.info(
        "%d of %d routed reservations lack a start date", undated_count, total_count
    )
    return flows.day_states(routed_df)


def segment_people_daily(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count people per route segment and day, including the segment geometry for rendering."""
    routed_df, segments_df = Study(spark, input_dir, **options).travel.build(
        "routed", "segments"
    )
    return flows.segment_people(routed_df, segments_df)


def road_people(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count the total number of people who drive each road on the way to a facility."""
    study = Study(spark, input_dir, **options)
    return flows.road_people(
        study.travel.routed, study.travel.paths, study.network.roads
    )


def road_people_daily(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count people per road and day, summed over all routes that use the road."""
    travel = Study(spark, input_dir, **options).travel
    return flows.road_people_daily(travel.routed, travel.steps)


def cluster_flow_matrix(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Build the monthly origin-destination matrix of flows between clusters."""
    study = Study(spark, input_dir, **options)
    labels = study.clusters.labels
    return demand.cluster_flows(trips.with_clusters(study.bookings.stays, labels))


def local_visitor_share(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute the share of visitors who live within one day's drive, per facility and overall."""
    return flows.local_share(Study(spark, input_dir, **options).travel.routed)


def home_state_flows(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write daily flows partitioned by home state, with each partition readable on its own."""
    study = Study(spark, input_dir, **options)
    flows_df = flows.flows_by_home_state(study.travel.routed)
    flows_df = flows_df.withColumn("state", sinks.safe_folder_name(col("home_state")))
    # Range-partition by date as well, so populous states are split across tasks to reduce skew.
    partitioned_df = flows_df.repartitionByRange(
        parallelism(spark), "state", "flow_date"
    )
    return study.warehouse.save(
        "home_state_flows", partitioned_df, folder_per="state"
    ).drop("state")


def daily_flow_frames(
    spark: SparkSession,
    input_dir: str,
    only_day: datetime.date | None = None,
    **options
) -> DataFrame:
    """Write the travel map markers partitioned by day, and return the frame index.

    If `only_day` is set, only that day's partition and the index are overwritten.
    """
    study = Study(spark, input_dir, **options)
    if only_day is None:
        return study.travel.frame_index
    markers_df = study.travel.map_marks
    sinks.overwrite_day_partition(study.warehouse, "frames", markers_df, only_day)
    return study.warehouse.save("frame_index", flows.frame_index(markers_df))


def daily_flow_raster(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write a daily 50 km raster of people at facilities and on the road."""
    study = Study(spark, input_dir, **options)
    raster_df = materialize(
        flows.rasterize_flows(*study.travel.build("routed", "segments"))
    )
    sinks.write_daily_partitions(study.warehouse, "daily_flow_raster", raster_df)
    return raster_df
