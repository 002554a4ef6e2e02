"""End-to-end job that runs the full study pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators import quality
from roadtide.plans.study import Study
from roadtide.runtime import run_concurrently

log = logging.getLogger(__name__)


def full_run(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Run the full pipeline from the raw inputs to the master table and the daily frames.

    By default, clusters are learned and a restart reuses completed stages. Inputs are validated
    before any write, all stage and quarantine tables are persisted, and a duplicate road id or
    trip key fails the run. Row counts per stage are written to `run_report`. Returns every
    cleaned reservation with its trip's routing outcome.
    """
    study = Study(spark, input_dir, **{"learned": True, "resume": True} | options)
    travel = study.travel
    study.inputs.check(travel.reads)

    run_concurrently(
        spark, lambda: _prepare_trips(study), lambda: _prepare_network(study)
    )
    travel.build(
        "cluster_entries", "trip_ends", "trip_paths", "trip_outcomes", "unrouted_trips"
    )
    run_concurrently(
        spark,
        lambda: quality.require_unique_key(travel.trip_routes, "trip_id"),
        travel.checked_master,
        lambda: _prepare_frames(study),
    )

    row_counts = sorted(study.warehouse.row_counts.items())
    log.info("rows per stage: %s", dict(row_counts))
    report_df = spark.createDataFrame(row_counts, "stage string, n_rows bigint")
    study.warehouse.write("run_report", report_df.coalesce(1))
    return travel.booked_trips.select(
        "ogc_fid",
        "customerzip",
        "facilityid",
        "trip_id",
        "origin",
        "destination",
        "agg_cost",
        "num_days_drivng",
    )


def _prepare_trips(study: Study) -> None:
    study.bookings.build("zip_points", "clean_reservations", "reservation_rejects")
    study.bookings.build("places")
    study.clusters.cluster_tables()
    study.clusters.build("labels", "centroids", "unique_trips", "cluster_trips")
    quality.require_unique_key(study.clusters.unique_trips, "trip_id_detail")


def _prepare_network(study: Study) -> None:
    study.country.build("outline")
    quality.require_unique_key(study.network.roads, "id")
    study.network.build(
        "projected_lines",
        "road_rejects",
        "junction_cells",
        "vertices",
        "topology",
        "links",
    )


def _prepare_frames(study: Study) -> None:
    study.travel.build("route_lines")
    study.travel.build("segments", "travel_segments", "map_marks", "frame_index")
