"""Jobs that backfill the streaming tables. Each streams its full input and returns the table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtide.plans.study import Study
from roadtide.runtime import run_concurrently
from roadtide.streaming import tables
from roadtide.streaming.backfill import backfill


def _backfill_from_screened(
    study: Study,
    table_name: str,
    build_table: Callable[[DataFrame, str], tables.StreamingTable],
    dependencies: dict | None = None,
) -> DataFrame:
    """Backfill a table derived from reservations with the cleaning rules applied."""
    cleaning_deps = {
        key: value
        for key, value in study.bookings.basis.items()
        if key != "raw_reservations"
    }
    return backfill(
        study.inputs,
        "raw_reservations",
        study.warehouse.path(table_name),
        lambda raw_df, table_dir: build_table(study.bookings.screen(raw_df), table_dir),
        dependencies or cleaning_deps,
    )


def stream_clean_reservations(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Clean reservations as they arrive and append them to the cleaned table exactly once."""
    study = Study(spark, input_dir, **options)
    return _backfill_from_screened(
        study, "live_reservations", tables.clean_reservations
    ).select(
        "ogc_fid",
        "facilityid",
        "customerzip",
        "startdate",
        "enddate",
        "orderdate",
        "numberofpeople",
        "facil_x",
        "facil_y",
        "zip_x",
        "zip_y",
    )


def stream_export_files(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Ingest CSV lines as they are downloaded, retries included, and maintain a per-file report."""
    study = Study(spark, input_dir, **options)
    table_dir = study.warehouse.path("live_export")
    return backfill(study.inputs, "reservation_csv", table_dir, tables.export_files)


def stream_facility_people(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Incrementally update the count of people per facility and day as bookings arrive."""
    study = Study(spark, input_dir, **options)
    return _backfill_from_screened(
        study, "live_facility_people", tables.facility_people
    )


def stream_order_windows(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count bookings per destination state over sliding seven-day windows."""
    study = Study(spark, input_dir, **options)
    table_dir = study.warehouse.path("live_order_windows")
    return backfill(study.inputs, "raw_reservations", table_dir, tables.order_windows)


def stream_new_trips(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Emit each zip-to-facility trip the first time it is booked, for downstream routing."""
    return _backfill_from_screened(
        Study(spark, input_dir, **options), "live_trips", tables.new_trips
    )


def stream_segment_people(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Join incoming bookings to stored routes and update the count of people per segment and day.

    The routes depend on all inputs, so the stream cannot be resumed after any input changes.
    """
    study = Study(spark, input_dir, **options)

    def build_table(screened_df: DataFrame, table_dir: str) -> tables.StreamingTable:
        trips_df, segments_df = run_concurrently(
            spark, lambda: study.clusters.unique_trips, lambda: study.travel.segments
        )
        return tables.segment_people(screened_df, trips_df, segments_df, table_dir)

    return _backfill_from_screened(
        study, "live_segment_people", build_table, study.travel.basis
    )
