"""Reservation cleaning jobs and data quality reports on rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators import quality, regions, reservations
from roadtide.plans.study import Study
from roadtide.runtime import run_concurrently


def typed_reservations(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Parse string fields into dates, timestamps and numbers, listing those that fail to parse."""
    typed_df = reservations.with_types(Study(spark, input_dir, **options).bookings.raw)
    select_exprs = (f"typed_{field} AS {field}" for field in reservations.FIELD_PARSERS)
    return typed_df.selectExpr("ogc_fid", *select_exprs, "bad_fields")


def clean_reservations(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write the parseable reservations whose origin and destination are inside the country.

    All other rows are quarantined with a rejection reason.
    """
    bookings = Study(spark, input_dir, **options).bookings
    cleaned_df, _ = bookings.build("clean_reservations", "reservation_rejects")
    return cleaned_df


def reservation_rejects(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write the reservations rejected during cleaning, partitioned by reason."""
    rejects_df = Study(spark, input_dir, **options).bookings.reservation_rejects
    return rejects_df.select(
        "ogc_fid", "customerzip", "facilityid", "reason", "bad_fields"
    )


def recovered_zip_matches(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find reservations whose zip matches only after removing leading zeros, spaces or a suffix."""
    bookings = Study(spark, input_dir, **options).bookings
    return reservations.recovered_zip_matches(bookings.raw, *bookings.lookups)


def repeated_bookings(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find duplicate bookings in the export, which inflate all downstream counts."""
    return reservations.find_duplicate_bookings(
        Study(spark, input_dir, **options).bookings.raw
    )


def reservation_stays(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute party size, length of stay, lead time and distance for each dated reservation."""
    return Study(spark, input_dir, **options).bookings.stays.select(
        "ogc_fid",
        "facilityid",
        "customerzip",
        "startdate",
        "stay_end",
        "stay_days",
        "people",
        "lead_days",
        "distance_m",
    )


def trip_places(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """List the distinct origins and destinations, one point each, as the input to clustering."""
    return Study(spark, input_dir, **options).bookings.places


def date_coverage(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Profile the export's monthly coverage before and after cleaning."""
    return reservations.date_coverage(
        Study(spark, input_dir, **options).bookings.screened
    )


def points_in_boundary(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Classify each facility and zip point as inside, outside or on the country boundary."""
    bookings = Study(spark, input_dir, **options).bookings
    zips, boundary = bookings.lookups
    return regions.with_placement(
        reservations.place_points(bookings.raw, zips), boundary
    )


def key_violations(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Report unique key violations for zip codes, facilities, trips and map ids."""
    study = Study(spark, input_dir, **options)
    bookings = study.bookings
    places_df, roads_df = run_concurrently(
        spark, lambda: bookings.places, lambda: study.network.roads
    )
    return quality.key_violations(
        bookings.zip_points, places_df, bookings.cleaned, roads_df
    )
