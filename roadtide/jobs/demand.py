"""Facility demand jobs: occupancy, seasonality, visitor origins and booking lead times."""

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators import demand, reservations
from roadtide.plans.study import Study


def facility_people_daily(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute daily occupancy per facility, including visitors without a route."""
    return Study(spark, input_dir, **options).bookings.facility_days


def top_single_day_events(
    spark: SparkSession, input_dir: str, events: int = 10, **options
) -> DataFrame:
    """Rank the top facility days by arrivals and report their geographic reach."""
    return demand.top_arrival_days(
        Study(spark, input_dir, **options).bookings.stays, events
    )


def weekday_pulse(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Aggregate each facility's occupancy and arrivals by day of week, Monday to Sunday."""
    return demand.weekday_pulse(
        Study(spark, input_dir, **options).bookings.facility_days
    )


def seasonality_by_latitude(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Count visitors by month and 250 km band to show the seasonal northward shift in demand."""
    return demand.seasonality_by_latitude(
        Study(spark, input_dir, **options).bookings.stays
    )


def peak_and_shoulder_seasons(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Classify each facility's months as peak, shoulder or off season."""
    return demand.classify_seasons(
        Study(spark, input_dir, **options).bookings.facility_days
    )


def booking_lead_times(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Summarize booking lead time in days per facility, with exact quartiles."""
    return demand.lead_times(Study(spark, input_dir, **options).bookings.stays)


def booking_curve(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compute how much of each facility's monthly demand is booked at each lead time."""
    return demand.booking_curve(Study(spark, input_dir, **options).bookings.stays)


def habits_by_driving_days(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Compare arrival weekday, length of stay and lead time by number of driving days."""
    routed_df = Study(spark, input_dir, **options).travel.booked_trips.filter(
        "reason IS NULL"
    )
    return demand.habits_by_driving_days(reservations.stays(routed_df))


def facility_catchments(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Summarize each facility's catchment: origin count, distances and top origin."""
    return demand.catchments(Study(spark, input_dir, **options).bookings.stays)
