"""Data quality checks that fail a run, and reports on non-fatal issues."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadtide.functions.travel import trip_key


class DataQualityError(ValueError):
    """Raised when a table violates a constraint that downstream stages rely on."""


def require_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Return `df` unchanged, or raise `DataQualityError` if the key has nulls or duplicates."""
    violation = df.groupBy(key).count().filter(f"count > 1 OR {key} IS NULL").first()
    if violation:
        value, count = violation
        raise DataQualityError(
            f"{key} must be unique and filled, but {value!r} occurs in {count} row(s)"
        )
    return df


def require_total(total: int, **row_counts: int) -> None:
    """Raise `DataQualityError` unless the row counts sum to `total`."""
    if sum(row_counts.values()) != total:
        raise DataQualityError(f"{row_counts} do not add up to {total} rows")


def key_violations(
    zip_points: DataFrame, places: DataFrame, reservations: DataFrame, roads: DataFrame
) -> DataFrame:
    """Report non-unique keys that would cause row fan-out in a join."""
    trip = trip_key("customerzip", "facilityid").alias("trip")
    trip_points = reservations.select(trip, "facil_x", "facil_y").distinct()
    counts_by_key = {
        "zip_key": zip_points.select("zip_key", "source_rows"),
        "facilityid": places.filter("kind = 'facility'").select("place_id", "n_points"),
        "trip_id_detail": trip_points.groupBy("trip").count(),
        "osm_id": roads.groupBy("osm_id").count(),
    }
    labelled_counts = (
        counts.toDF("key_value", "n_found").select(lit(key_name).alias("key_name"), "*")
        for key_name, counts in counts_by_key.items()
    )
    return reduce(DataFrame.union, labelled_counts).filter("n_found > 1")
