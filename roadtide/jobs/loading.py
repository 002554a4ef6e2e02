"""Jobs that ingest the raw inputs into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtide.operators import regions, reservations
from roadtide.plans.study import Study
from roadtide.runtime import run_concurrently, materialize


def load_road_lines(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Load the major and semi-major OSM roads without validating their geometry."""
    study = Study(spark, input_dir, **options)
    return study.warehouse.save("road_lines", study.network.loaded_lines)


def load_road_extract(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Assemble the ways and nodes of a binary OSM extract into tagged road lines.

    The output has the same schema as the `raw_lines` input. Where files overlap, the later file
    takes precedence. Corrupt blocks and ways with missing nodes are quarantined.
    """
    return Study(spark, input_dir, **options).network.extract.extract_lines


def load_reservation_csv(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Load an export's CSV records as strings and quarantine malformed lines."""
    export = Study(spark, input_dir, **options).export
    records_df, _ = export.build("export_records", "broken_export_lines")
    return records_df


def load_zip_points(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Load one point per zip code, with the join key used by reservations.

    Rows whose zip code or point cannot be parsed are quarantined.
    """
    study = Study(spark, input_dir, **options)
    raw_df = study.inputs.read("raw_zip_points")
    invalid_df = (
        reservations.parse_zip_points(raw_df).filter("NOT valid").select(raw_df.columns)
    )
    study.warehouse.write("invalid_zip_points", invalid_df)
    return study.bookings.zip_points


def load_boundary(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Load the country boundary as a single region and return a summary of each ring."""
    study = Study(spark, input_dir, **options)
    boundary_df = study.inputs.read("boundary")
    ring_index_df, _ = run_concurrently(
        spark,
        lambda: materialize(regions.build_index(boundary_df, col("ring_id"))),
        lambda: study.country.outline,
    )
    return regions.describe_rings(boundary_df, ring_index_df)
