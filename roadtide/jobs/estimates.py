"""Estimation jobs based on data sketches and ML models."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadtide.operators import models, sketches, trips
from roadtide.plans.study import Study
from roadtide.runtime import materialize

log = logging.getLogger(__name__)


def approx_unique_trips(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate the distinct trips, origins and destinations per month and overall."""
    return sketches.unique_trips(Study(spark, input_dir, **options).bookings.stays)


def approx_origin_reach(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write a sketch per facility and month, and estimate cumulative distinct origin zip codes."""
    study = Study(spark, input_dir, **options)
    sketches_df = sketches.origin_sketches(study.bookings.stays)
    return sketches.estimate_distinct_origins(
        study.warehouse.save("origin_sketches", sketches_df)
    )


def approx_lead_quantiles(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Estimate booking lead time quantiles per product type and arrival month."""
    return sketches.lead_quantiles(Study(spark, input_dir, **options).bookings.stays)


def approx_frequent_trips(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find the most frequent zip-to-facility trips, as candidates for exact routing."""
    return sketches.frequent_trips(Study(spark, input_dir, **options).bookings.stays)


def season_profile_clusters(
    spark: SparkSession, input_dir: str, season_types: int = 6, **options
) -> DataFrame:
    """Cluster facilities by seasonal booking profile and write each cluster's mean profile."""
    study = Study(spark, input_dir, **options)
    profiles_df = materialize(models.season_profiles(study.bookings.stays))
    clustered_df = models.with_season_type(
        profiles_df, season_types, study.clustering.seed
    )
    study.warehouse.write("season_types", models.mean_profiles(clustered_df))
    return clustered_df.drop("profile")


def drive_hours_model(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Train a driving time model on trip endpoints and return predictions for the held-out trips.

    The model is saved and reloaded before scoring. Its error metrics are written alongside those
    of a baseline that assumes straight-line travel at a constant speed.
    """
    study = Study(spark, input_dir, **options)
    routes_df = trips.with_centroids(study.travel.paths, study.clusters.centroids)
    examples_df = materialize(models.build_drive_dataset(routes_df))
    train_df = examples_df.filter("NOT held_out")
    test_df = examples_df.filter("held_out")
    train_stats_df = train_df.selectExpr(
        "count(*)", "try_divide(sum(agg_cost), sum(straight_m))"
    )
    train_count, hours_per_metre = train_stats_df.first()

    if train_count:
        model_path = study.warehouse.path("drive_hours_model")
        model = models.fit_drive_model(train_df, study.clustering.seed)
        model.write().overwrite().save(model_path)
        predictions_df = models.with_predicted_hours(
            test_df, PipelineModel.load(model_path)
        )
    else:
        predictions_df = test_df.withColumn("predicted_hours", lit(None).cast("double"))

    baseline = (col("straight_m") * lit(hours_per_metre)).alias("baseline_hours")
    comparison_df = predictions_df.select(
        "trip_id", "agg_cost", "straight_m", baseline, "predicted_hours"
    )
    comparison_df = study.warehouse.save("drive_hours_predictions", comparison_df)
    errors_df = study.warehouse.save(
        "drive_hours_errors", models.prediction_errors(comparison_df)
    )
    log.info("held-out error in hours: %s", errors_df.first().asDict())
    return comparison_df
