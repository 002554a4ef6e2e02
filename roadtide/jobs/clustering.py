"""Jobs that cluster origins and destinations to reduce the number of routes to compute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators import clusters, quality, trips
from roadtide.plans.study import Study


def _fit_clusters(study: Study, kind: str) -> DataFrame:
    k = study.clustering.counts[kind]
    return clusters.learn_kind(
        study.bookings.places, kind, k, **study.clustering.learning
    )


def cluster_zips(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Cluster the home zip codes with k-means and write their labels.

    Options: `zip_clusters`, `seed`.
    """
    study = Study(spark, input_dir, **options)
    return study.warehouse.save(
        "zip_clusters", clusters.zip_table(_fit_clusters(study, "zip"))
    )


def cluster_facilities(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Cluster the facilities with k-means and write their labels.

    Options: `facility_clusters`, `seed`.
    """
    study = Study(spark, input_dir, **options)
    labels_df = clusters.facility_table(_fit_clusters(study, "facility"))
    return study.warehouse.save("facility_clusters", labels_df)


def fixed_start_clusters(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Cluster zip codes and facilities with a fixed initialization for reproducible labels.

    Options: `zip_clusters`, `facility_clusters`, `iterations`.
    """
    stages = Study(spark, input_dir, **options | {"learned": False}).clusters
    stages.cluster_tables()
    return stages.labels


def cluster_centroids(
    spark: SparkSession, input_dir: str, replace_means: bool = False, **options
) -> DataFrame:
    """Publish the cluster centroids as the views `zip_centroids` and `facility_centroids`.

    The plain facility means are also written as a table. The job fails if that table already
    exists, unless `replace_means` is set.
    """
    study = Study(spark, input_dir, **options)
    centroids_df = clusters.centroids(study.clusters.labels)
    clusters.publish_views(centroids_df)
    means_df = centroids_df.filter("kind = 'facility'").select(
        "k_clusters", "mean_x", "mean_y"
    )
    mode = "overwrite" if replace_means else "errorifexists"
    study.warehouse.write("facility_means", means_df, mode=mode)
    return centroids_df


def cluster_count_sweep(
    spark: SparkSession,
    input_dir: str,
    zip_sweep: Sequence[int] = clusters.ZIP_SWEEP,
    facility_sweep: Sequence[int] = clusters.FACILITY_SWEEP,
    **options,
) -> DataFrame:
    """Sweep over cluster counts and assign colours to the labels, to help choose k."""
    return Study(spark, input_dir, **options).clusters.sweep(zip_sweep, facility_sweep)


def cluster_quality(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Score each cluster on cohesion (member distance from the centroid) and separation."""
    stages = Study(spark, input_dir, **options).clusters
    return clusters.quality(stages.labels, stages.centroids)


def unique_trips(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write each distinct zip-to-facility trip with the clusters and centroids of its endpoints."""
    stages = Study(spark, input_dir, **options).clusters
    return quality.require_unique_key(stages.unique_trips, "trip_id_detail")


def trip_reduction(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Count the trips that would need a route, before and after clustering."""
    study = Study(spark, input_dir, **options)
    return trips.reduction(study.bookings.cleaned, study.clusters.labels)
