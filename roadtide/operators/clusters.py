"""Clustering of zip codes and facilities, so that trips can be routed between clusters."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, expr, lit

from roadtide.functions import geometry
from roadtide.operators import kmeans
from roadtide.operators.quality import require_unique_key
from roadtide.runtime import run_concurrently, broadcast_if_small, materialize

PLACE = ["kind", "place_id", "x", "y"]
CLUSTER = ["kind", "k_clusters"]

# Default values of k for the parameter sweep.
ZIP_SWEEP = (150, 200, 250)
FACILITY_SWEEP = (80, 90, 100, 110)

# Map colours for clusters, in assignment order, with their CSS values.
PALETTE = {
    "magenta": 0xFF00FF,
    "pink": 0xFFC0CB,
    "darkviolet": 0x9400D3,
    "plum": 0xDDA0DD,
    "navy": 0x000080,
    "blue": 0x0000FF,
    "royalblue": 0x4169E1,
    "cornflowerblue": 0x6495ED,
    "cyan": 0x00FFFF,
    "teal": 0x008080,
    "seagreen": 0x2E8B57,
    "lightgreen": 0x90EE90,
    "maroon": 0x800000,
    "sienna": 0xA0522D,
    "red": 0xFF0000,
    "salmon": 0xFA8072,
    "yellow": 0xFFFF00,
    "grey": 0x808080,
}


def learn_kind(
    places: DataFrame, kind: str, k: int, seed: int, **limit: int
) -> DataFrame:
    """Fit k-means to the places of one kind and add a `k_clusters` label from 0 to k - 1."""
    kind_places = places.filter(col("kind") == kind).select(PLACE)
    return kmeans.learn(kind_places, array("x", "y"), k, seed, "k_clusters", **limit)


def learn(
    places: DataFrame, configs: Sequence[tuple[str, int]], seed: int, **limit: int
) -> DataFrame:
    """Fit all `(kind, k)` configurations concurrently and return the union of their labels."""
    actions = (
        partial(learn_kind, places, kind, k, seed, **limit) for kind, k in configs
    )
    results = zip(configs, run_concurrently(places.sparkSession, *actions))
    return reduce(
        DataFrame.union, (labels.withColumn("k", lit(k)) for (_, k), labels in results)
    )


def sweep(
    places: DataFrame, configs: Sequence[tuple[str, int]], seed: int, **limit: int
) -> DataFrame:
    """Return 1-based cluster labels, their colours and the k-means cost for each `(kind, k)`."""
    labels = materialize(learn(places, configs, seed, **limit))
    cluster_costs = labels.groupBy("k", *CLUSTER).agg(
        expr("count(*) * (var_pop(x) + var_pop(y))").alias("scatter")
    )
    fit_costs = cluster_costs.groupBy("kind", "k").agg(
        F.sum("scatter").alias("fit_cost")
    )
    label = col("k_clusters")
    return labels.join(broadcast(fit_costs), ["kind", "k"]).select(
        "kind",
        "k",
        "place_id",
        "x",
        "y",
        (label + 1).alias("k_clusters"),
        lit(list(PALETTE))[label % len(PALETTE)].alias("color_value"),
        "fit_cost",
    )


def zip_table(labels: DataFrame) -> DataFrame:
    zips = labels.filter("kind = 'zip'")
    return zips.selectExpr(
        "place_id AS customerzip", "k_clusters", "x AS zip_x", "y AS zip_y"
    )


def facility_table(labels: DataFrame) -> DataFrame:
    return labels.filter("kind = 'facility'").selectExpr(
        "place_id AS facilityid", "k_clusters", "x AS facil_x", "y AS facil_y"
    )


def from_tables(zips: DataFrame, facilities: DataFrame) -> DataFrame:
    """Union the labels from a `zip_table` and a `facility_table`, failing on duplicate keys."""
    zips = require_unique_key(zips, "customerzip").selectExpr(
        "'zip'", "customerzip", "zip_x", "zip_y", "k_clusters"
    )
    facilities = require_unique_key(facilities, "facilityid").selectExpr(
        "'facility'", "facilityid", "facil_x", "facil_y", "k_clusters"
    )
    return zips.union(facilities).toDF(*PLACE, "k_clusters")


def centroids(labels: DataFrame) -> DataFrame:
    """Compute cluster means over distinct points (`x, y`) and all places (`mean_x, mean_y`)."""
    points = labels.groupBy(*CLUSTER, "x", "y").count()
    return points.groupBy(CLUSTER).agg(
        F.sum("count").alias("places"),
        count("*").alias("n_points"),
        *(avg(axis).alias(axis) for axis in "xy"),
        *(expr(f"sum({axis} * count) / sum(count) AS mean_{axis}") for axis in "xy"),
    )


def publish_views(centres: DataFrame) -> None:
    """Create or replace the views `zip_centroids` and `facility_centroids`, ordered by label."""
    for kind in ("zip", "facility"):
        kind_centres = centres.filter(col("kind") == kind).orderBy("k_clusters")
        kind_centres.createOrReplaceTempView(f"{kind}_centroids")


def quality(labels: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute each cluster's silhouette score and mean and maximum distance to its centroid.

    The silhouette uses squared distances, so it can be derived from each cluster's mean and
    variance without pairwise comparisons.
    """
    # For a single-point cluster, use that point as the mean to avoid rounding error.
    centres = centres.selectExpr(
        *CLUSTER,
        "places",
        "x AS cent_x",
        "y AS cent_y",
        *(f"if(n_points = 1, {axis}, mean_{axis}) AS mean_{axis}" for axis in "xy"),
    )
    members = labels.join(broadcast_if_small(centres), CLUSTER).withColumns(
        {
            "offset_m": geometry.distance("x", "y", "cent_x", "cent_y"),
            "square": expr("pow(x - mean_x, 2) + pow(y - mean_y, 2)"),
        }
    )
    variances = members.groupBy(
        *CLUSTER, col("mean_x").alias("x"), col("mean_y").alias("y")
    )
    variances = materialize(variances.agg(avg("square").alias("variance")))
    scored = members.join(
        broadcast_if_small(variances.drop("x", "y")), CLUSTER
    ).withColumns(
        {
            "own": expr("try_divide((square + variance) * places, places - 1)"),
            "other": kmeans.Centres(variances).least_mean_square_elsewhere(),
        }
    )
    silhouette_expr = (
        "nanvl(coalesce(try_divide(other - own, greatest(own, other)), 0), 0)"
    )
    return scored.groupBy(*CLUSTER, "places").agg(
        avg("offset_m").alias("mean_offset_m"),
        F.max("offset_m").alias("max_offset_m"),
        avg(expr(silhouette_expr)).alias("silhouette"),
    )


def assign_nearest_centroid(places: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each place to the nearest centroid of its kind without updating the centroids."""
    nearest_cluster = kmeans.Centres(centres.select(*CLUSTER, "x", "y")).nearest()
    return places.select(*PLACE, nearest_cluster.alias("k_clusters"))
