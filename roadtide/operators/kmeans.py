"""K-means clustering: Lloyd's algorithm with deterministic initialisation, and seeded Spark ML."""

import logging

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    create_map,
    least,
    lit,
    pandas_udf,
    row_number,
)

from roadtide.operators.numbering import number_rows
from roadtide.runtime import materialize_counted

log = logging.getLogger(__name__)

LEARNING_ITERATIONS = 30
POINTS_PER_TASK = 5_000


class Centres:
    """Cluster centroids `kind, k_clusters, x, y`, collected and serialised with each task.

    There are at most k per kind, regardless of the number of places.
    """

    def __init__(self, centroids: DataFrame):
        centroids_pdf = pd.DataFrame(centroids.collect(), columns=centroids.columns)
        self.table = centroids_pdf.set_index(["kind", "k_clusters"]).sort_index()

    def move_to(self, updated: "Centres") -> bool:
        """Update the centroids present in `updated` and return whether any changed."""
        previous = self.table.copy()
        self.table.update(updated.table)
        return not self.table.equals(previous)

    def nearest(self) -> Column:
        """Return the nearest centroid's label for each `kind, x, y`, using the lowest on ties."""
        by_kind = dict(list(self.table.reset_index().groupby("kind")))

        @pandas_udf("int")
        def nearest_centroid(kind: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
            labels = pd.Series(pd.NA, kind.index, "Int32")
            for kind_name, centroids in by_kind.items():
                mask = kind == kind_name
                nearest_idx = _squared_distances(x[mask], y[mask], centroids).argmin(
                    axis=1
                )
                labels[mask] = centroids["k_clusters"].to_numpy()[nearest_idx]
            return labels

        return nearest_centroid("kind", "x", "y")

    def least_mean_square_elsewhere(self) -> Column:
        """Return each row's minimum mean squared distance to the places of another cluster.

        The mean equals the squared distance to the centroid plus the cluster's variance, so the
        centroids need a `variance` column. The result is infinite if there is no other cluster.
        """
        by_kind = dict(list(self.table.reset_index().groupby("kind")))

        @pandas_udf("double")
        def min_mean_sq_distance(
            kind: pd.Series, labels: pd.Series, x: pd.Series, y: pd.Series
        ) -> pd.Series:
            minima = pd.Series(np.inf, kind.index)
            for kind_name, centroids in by_kind.items():
                mask = kind == kind_name
                sq_distances = _squared_distances(x[mask], y[mask], centroids)
                sq_distances += centroids["variance"].to_numpy()
                sq_distances[
                    labels[mask].to_numpy()[:, None]
                    == centroids["k_clusters"].to_numpy()
                ] = np.inf
                minima[mask] = sq_distances.min(axis=1)
            return minima

        return min_mean_sq_distance("kind", "k_clusters", "x", "y")


def _squared_distances(
    x: pd.Series, y: pd.Series, centroids: pd.DataFrame
) -> np.ndarray:
    dx = np.subtract.outer(x.to_numpy(), centroids["x"].to_numpy())
    dy = np.subtract.outer(y.to_numpy(), centroids["y"].to_numpy())
    return np.add(np.square(dx, out=dx), np.square(dy, out=dy), out=dx)


def _initial_centroids(places: DataFrame, cluster_counts: dict[str, int]) -> DataFrame:
    """Select positions floor(i * n / k) from each kind's n distinct points, sorted by x and y."""
    points = places.select("kind", "x", "y").distinct()
    k_by_kind = create_map(
        *(lit(value) for item in cluster_counts.items() for value in item)
    )
    ranked = number_rows(points, "rank", ["x", "y"], within=["kind"])
    ranked = ranked.withColumn("k", least(k_by_kind[col("kind")], "out_of"))
    # Find the first centroid whose initial position is at or after this point.
    candidates = ranked.selectExpr(
        "*", "int(((rank - 1) * k + out_of - 1) div out_of) AS k_clusters"
    )
    centroids = candidates.where("k_clusters * out_of div k = rank - 1")
    return centroids.select("kind", "k_clusters", "x", "y")


def fit_deterministic_kmeans(
    places: DataFrame, cluster_counts: dict[str, int], iterations: int
) -> DataFrame:
    """Add `k_clusters` to places `kind, x, y` using Lloyd's algorithm from evenly spaced points.

    Each iteration processes all kinds together, pre-aggregates and collects only the k means per
    kind. The centroid of an empty cluster is left unchanged.
    """
    centroids = Centres(_initial_centroids(places, cluster_counts))
    for _ in range(iterations - 1):
        clusters = places.withColumn("k_clusters", centroids.nearest()).groupBy(
            "kind", "k_clusters"
        )
        means = clusters.agg(avg("x").alias("x"), avg("y").alias("y"))
        if not centroids.move_to(Centres(means)):
            break
    return places.withColumn("k_clusters", centroids.nearest())


def learn(
    rows: DataFrame,
    features: Column,
    k: int,
    seed: int,
    label_col: str,
    passes: int = LEARNING_ITERATIONS,
) -> DataFrame:
    """Fit k-means on an array column and add a label from 0 to k - 1. Rows are weighted equally.

    Training points are deduplicated, weighted by count, and partitioned and sorted by value
    alone. The same input and seed therefore give the same labels on any Spark cluster.
    """
    if k == 1:
        return rows.withColumn(label_col, lit(0))
    rows = rows.withColumn("point", features)
    points, point_count = materialize_counted(rows.groupBy("point").count())
    if point_count <= k:
        unique_label = row_number().over(Window.orderBy("point")) - 1
        return rows.join(
            points.select("point", unique_label.alias(label_col)), "point"
        ).drop("point")

    vector = array_to_vector(col("point"))
    partitioned = points.repartition(point_count // POINTS_PER_TASK + 1, "point")
    model = KMeans(
        k=k,
        seed=seed,
        initSteps=4,
        maxIter=passes,
        weightCol="count",
        predictionCol=label_col,
    ).fit(partitioned.sortWithinPartitions("point").withColumn("features", vector))
    if model.summary.numIter >= passes:
        log.info(
            "k-means with %d clusters stopped at its limit of %d passes", k, passes
        )
    return model.transform(rows.withColumn("features", vector)).drop(
        "point", "features"
    )
