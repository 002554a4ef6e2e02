"""Learned cluster labels are not fixed, so these tests check general clustering properties."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from roadtide.operators import clusters, kmeans
from tests.comparing import collect_sorted_tuples


def evaluate_clustering(points, labels) -> tuple[float, float]:
    """Return the fraction of points assigned to their nearest centroid, and the k-means cost."""
    points = np.asarray(points, float)
    labels = np.asarray(labels)
    centroids = pd.DataFrame(points).groupby(labels).mean()
    sq_dists = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_dists = sq_dists[
        np.arange(len(points)), centroids.index.get_indexer(labels)
    ]
    return (
        assigned_sq_dists <= sq_dists.min(axis=1) + 1e-12
    ).mean(), assigned_sq_dists.sum()


@pytest.mark.parametrize(
    "job, kind, k",
    [("cluster_zips", "zip", 300), ("cluster_facilities", "facility", 110)],
)
def test_learned_clusters_are_compact_and_reproducible(run, setting, job, kind, k):
    first_run = collect_sorted_tuples(run(job))
    actual = pd.DataFrame(first_run, columns=["place_id", "label", "x", "y"])
    baseline = run("fixed_start_clusters").where(f"kind = '{kind}'").toPandas()
    assert sorted(actual.place_id) == sorted(baseline.place_id)
    assert set(actual.label) <= set(range(k)) and actual.label.nunique() >= 0.95 * k
    assert actual.groupby(["x", "y"]).label.nunique().max() == 1
    nearest_fraction, cost = evaluate_clustering(actual[["x", "y"]], actual.label)
    assert nearest_fraction >= 0.97
    assert (
        cost <= 1.3 * evaluate_clustering(baseline[["x", "y"]], baseline.k_clusters)[1]
    )

    setting("spark.sql.shuffle.partitions", "3")
    assert collect_sorted_tuples(run(job)) == first_run


def test_sweep_labels_start_at_one_and_cycle_through_the_palette(run):
    fits = run(
        "cluster_count_sweep", zip_sweep=[40], facility_sweep=[20, 40]
    ).toPandas()
    assert set(zip(fits.kind, fits.k)) == {
        ("zip", 40),
        ("facility", 20),
        ("facility", 40),
    }
    for (_, k), fit in fits.groupby(["kind", "k"]):
        assert set(fit.k_clusters) == set(range(1, k + 1))
        nearest_fraction, cost = evaluate_clustering(fit[["x", "y"]], fit.k_clusters)
        assert nearest_fraction >= 0.97 and fit.fit_cost.to_numpy() == pytest.approx(
            cost
        )
        colours = dict(zip(fit.k_clusters, fit.color_value))
        assert (colours[1], colours[18], colours[19]) == ("magenta", "grey", "magenta")


def test_one_cluster_per_distinct_point_when_k_exceeds_point_count(spark):
    rows = [("zip", "a", 0.1, 0.7), ("zip", "b", 0.1, 0.7), ("zip", "c", -5.0, 0.0)]
    rows += [
        ("zip", "d", 0.1, 0.7),
        ("facility", "e", 9.0, 9.0),
        ("facility", "f", 9.0, 9.0),
    ]
    places_df = spark.createDataFrame(rows, clusters.PLACE)
    k_by_kind = {"zip": 300, "facility": 110}
    expected = {"a": 1, "b": 1, "c": 0, "d": 1, "e": 0, "f": 0}
    baseline_df = kmeans.fit_deterministic_kmeans(places_df, k_by_kind, 10)
    for labels_df in (
        baseline_df,
        clusters.learn(places_df, list(k_by_kind.items()), 1),
    ):
        assert dict(labels_df.select("place_id", "k_clusters").collect()) == expected
    assert collect_sorted_tuples(
        clusters.quality(baseline_df, clusters.centroids(baseline_df))
    ) == [
        ("facility", 0, 2, 0.0, 0.0, 0.0),
        ("zip", 0, 1, 0.0, 0.0, 0.0),
        ("zip", 1, 3, 0.0, 0.0, 1.0),
    ]


def test_centroid_views_are_published_and_overwrite_requires_replace_means(
    spark, run, tmp_path
):
    options = {"output_dir": str(tmp_path), "zip_clusters": 5, "facility_clusters": 3}
    run("cluster_centroids", **options)
    assert [
        spark.table(f"{kind}_centroids").count() for kind in ("zip", "facility")
    ] == [5, 3]
    with pytest.raises(AnalysisException, match="already exists"):
        run("cluster_centroids", **options)
    run("cluster_centroids", replace_means=True, **options)
