"""Stages that cluster places and aggregate reservations into trips."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from roadtide.operators import clusters, kmeans, trips
from roadtide.plans.bookings import BookingStages
from roadtide.plans.stages import Stages, stage

CLUSTER_TABLES = ("zip_clusters", "facility_clusters")


@dataclass(frozen=True)
class ClusteringConfig:
    """Clustering settings: use stored tables, `learned` clusters, or deterministic k-means."""

    zip_clusters: int = 300
    facility_clusters: int = 110
    learned: bool = False
    seed: int = 1234
    iterations: int = 10
    learning_iterations: int = kmeans.LEARNING_ITERATIONS
    stored_clusters: bool = False

    def __post_init__(self):
        if min(*self.counts.values(), self.iterations, self.learning_iterations) < 1:
            raise ValueError("cluster counts and iterations must be at least 1")

    @property
    def counts(self) -> dict[str, int]:
        return {"zip": self.zip_clusters, "facility": self.facility_clusters}

    @property
    def learning(self) -> dict[str, int]:
        return {"seed": self.seed, "passes": self.learning_iterations}


class ClusterStages(Stages):
    reads = BookingStages.reads

    def __init__(self, bookings: BookingStages, clustering: ClusteringConfig):
        settings = bookings.settings | asdict(clustering)
        if clustering.stored_clusters:
            settings["tables"] = [
                bookings.warehouse.fingerprint(name) for name in CLUSTER_TABLES
            ]
        super().__init__(bookings.inputs, bookings.warehouse, **settings)
        self.bookings = bookings
        self.clustering = clustering

    @stage
    def labels(self) -> DataFrame:
        """Assign each place its cluster label, `k_clusters`."""
        if self.clustering.stored_clusters:
            return clusters.from_tables(*self.cluster_tables())
        places = self.bookings.places.select(clusters.PLACE)
        counts = self.clustering.counts
        if self.clustering.learned:
            return clusters.learn(
                places, [*counts.items()], **self.clustering.learning
            ).drop("k")
        return kmeans.fit_deterministic_kmeans(
            places, counts, self.clustering.iterations
        )

    @stage
    def zip_clusters(self) -> DataFrame:
        return clusters.zip_table(self.labels)

    @stage
    def facility_clusters(self) -> DataFrame:
        return clusters.facility_table(self.labels)

    def cluster_tables(self) -> list[DataFrame]:
        """Read the zip and facility tables if `stored_clusters`, else build them from labels."""
        if self.clustering.stored_clusters:
            return [
                self.spark.read.parquet(self.warehouse.path(name))
                for name in CLUSTER_TABLES
            ]
        return self.build(*CLUSTER_TABLES)

    @stage
    def centroids(self) -> DataFrame:
        return clusters.centroids(self.labels)

    @stage
    def unique_trips(self) -> DataFrame:
        return trips.unique_trips(self.bookings.cleaned, self.labels, self.centroids)

    @stage
    def cluster_trips(self) -> DataFrame:
        return trips.cluster_trips(self.bookings.cleaned, self.labels)

    def sweep(
        self, zip_counts: Sequence[int], facility_counts: Sequence[int]
    ) -> DataFrame:
        """Return learned cluster labels for each of the given cluster counts."""
        param_grid = {("zip", k) for k in zip_counts} | {
            ("facility", k) for k in facility_counts
        }
        return clusters.sweep(
            self.bookings.places, sorted(param_grid), **self.clustering.learning
        )
