"""Stages that route reservations over the road network."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from roadtide.operators import flows, nearest, quality, routes, trips
from roadtide.operators.reservations import party_size
from roadtide.plans.clustering import ClusterStages
from roadtide.plans.network import NetworkStages
from roadtide.plans.stages import Stages, stage
from roadtide.runtime import run_concurrently, materialize, short_lived_shuffles
from roadtide.sources import sinks

MASTER_COLUMNS = (
    "ogc_fid",
    "row_number",
    "trip_id",
    "agg_cost",
    "num_days_drivng",
    "parentlocation",
    "park",
    "sitetype",
    "usetype",
    "inventorytype",
    "facilityid",
    "facilitystate",
    "customerzip",
    "customerstate",
    "startdate",
    "enddate",
    "orderdate",
    "numberofpeople",
    "facil_x",
    "facil_y",
    "zip_x",
    "zip_y",
)


class TravelStages(Stages):
    reads = ("raw_reservations", "raw_zip_points", "boundary", "raw_lines")

    def __init__(self, clusters: ClusterStages, network: NetworkStages):
        super().__init__(clusters.inputs, clusters.warehouse, **clusters.settings)
        self.bookings = clusters.bookings
        self.clusters = clusters
        self.network = network

    def entries_of(self, get_points: Callable[[], DataFrame]) -> DataFrame:
        """Find each point's nearest road while the network builds, then add its entry vertex."""

        def find_nearest() -> DataFrame:
            return materialize(nearest.nearest_road(get_points(), self.network.roads))

        nearest_roads, _ = run_concurrently(
            self.spark, find_nearest, lambda: self.network.links
        )
        return nearest.with_network_entry(
            get_points(), nearest_roads, self.network.topology
        )

    def beside_network(self, build: Callable[[], Any]) -> list:
        """Run `build` and tile the network concurrently, and return both results."""
        return run_concurrently(self.spark, build, lambda: self.network.tiled)

    @stage
    def place_entries(self) -> DataFrame:
        """Return each place with its nearest road and entry vertex."""
        return self.entries_of(lambda: self.bookings.places)

    @stage
    def cluster_entries(self) -> DataFrame:
        """Return each centroid with its nearest road and entry vertex."""
        return self.entries_of(lambda: self.clusters.centroids)

    @stage
    def trip_ends(self) -> DataFrame:
        """Return each cluster trip with its two endpoint vertices, or a failure reason."""
        cluster_trips, entries = run_concurrently(
            self.spark,
            lambda: self.clusters.cluster_trips,
            lambda: self.cluster_entries,
        )
        return trips.with_endpoints(cluster_trips, entries)

    @stage
    def trip_paths(self) -> DataFrame:
        """Return each cluster trip with its fastest path, or a failure reason."""
        return trips.with_routes(*self.beside_network(lambda: self.trip_ends))

    @property
    def paths(self) -> DataFrame:
        return self.trip_paths.filter("reason IS NULL")

    @stage
    def trip_outcomes(self) -> DataFrame:
        """Return `trip_paths` without the path arrays, as a small lookup table for reservations."""
        return self.trip_paths.drop("roads", "nodes")

    @stage
    def unrouted_trips(self) -> DataFrame:
        unrouted = self.trip_paths.filter("reason IS NOT NULL")
        return unrouted.select("trip_id", "origin", "destination", "reason")

    @stage
    def trip_routes(self) -> DataFrame:
        return routes.route_table(self.paths, self.network.roads)

    @property
    def steps(self) -> DataFrame:
        return routes.steps(self.paths, self.network.roads)

    @property
    def merged_lines(self) -> DataFrame:
        return routes.merged_lines(
            self.paths, self.network.roads, self.network.topology
        )

    @stage
    def route_lines(self) -> DataFrame:
        """Return the merged and simplified line geometries of each route."""
        return routes.with_simple_line(self.merged_lines)

    @stage
    def segments(self) -> DataFrame:
        """Split each route by driving day, without materializing `route_lines` just for this."""
        if self.finished("route_lines"):
            return routes.day_segments(self.route_lines)
        return routes.day_segments(routes.with_simple_line(self.merged_lines))

    @stage
    def travel_segments(self) -> DataFrame:
        simplified = self.route_lines
        return routes.segments_by_trip(self.segments, simplified)

    @property
    def booked_trips(self) -> DataFrame:
        """The cleaned reservation facts joined with their trips' routing outcomes."""
        outcomes = self.trip_outcomes
        return trips.with_outcomes(
            self.bookings.cleaned, self.clusters.labels, outcomes
        )

    @property
    def routed(self) -> DataFrame:
        """The routed reservation facts, for analyses that need not materialize the master table."""
        return trips.with_defaults(self.booked_trips.filter("reason IS NULL"))

    @stage
    def master_trips(self) -> DataFrame:
        """Return the cleaned reservations that have a route, with driving hours and days."""

        def clean_and_route() -> tuple[DataFrame, DataFrame]:
            return self.bookings.clean_reservations, self.trip_outcomes

        if self.finished("trip_outcomes"):
            cleaned, outcomes = clean_and_route()
        else:
            (cleaned, outcomes), _ = self.beside_network(clean_and_route)
        booked_trips = trips.with_outcomes(cleaned, self.clusters.labels, outcomes)
        return trips.with_defaults(booked_trips.filter("reason IS NULL")).select(
            *MASTER_COLUMNS
        )

    @stage
    def unrouted_reservations(self) -> DataFrame:
        unrouted = self.booked_trips.filter("reason IS NOT NULL")
        return unrouted.select(
            "ogc_fid", "trip_id", "reason", party_size().alias("people")
        )

    def checked_master(self) -> DataFrame:
        """Return the master table after reconciling row counts: routed + unrouted = cleaned."""
        master = self.master_trips
        self.build("unrouted_reservations")
        self.bookings.build("clean_reservations")
        row_counts = self.warehouse.row_counts
        quality.require_total(
            row_counts["clean_reservations"],
            routed=row_counts["master_trips"],
            unrouted=row_counts["unrouted_reservations"],
        )
        return master

    @stage
    def exact_hours(self) -> DataFrame:
        with short_lived_shuffles(self.spark):
            entries, tiled_network = self.beside_network(lambda: self.place_entries)
            return trips.unclustered_hours(
                self.bookings.cleaned, entries, tiled_network
            )

    @stage
    def map_marks(self) -> DataFrame:
        return flows.map_marks(self.routed, self.bookings.places, self.segments)

    @stage
    def frame_index(self) -> DataFrame:
        """Index the daily frames. Written last, so success implies all frame partitions exist."""
        sinks.write_daily_partitions(self.warehouse, "frames", self.map_marks)
        return flows.frame_index(self.map_marks)

    def marks_of_residents(self, home_state: str) -> DataFrame:
        residents = flows.filter_by_home_state(self.routed, home_state)
        return materialize(
            flows.map_marks(residents, self.bookings.places, self.segments)
        )
