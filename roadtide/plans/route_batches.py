"""Incremental batch loading of the route table, so that long runs can be resumed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roadtide.operators import trips
from roadtide.operators.routing import TiledNetwork
from roadtide.runtime import materialize
from roadtide.sources.ledger import CommitLog

TRIAL_TRIPS = 9

_SCHEMA = "trip_id string, agg_cost double, n_roads int, roads array<bigint>, reason string, stage string"


class RouteTable:
    """Routing results for all processed trips, including unroutable ones."""

    def __init__(self, table_dir: str, trip_ends: DataFrame, network: TiledNetwork):
        self.ledger = CommitLog(trip_ends.sparkSession, table_dir, rows=_SCHEMA)
        self.trips = trip_ends.filter("reason IS NULL")
        self.network = network

    def run_trial(self) -> None:
        """Initialize the table with the first `TRIAL_TRIPS` trips if it has no commits yet."""
        if not self.ledger.commit_count():
            self._route(self.trips.orderBy("trip_id").limit(TRIAL_TRIPS), "trial")

    def run_bulk(self, num_batches: int, stop_after: int) -> bool:
        """Route up to `stop_after` batches of pending trips; return whether the table is complete.

        Trips are batched by destination, because one search covers all trips to a destination.
        """
        if min(num_batches, stop_after) < 1:
            raise ValueError("a bulk run needs at least one batch")
        pending = self.trips.join(self.ledger.read(), "trip_id", "anti")
        batch_col = pmod(xxhash64("destination"), lit(num_batches))
        pending = materialize(pending.withColumn("batch", batch_col))
        batch_ids = sorted(
            row.batch for row in pending.select("batch").distinct().collect()
        )
        for batch_id in batch_ids[:stop_after]:
            self._route(pending.filter(col("batch") == batch_id), "bulk")
        return len(batch_ids) <= stop_after

    def routes(self) -> DataFrame:
        return self.ledger.read().filter("reason IS NULL").drop("reason")

    def _route(self, batch: DataFrame, stage: str) -> None:
        routed = trips.with_routes(batch, self.network).withColumn("stage", lit(stage))
        columns = "trip_id", "agg_cost", "n_roads", "roads", "reason", "stage"
        self.ledger.commit(rows=routed.select(*columns))
