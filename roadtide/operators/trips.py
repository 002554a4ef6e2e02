"""Build cluster-to-cluster trips and join their routing results back to the reservations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    date_add,
    expr,
    try_divide,
)

from roadtide.functions import parsing
from roadtide.functions.travel import driving_days, trip_key
from roadtide.operators.reservations import party_size
from roadtide.operators.routing import TiledNetwork
from roadtide.runtime import broadcast_if_small, materialize

# Maps each kind of place to its ID column and the prefix of its other columns.
ENDS = {"zip": ("customerzip", "zip"), "facility": ("facilityid", "facil")}


def with_clusters(df: DataFrame, labels: DataFrame, *extra_join_keys: str) -> DataFrame:
    """Add the origin and destination cluster labels and the `trip_id` derived from them.

    Each endpoint is joined to the per-place lookup, which stays small, rather than a per-pair table.
    """
    for kind, (id_column, prefix) in ENDS.items():
        kind_labels = labels.filter(col("kind") == kind).select(
            "place_id", "k_clusters", *extra_join_keys
        )
        lookup = kind_labels.toDF(id_column, f"{prefix}_k_clusters", *extra_join_keys)
        df = df.join(broadcast_if_small(lookup), [id_column, *extra_join_keys], "left")
    return df.withColumn("trip_id", trip_key("zip_k_clusters", "facil_k_clusters"))


def _with_cluster_columns(
    trips: DataFrame, clusters: DataFrame, **columns: str
) -> DataFrame:
    """Add origin and destination cluster columns as `zip_<name>` and `facil_<name>`."""
    for kind, (_, prefix) in ENDS.items():
        kind_clusters = clusters.filter(col("kind") == kind).select(
            "k_clusters", *columns.values()
        )
        lookup = kind_clusters.toDF(
            *(f"{prefix}_{name}" for name in ["k_clusters", *columns])
        )
        trips = trips.join(broadcast_if_small(lookup), f"{prefix}_k_clusters", "left")
    return trips


def with_centroids(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    return _with_cluster_columns(trips, centroids, cent_x="x", cent_y="y")


def unique_trips(
    reservations: DataFrame, labels: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return the distinct (zip code, facility) pairs with their clusters and centroids."""
    pairs = reservations.select(
        "customerzip", parsing.null_to_empty("facilityid").alias("facilityid")
    )
    return with_centroids(with_clusters(pairs.distinct(), labels), centroids).select(
        trip_key("customerzip", "facilityid").alias("trip_id_detail"),
        "customerzip",
        "facilityid",
        "trip_id",
        "zip_k_clusters",
        "zip_cent_x",
        "zip_cent_y",
        "facil_k_clusters",
        "facil_cent_x",
        "facil_cent_y",
    )


def extract_cluster_labels(trips: DataFrame) -> DataFrame:
    """Unpivot `unique_trips` output into distinct places and their cluster labels."""
    stack_args = ", ".join(
        f"'{kind}', {id_column}, {prefix}_k_clusters"
        for kind, (id_column, prefix) in ENDS.items()
    )
    return trips.selectExpr(
        f"stack(2, {stack_args}) AS (kind, place_id, k_clusters)"
    ).distinct()


def cluster_trips(reservations: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct cluster pairs that have at least one reservation."""
    labelled = with_clusters(reservations, labels)
    return labelled.select("trip_id", "zip_k_clusters", "facil_k_clusters").distinct()


def reduction(reservations: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a one-row summary of the number of trips to route before and after clustering."""
    pairs = (
        reservations.filter("facilityid != ''")
        .groupBy("customerzip", "facilityid")
        .count()
    )
    counts = with_clusters(pairs, labels).selectExpr(
        "coalesce(sum(count), 0) AS reservations",
        "count(DISTINCT customerzip) AS zips",
        "count(DISTINCT facilityid) AS facilities",
        "count(*) AS detailed_trips",
        "count(DISTINCT trip_id) AS cluster_trips",
    )
    return counts.withColumn("reduction", try_divide("detailed_trips", "cluster_trips"))


def with_endpoints(trips: DataFrame, cluster_entries: DataFrame) -> DataFrame:
    """Add each cluster trip's endpoint roads and vertices, or a `reason` if either is missing."""
    joined = _with_cluster_columns(
        trips, cluster_entries, road="road_id", vertex="vertex"
    )
    reason = """
        CASE WHEN facil_k_clusters IS NULL THEN 'no_facility'
             WHEN zip_vertex IS NULL OR facil_vertex IS NULL THEN 'no_road'
        END AS reason"""
    aliases = {
        "zip_road": "origin_road",
        "zip_vertex": "origin",
        "facil_road": "destination_road",
        "facil_vertex": "destination",
    }
    return joined.selectExpr("*", reason).selectExpr(
        *trips.columns,
        *(
            f"if(reason IS NULL, {column}, NULL) AS {alias}"
            for column, alias in aliases.items()
        ),
        "reason",
    )


def endpoint_table(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter("reason IS NULL")
    return valid_trips.select(
        "trip_id", "origin_road", "origin", "destination_road", "destination"
    )


def with_routes(trips: DataFrame, network: TiledNetwork) -> DataFrame:
    """Add the fastest path between each trip's endpoints, or a `reason` if it cannot be routed."""
    paths = network.fastest_paths(trips)
    routed = trips.join(paths.hint("merge"), ["origin", "destination"], "left")
    reason = """
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN origin = destination THEN 'same_vertex'
             WHEN agg_cost IS NULL THEN 'unreachable'
        END"""
    return routed.select(*trips.columns, "agg_cost", "roads", "nodes").withColumns(
        {
            "reason": expr(reason),
            "n_roads": array_size("roads"),
            "num_days_drivng": driving_days(col("agg_cost")),
        }
    )


def with_outcomes(
    reservations: DataFrame, labels: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Join each reservation to its routing result: driving hours and days, or a failure `reason`."""
    columns = [
        "trip_id",
        "origin",
        "destination",
        "agg_cost",
        "num_days_drivng",
        "reason",
    ]
    return with_clusters(reservations, labels).join(
        broadcast_if_small(outcomes.select(columns)), "trip_id"
    )


def with_defaults(routed: DataFrame) -> DataFrame:
    """Default a missing party size to one person and a missing end date to a one-day stay."""
    enddate = coalesce("enddate", date_add("startdate", 1)).cast("timestamp_ntz")
    return routed.withColumns({"enddate": enddate, "numberofpeople": party_size()})


def unclustered_hours(
    reservations: DataFrame, place_entries: DataFrame, network: TiledNetwork
) -> DataFrame:
    """Compute the travel time of each zip-to-facility trip from its own vertices, without clustering."""
    pairs = (
        reservations.filter("facilityid != ''")
        .select("customerzip", "facilityid")
        .distinct()
    )
    for (kind, (id_column, _)), vertex_column in zip(
        ENDS.items(), ("origin", "destination")
    ):
        vertices = place_entries.filter(col("kind") == kind).select(
            "place_id", "vertex"
        )
        pairs = pairs.join(
            broadcast_if_small(vertices.toDF(id_column, vertex_column)), id_column
        )
    pairs = materialize(pairs)
    travel_times = pairs.join(
        network.travel_hours(pairs).hint("merge"), ["origin", "destination"], "left"
    )
    return travel_times.select(
        "customerzip",
        "facilityid",
        "origin",
        "destination",
        "agg_cost",
        driving_days(col("agg_cost")).alias("num_days_drivng"),
    )


def clustering_error(
    exact_hours: DataFrame, labels: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Aggregate the travel time error from clustering by exact and clustered driving days."""
    exact_hours = exact_hours.filter("agg_cost IS NOT NULL").selectExpr(
        "customerzip",
        "facilityid",
        "agg_cost AS exact_cost",
        "num_days_drivng AS exact_days",
    )
    joined = with_outcomes(exact_hours, labels, outcomes).filter("reason IS NULL")
    error = col("agg_cost") - col("exact_cost")
    return joined.groupBy(
        "exact_days", col("num_days_drivng").alias("clustered_days")
    ).agg(
        count("*").alias("trips"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mean_abs_error"),
        F.max(F.abs(error)).alias("max_abs_error"),
    )
