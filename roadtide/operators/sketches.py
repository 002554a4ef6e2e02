"""Approximate aggregations using fixed-size sketches, which need one pass and shuffle no raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    pmod,
    xxhash64,
)

from roadtide.functions import parsing
from roadtide.functions.travel import trip_key
from roadtide.operators.demand import sum_columns
from roadtide.runtime import parallelism

# 2^14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 2_000
# Minimum support: a trip is frequent if it accounts for at least this fraction of all stays.
FREQUENT_SHARE = 0.0002


def _distinct_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)


def unique_trips(stays: DataFrame) -> DataFrame:
    """Estimate distinct zip codes, facilities and trips per month, and overall by merging sketches."""
    metrics = {
        "approx_zips": "customerzip",
        "approx_facilities": "facilityid",
        "approx_trips": trip_key("customerzip", "facilityid"),
    }
    monthly_sketches = stays.groupBy("start_month").agg(
        count("*").alias("reservations"),
        *(_distinct_sketch(column).alias(name) for name, column in metrics.items()),
    )
    buckets = monthly_sketches.withColumn(
        "bucket", expr("explode(array(left(start_month, 7), 'all'))")
    )
    return buckets.groupBy("bucket").agg(
        *sum_columns("reservations"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics),
    )


def origin_sketches(stays: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer zip codes per facility and month."""
    return stays.groupBy("facilityid", "start_month").agg(
        count("*").alias("reservations"), _distinct_sketch("customerzip").alias("zips")
    )


def estimate_distinct_origins(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct zip codes per facility from the sketches alone."""
    cumulative_sketch = hll_union_agg("zips").over(
        Window.partitionBy("facilityid").orderBy("start_month")
    )
    return sketches.select(
        "facilityid",
        "start_month",
        "reservations",
        hll_sketch_estimate("zips").alias("approx_zips"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_zips_to_date"),
    )


def lead_quantiles(stays: DataFrame) -> DataFrame:
    percentiles = (10, 50, 90, 99)
    quantiles = percentile_approx(
        "lead_days", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    groups = stays.filter("lead_days IS NOT NULL").groupBy(
        parsing.null_to_empty("inventorytype").alias("inventorytype"), "start_month"
    )
    return groups.agg(
        count("*").alias("reservations"),
        *(
            quantiles[i].alias(f"p{percentile}_days")
            for i, percentile in enumerate(percentiles)
        ),
    )


def frequent_trips(stays: DataFrame, min_support: float = FREQUENT_SHARE) -> DataFrame:
    """Return every trip whose share of stays is at least `min_support`, and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5 n / m. It is sized for an
    error of `min_support` / 4, and the threshold is midway between the two bounds. Trips are
    hash-partitioned into shards, each with its own sketch, so that merging is also distributed.
    """
    max_items_tracked = int(3.5 / (min_support / 4))
    trips = stays.select(trip_key("customerzip", "facilityid").alias("trip"))
    shards = trips.groupBy(pmod(xxhash64("trip"), parallelism(stays.sparkSession))).agg(
        count("*").alias("stays"),
        expr(f"approx_top_k(trip, {int(2 / min_support)}, {max_items_tracked})").alias(
            "top"
        ),
    )
    candidates = shards.selectExpr("top", "sum(stays) OVER () AS n").selectExpr(
        "n", "inline(top)"
    )
    return candidates.filter(col("count") >= 0.75 * min_support * col("n")).selectExpr(
        "split(item, '_', 2)[0] AS customerzip",
        "split(item, '_', 2)[1] AS facilityid",
        "count AS approx_reservations",
    )
