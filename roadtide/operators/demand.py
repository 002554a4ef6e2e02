"""Facility occupancy and booking lead time metrics.

Stays can be heavily skewed towards a single facility. They are therefore counted first, using
partial aggregation, so window functions only run over counts per day, month or zip code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    floor,
    inline,
    lead,
    lit,
    month,
    row_number,
    struct,
    trunc,
    try_divide,
    weekday,
    when,
    year,
)

LATITUDE_BAND_M = 250_000
PEAK_RATIO = 0.75
SHOULDER_RATIO = 0.25
DAYS_AHEAD = (0, 1, 7, 14, 30, 60, 90, 180)

PRESENCE_COUNTS = ("reservations", "people", "arriving_people")


def reservation_and_people_counts(people_col: str = "people") -> tuple[Column, Column]:
    """Return aggregate expressions for the `reservations` count and the `people` total."""
    return count("*").alias("reservations"), F.sum(people_col).alias("people")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_people_where(condition: str) -> Column:
    return expr(f"sum(if({condition}, people, 0))")


def share_of_people(*partition_cols: str) -> Column:
    """Return each row's share of `people` in its window partition, or null if the total is 0."""
    return try_divide(
        "people", F.sum("people").over(Window.partitionBy(*partition_cols))
    )


def daily_presence(stays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count reservations, people and arriving people per key and occupied day.

    Each stay produces one arrival and one departure event, regardless of its length. A running
    sum over the event dates gives the occupancy, which is forward-filled to the days in between.
    """
    events = stays.selectExpr(
        *keys,
        """stack(2, startdate, 1, bigint(people), people, stay_end, -1, -bigint(people), 0)
           AS (day, reservations, people, arriving_people)""",
    )
    daily_deltas = events.groupBy(*keys, "day").agg(*sum_columns(*PRESENCE_COUNTS))
    day_window = Window.partitionBy(*keys).orderBy("day")
    occupancy = daily_deltas.withColumns(
        {
            "reservations": F.sum("reservations").over(day_window),
            "people": F.sum("people").over(day_window),
            "days": datediff(lead("day").over(day_window), "day"),
        }
    )
    days = occupancy.filter("reservations > 0").selectExpr(
        "*", "explode(sequence(0, days - 1)) AS n"
    )
    return days.selectExpr(
        *keys,
        "date_add(day, n) AS flow_date",
        "reservations",
        "people",
        "if(n = 0, arriving_people, 0) AS arriving_people",
    )


def build_presence_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new totals and `merge_action` for each facility day in `incoming`.

    A day is `updated` if it was in the table before any merges, and `inserted` otherwise.
    """
    join_keys = ["facilityid", "flow_date"]
    joined = incoming.alias("new").join(existing.alias("old"), join_keys, "left")
    return joined.selectExpr(
        *join_keys,
        *(
            f"new.{metric} + coalesce(old.{metric}, 0) AS {metric}"
            for metric in PRESENCE_COUNTS
        ),
        "if(old.merge_action IN ('kept', 'updated'), 'updated', 'inserted') AS merge_action",
    )


def top_arrival_days(stays: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` facility days, ranked by the number of arriving people."""
    arrivals = stays.groupBy("facilityid", "startdate").agg(
        *reservation_and_people_counts(),
        count_distinct("customerzip").alias("origin_zips"),
        avg("distance_m").alias("mean_distance_m"),
    )
    sort_keys = desc("people"), "startdate", "facilityid"
    rank = row_number().over(Window.orderBy(*sort_keys))
    return (
        arrivals.orderBy(*sort_keys).limit(top_n).select(rank.alias("event_rank"), "*")
    )


def weekday_pulse(facility_days: DataFrame) -> DataFrame:
    """Return each facility's occupancy for all seven weekdays, relative to its mean weekday."""
    weekday_aggs = (
        struct(
            lit(day + 1).alias("iso_weekday"),
            sum_people_where(f"weekday = {day}").alias("people_days"),
            expr(f"sum(if(weekday = {day}, arriving_people, 0))").alias(
                "arriving_people"
            ),
        )
        for day in range(7)
    )
    by_facility = facility_days.withColumn("weekday", weekday("flow_date")).groupBy(
        "facilityid"
    )
    weekdays = by_facility.agg(
        inline(array(*weekday_aggs)), (F.sum("people") / 7).alias("mean")
    )
    return weekdays.withColumn("pulse", try_divide("people_days", "mean")).drop("mean")


def seasonality_by_latitude(stays: DataFrame) -> DataFrame:
    band = floor(col("facil_y") / LATITUDE_BAND_M).cast("int")
    bands = stays.groupBy("start_month", band.alias("band")).agg(
        *reservation_and_people_counts()
    )
    return bands.withColumn("month_share", share_of_people("start_month"))


def classify_seasons(facility_days: DataFrame) -> DataFrame:
    """Classify months as peak, shoulder or off season relative to the facility's busiest month."""
    by_month = facility_days.groupBy(
        "facilityid", trunc("flow_date", "month").alias("stay_month")
    )
    max_people_days = F.max("people_days").over(Window.partitionBy("facilityid"))
    monthly_ratios = by_month.agg(F.sum("people").alias("people_days")).withColumn(
        "peak_ratio", when(max_people_days > 0, col("people_days") / max_people_days)
    )
    ratio = col("peak_ratio")
    season = when(ratio >= PEAK_RATIO, "peak").when(ratio >= SHOULDER_RATIO, "shoulder")
    return monthly_ratios.withColumn("season", season.otherwise("off"))


def _with_cumulative_counts(counts: DataFrame, order_col: str) -> DataFrame:
    """Add the cumulative (`position`) and overall (`total`) reservation counts per facility."""
    facility_window = Window.partitionBy("facilityid")
    return counts.withColumns(
        {
            "position": F.sum("reservations").over(facility_window.orderBy(order_col)),
            "total": F.sum("reservations").over(facility_window),
        }
    )


def _quantile(value_col: str, probability: float) -> Column:
    """Aggregate cumulative counts to the exact quantile at position ceil(probability * total)."""
    return expr(f"min(if(position >= {probability} * total, {value_col}, NULL))")


def lead_times(stays: DataFrame) -> DataFrame:
    """Compute lead time statistics per facility, including the range and exact quartiles."""
    valid_stays = stays.filter("lead_days IS NOT NULL")
    counts = valid_stays.groupBy("facilityid", "lead_days").agg(
        count("*").alias("reservations")
    )
    by_facility = _with_cumulative_counts(counts, "lead_days").groupBy("facilityid")
    return by_facility.agg(
        *sum_columns("reservations"),
        expr("sum(if(lead_days < 0, reservations, 0))").alias("booked_after_start"),
        expr("sum(lead_days * reservations) / sum(reservations)").alias("mean_days"),
        F.min("lead_days").alias("min_days"),
        *(_quantile("lead_days", p / 100).alias(f"p{p}_days") for p in (25, 50, 75)),
        F.max("lead_days").alias("max_days"),
    )


def booking_curve(stays: DataFrame) -> DataFrame:
    """Compute the share of people booked at least `days_ahead` early, per facility and month."""
    curve_aggs = (
        struct(
            lit(days).alias("days_ahead"),
            F.sum("people").alias("people"),
            sum_people_where(f"lead_days >= {days}").alias("booked_people"),
        )
        for days in DAYS_AHEAD
    )
    by_month = stays.filter("lead_days IS NOT NULL").groupBy(
        "facilityid", "start_month"
    )
    curve_points = by_month.agg(inline(array(*curve_aggs)))
    return curve_points.withColumn(
        "booked_share", try_divide("booked_people", "people")
    )


def catchments(stays: DataFrame) -> DataFrame:
    """Compute each facility's origin zip code count, distance quantiles and top zip code."""
    counts = stays.groupBy("facilityid", "customerzip", "distance_m").agg(
        *reservation_and_people_counts()
    )
    zips = _with_cumulative_counts(counts, "distance_m").groupBy(
        "facilityid", "customerzip"
    )
    zips = zips.agg(
        *sum_columns("reservations", "people"),
        _quantile("distance_m", 0.5).alias("median"),
        _quantile("distance_m", 0.75).alias("p75"),
    )
    return zips.groupBy("facilityid").agg(
        *sum_columns("reservations", "people"),
        count("*").alias("origin_zips"),
        F.min("median").alias("median_distance_m"),
        F.min("p75").alias("p75_distance_m"),
        expr("min_by(customerzip, struct(-people, customerzip))").alias("top_zip"),
        F.max("people").alias("top_zip_people"),
    )


def habits_by_driving_days(routed_stays: DataFrame) -> DataFrame:
    """Summarize arrivals, stay length and lead time by driving days and arrival weekday."""
    arrival_weekday = (weekday("startdate") + 1).alias("iso_weekday")
    stats = routed_stays.groupBy("num_days_drivng", arrival_weekday).agg(
        *reservation_and_people_counts(),
        avg("stay_days").alias("mean_stay_days"),
        avg("lead_days").alias("mean_lead_days"),
    )
    return stats.withColumn("weekday_share", share_of_people("num_days_drivng"))


def cluster_flows(labelled_stays: DataFrame) -> DataFrame:
    """Compute monthly flows between clusters and each flow's share of its origin's people."""
    flows = labelled_stays.groupBy("zip_k_clusters", "facil_k_clusters", "start_month")
    share = share_of_people("zip_k_clusters", "start_month")
    return flows.agg(*reservation_and_people_counts()).withColumn("origin_share", share)


def year_over_year(stays: DataFrame) -> DataFrame:
    """Compute year-over-year growth in people per facility and month."""
    month_index = year("start_month") * 12 + month("start_month")
    prior_year_window = (
        Window.partitionBy("facilityid").orderBy(month_index).rangeBetween(-12, -12)
    )
    monthly_counts = stays.groupBy("facilityid", "start_month").agg(
        *reservation_and_people_counts()
    )
    with_prior = monthly_counts.withColumn(
        "prior_people", F.sum("people").over(prior_year_window)
    )
    return with_prior.selectExpr(
        "*", "try_divide(people - prior_people, prior_people) AS growth"
    )
