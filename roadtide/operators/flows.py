"""Daily traveller flows.

A group that drives n days and arrives on day S is at home on S - n - 1, on one segment of its
route on each day from S - n to S - 1, and at its facility from S until it leaves. The return trip
is not modelled. Only `day_states` explodes each stay into one row per day. Counts are
pre-aggregated, so busy facilities and routes do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    lit,
    struct,
    try_divide,
)

from roadtide.functions import lines, parsing
from roadtide.operators import grid
from roadtide.operators.demand import (
    reservation_and_people_counts,
    sum_people_where,
    daily_presence,
    sum_columns,
)
from roadtide.runtime import broadcast_if_small, materialize, repartition_by_range

PHASES = ("origin", "transit", "destination")
RASTER_CELL_M = 50_000.0

SEGMENT = ["trip_id", "segment_no"]
_MARK_COLUMNS = ["flow_date", "phase", "mark", "reservations", "people"]


def _with_journey_dates(master: DataFrame) -> DataFrame:
    return master.filter("startdate IS NOT NULL").selectExpr(
        "*",
        "numberofpeople AS people",
        "date_sub(startdate, num_days_drivng + 1) AS home_date",
        "greatest(date(enddate), date_add(startdate, 1)) AS stay_end",
    )


def day_states(master: DataFrame) -> DataFrame:
    """Return the phase and location per journey day for each reservation with a start date."""
    days = _with_journey_dates(master).selectExpr(
        "*", "explode(sequence(0, datediff(stay_end, home_date) - 1)) AS day"
    )
    return days.selectExpr(
        "ogc_fid",
        "date_add(home_date, day) AS flow_date",
        "if(day = 0, 'origin', if(day <= num_days_drivng, 'transit', 'destination')) AS phase",
        "if(day BETWEEN 1 AND num_days_drivng, day, NULL) AS segment_no",
        "trip_id",
        "customerzip",
        "facilityid",
        "people",
    )


def in_transit(master: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count reservations and people per day and route segment. Supports streaming input."""
    departures = _with_journey_dates(master).groupBy(
        *keys, "trip_id", "num_days_drivng", "home_date"
    )
    days = departures.agg(*reservation_and_people_counts()).withColumn(
        "segment_no", expr("explode(sequence(1, num_days_drivng))")
    )
    flow_date = date_add("home_date", "segment_no").alias("flow_date")
    return days.select(*keys, flow_date, *SEGMENT, "reservations", "people")


def at_destination(master: DataFrame, keys: Sequence[str]) -> DataFrame:
    return daily_presence(_with_journey_dates(master), keys).drop("arriving_people")


def segment_people(master: DataFrame, segments: DataFrame) -> DataFrame:
    """Join the `in_transit` counts to their segment geometry."""
    geometry_cols = ["start_x", "start_y", "end_x", "end_y", "length_m", "wkt"]
    counts = in_transit(master)
    joined = counts.join(
        broadcast_if_small(segments.select(*SEGMENT, *geometry_cols)), SEGMENT
    )
    return joined.select(*counts.columns, *geometry_cols)


def _as_transit_marks(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "'transit' AS phase", "concat(trip_id, ':', segment_no) AS mark"
    )


def _as_destination_marks(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "'destination' AS phase", "facilityid AS mark")


def map_marks(master: DataFrame, places: DataFrame, segments: DataFrame) -> DataFrame:
    """Build the daily map marks: `flow_date, phase, mark, reservations, people, xs, ys`.

    A mark is a zip code or facility (point geometry) or a route segment (line geometry).
    """
    origins = (
        _with_journey_dates(master)
        .groupBy("home_date", "customerzip")
        .agg(*reservation_and_people_counts())
    )
    origins = origins.selectExpr(
        "*", "home_date AS flow_date", "'origin' AS phase", "customerzip AS mark"
    )
    destinations = _as_destination_marks(at_destination(master, ["facilityid"]))
    points = places.selectExpr(
        "if(kind = 'zip', 'origin', 'destination') AS phase",
        "place_id AS mark",
        "array(x) AS xs",
        "array(y) AS ys",
    )
    place_marks = origins.select(_MARK_COLUMNS).union(
        destinations.select(_MARK_COLUMNS)
    )
    transit = in_transit(master).join(
        broadcast_if_small(segments.select(*SEGMENT, "xs", "ys")), SEGMENT
    )
    transit = _as_transit_marks(transit).select(*_MARK_COLUMNS, "xs", "ys")
    return transit.unionByName(
        place_marks.join(broadcast_if_small(points), ["phase", "mark"])
    )


def frame_index(marks: DataFrame) -> DataFrame:
    """Return one numbered frame per day in the marks' date range, with counts for each phase."""
    phase_counts = marks.groupBy("flow_date").agg(
        *(expr(f"count_if(phase = '{phase}') AS {phase}_marks") for phase in PHASES),
        *(
            sum_people_where(f"phase = '{phase}'").alias(f"{phase}_people")
            for phase in PHASES
        ),
    )
    date_range = marks.selectExpr("min(flow_date) AS first", "max(flow_date) AS last")
    date_spine = date_range.selectExpr(
        "first", "explode(sequence(0, datediff(last, first))) AS day"
    )
    frames = date_spine.selectExpr(
        "date_add(first, day) AS flow_date", "day + 1 AS frame_no"
    )
    return frames.join(phase_counts, "flow_date", "left").fillna(0)


def filter_by_home_state(master: DataFrame, home_state: str) -> DataFrame:
    target_state = parsing.to_state(lit(home_state))
    return master.filter(parsing.to_state(col("customerstate")) == target_state)


def flows_by_home_state(master: DataFrame) -> DataFrame:
    """Count people on each segment and at each facility per day and home state."""
    master = master.withColumn("home_state", parsing.to_state(col("customerstate")))
    destinations = _as_destination_marks(
        at_destination(master, ["home_state", "facilityid"])
    )
    transit = _as_transit_marks(in_transit(master, ["home_state"]))
    return transit.select("home_state", *_MARK_COLUMNS).union(
        destinations.select("home_state", *_MARK_COLUMNS)
    )


def _range_partitioned_transit(master: DataFrame) -> DataFrame:
    """Range-partition `in_transit` evenly by date and segment.

    Each day's rows are co-located for partial aggregation, unless the day is large enough to split.
    """
    return repartition_by_range(materialize(in_transit(master)), "flow_date", *SEGMENT)


def rasterize_flows(master: DataFrame, segments: DataFrame) -> DataFrame:
    """Count people at facilities and in transit per day and grid cell."""
    line_segments = segments.select(*SEGMENT, lines.explode_segments())
    segment_cells = grid.explode_segment_cells(
        line_segments, RASTER_CELL_M, margin=0
    ).groupBy(SEGMENT)
    segment_cells = materialize(
        segment_cells.agg(collect_set(struct(*grid.CELL_KEY)).alias("cells"))
    )
    transit = _range_partitioned_transit(master).join(
        broadcast_if_small(segment_cells), SEGMENT
    )
    transit = transit.selectExpr(
        "flow_date",
        "inline(cells)",
        "0L AS destination_people",
        "people AS transit_people",
    )
    destinations = at_destination(
        grid.with_cell(master, RASTER_CELL_M, "facil_x", "facil_y"), grid.CELL_KEY
    )
    combined = transit.union(
        destinations.selectExpr("flow_date", *grid.CELL_KEY, "people", "0L")
    )
    return combined.groupBy("flow_date", *grid.CELL_KEY).agg(
        *sum_columns("destination_people", "transit_people")
    )


def road_people(master: DataFrame, paths: DataFrame, roads: DataFrame) -> DataFrame:
    """Aggregate trips, reservations, people and person-hours for each road used by a route."""
    trip_counts = materialize(
        master.groupBy("trip_id").agg(*reservation_and_people_counts("numberofpeople"))
    )
    trip_roads = paths.join(broadcast_if_small(trip_counts), "trip_id").withColumn(
        "id", explode("roads")
    )
    road_counts = trip_roads.groupBy("id").agg(
        count("*").alias("trips"), *sum_columns("reservations", "people")
    )
    return road_counts.join(
        broadcast_if_small(roads.select("id", "highway", "travel_cost")), "id"
    ).selectExpr(
        "id",
        "highway",
        "trips",
        "reservations",
        "people",
        "people * travel_cost AS person_hours",
    )


def road_people_daily(master: DataFrame, steps: DataFrame) -> DataFrame:
    """Count reservations and people per road and day, across all routes that use the road."""
    segment_roads = materialize(
        steps.groupBy(SEGMENT).agg(collect_list("edge").alias("roads"))
    )
    transit = _range_partitioned_transit(master).join(
        broadcast_if_small(segment_roads), SEGMENT
    )
    road_flows = transit.withColumn("id", explode("roads"))
    return road_flows.groupBy("id", "flow_date").agg(
        *sum_columns("reservations", "people")
    )


def local_share(master: DataFrame) -> DataFrame:
    """Compute the share of people within one day's drive, per facility and overall.

    The overall row has an empty `facilityid`.
    """
    by_facility = master.withColumnRenamed("numberofpeople", "people").groupBy(
        "facilityid"
    )
    counts = by_facility.agg(
        *reservation_and_people_counts(),
        sum_people_where("num_days_drivng = 1").alias("local_people"),
    )
    rollup_rows = counts.withColumn("facilityid", explode(array("facilityid", lit(""))))
    totals = rollup_rows.groupBy("facilityid").agg(
        *sum_columns("reservations", "people", "local_people")
    )
    return totals.withColumn("local_share", try_divide("local_people", "people"))
