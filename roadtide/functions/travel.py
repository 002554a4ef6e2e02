"""Travel model: road speeds and driving days per trip."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    create_map,
    element_at,
    expr,
    floor,
    least,
    lit,
    size,
    when,
)

# The road classes that make up the network, with their speeds in metres per hour
# (75, 60, 45 and 40 miles per hour).
ROAD_SPEEDS = {
    "motorway": 120_701,
    "motorway_link": 120_701,
    "trunk": 96_560,
    "primary": 96_560,
    "primary_link": 96_560,
    "secondary": 72_420,
    "secondary_link": 72_420,
    "tertiary": 64_373,
    "tertiary_link": 64_373,
}

DRIVING_HOURS_PER_DAY = 9

# Day boundaries as fractions of the route, for drives of one to four days.
DAY_BOUNDS = (
    (0.0, 1.0),
    (0.0, 0.5, 1.0),
    (0.0, 0.33, 0.66, 1.0),
    (0.0, 0.25, 0.5, 0.75, 1.0),
)


def road_speed(highway: Column) -> Column:
    return create_map(*(lit(value) for item in ROAD_SPEEDS.items() for value in item))[
        highway
    ]


def driving_days(hours: Column) -> Column:
    """Return the number of driving days, capped at four, or null if `hours` is null."""
    days = least(floor(hours / DRIVING_HOURS_PER_DAY) + 1, lit(len(DAY_BOUNDS)))
    return when(hours.isNotNull(), days).cast("int")


def day_bounds(days: Column) -> Column:
    return element_at(array(*(lit(list(bounds)) for bounds in DAY_BOUNDS)), days)


def driving_day_at_fraction(days: Column, fraction: Column) -> Column:
    """Return the 1-based driving day on which the given fraction of the route is reached."""
    return least(
        size(F.filter(day_bounds(days), lambda bound: bound <= fraction)), days
    )


def trip_key(origin: str, destination: str) -> Column:
    """Build a trip key such as `5_17`, or `5_` if the destination is null."""
    return expr(f"concat({origin}, '_', coalesce(string({destination}), ''))")
