"""A square grid index that turns spatial predicates into equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from roadtide.functions.geometry import PLANE_RADIUS_M, Segment, clamp

CELL_KEY = ["cell_x", "cell_y"]

# Pads cell coverage so that floating-point error cannot cause a join to miss a cell.
EPSILON_M = 1e-6

_Z_ORDER_BITS = 16


def cell_index(coordinate: Column, cell_size: Column | float) -> Column:
    """Return the cell index along one axis, clamping out-of-bounds coordinates to edge cells."""
    return floor(clamp(coordinate, -PLANE_RADIUS_M, PLANE_RADIUS_M) / cell_size).cast(
        "int"
    )


def with_cell(
    points: DataFrame, cell_size: Column | float, x: str = "x", y: str = "y"
) -> DataFrame:
    return points.withColumns(
        {
            "cell_x": cell_index(col(x), cell_size),
            "cell_y": cell_index(col(y), cell_size),
        }
    )


def explode_nearby_cells(
    points: DataFrame, cell_size: Column | float, radius: Column | float
) -> DataFrame:
    """Explode each point into one row per cell in the square extending `radius` on each side."""
    for axis in ("x", "y"):
        low = cell_index(col(axis) - radius, cell_size)
        high = cell_index(col(axis) + radius, cell_size)
        points = points.withColumn(f"cell_{axis}", explode(sequence(low, high)))
    return points


def explode_segment_bands(
    segments: DataFrame, cell_size: Column | float, margin: float = EPSILON_M
) -> DataFrame:
    """Explode each segment into one row per `cell_y` band, with its `first_cell` and `last_cell`.

    Segments are clipped to each band, so the cell count of a long diagonal scales with its length
    rather than the area of its bounding box.
    """
    x1, y1, x2, y2 = Segment.of_row()

    def interpolate_x(y: Column, fraction_if_horizontal: float) -> Column:
        fraction = coalesce(try_divide(y - y1, y2 - y1), lit(fraction_if_horizontal))
        return (
            when(fraction <= 0, x1)
            .when(fraction >= 1, x2)
            .otherwise(x1 + fraction * (x2 - x1))
        )

    bands = sequence(cell_index(y1, cell_size), cell_index(y2, cell_size))
    y_min = col("cell_y") * cell_size
    y_max = (col("cell_y") + 1) * cell_size
    clipped = segments.withColumn("cell_y", explode(bands)).withColumns(
        {"x_low": interpolate_x(y_min, 0.0), "x_high": interpolate_x(y_max, 1.0)}
    )
    x_min = least("x_low", "x_high") - margin
    x_max = greatest("x_low", "x_high") + margin
    # A band excludes its upper boundary, so `x_max` is exclusive if the segment reaches it there.
    is_right_open = (greatest(y1, y2) >= y_max) & (col("x_high") > col("x_low"))
    last_cell = when(is_right_open, -cell_index(-x_max, cell_size) - 1).otherwise(
        cell_index(x_max, cell_size)
    )
    return clipped.withColumns(
        {"first_cell": cell_index(x_min, cell_size), "last_cell": last_cell}
    ).drop("x_low", "x_high")


def explode_segment_cells(
    segments: DataFrame, cell_size: Column | float, margin: float = EPSILON_M
) -> DataFrame:
    """Explode each segment into one row per cell it intersects."""
    cells = explode(sequence("first_cell", "last_cell"))
    segment_cells = explode_segment_bands(segments, cell_size, margin).withColumn(
        "cell_x", cells
    )
    return segment_cells.drop("first_cell", "last_cell")


def with_z_order(points: DataFrame) -> DataFrame:
    """Replace `x, y` with `curve`, a Z-order index that approximately preserves locality."""
    bit_exprs = (
        f"shiftleft(bigint(getbit({axis} + {2 ** (_Z_ORDER_BITS - 1)}, {bit})), {2 * bit + axis_index})"
        for axis_index, axis in enumerate(CELL_KEY)
        for bit in range(_Z_ORDER_BITS)
    )
    cells = with_cell(points, 4 * PLANE_RADIUS_M / 2**_Z_ORDER_BITS)
    return cells.selectExpr("*", " | ".join(bit_exprs) + " AS curve").drop(
        "x", "y", *CELL_KEY
    )
