"""Snap nearby road endpoints into junctions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, expr, floor, struct, when

from roadtide.functions import geometry
from roadtide.operators import grid
from roadtide.operators.graphs import connected_components
from roadtide.runtime import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    repartition_for_fanout,
)

SNAP_DISTANCE_M = 150.0

# Sized so that points in the same cell always snap together, and matches are at most two cells away.
CELL_M = SNAP_DISTANCE_M * 2 / 3
# Neighbouring cells are joined on 8x8 blocks, which bounds the number of pairs per join key.
BLOCK_M = 8 * CELL_M
# Maximum number of endpoint pairs for which two cells are compared by brute force.
MAX_COMPARISONS = 1_000
# Each subdivision divides the cell width by 4, so at this depth it is below coordinate precision.
# Any pairs still unresolved fall back to comparing their distinct points.
MAX_DEPTH = 20
# Target number of endpoints per shard when salting dense cells for pair generation.
ENDS_PER_SHARD = 500

_BOX_COLUMNS = ("west", "east", "south", "north", "x", "y", "ends")


def cell_id(x: Column, y: Column) -> Column:
    """Encode the snapping cell that contains a point as a single bigint."""
    return grid.cell_index(x, CELL_M).cast("bigint") * 2**32 + grid.cell_index(
        y, CELL_M
    )


def _bounding_boxes(grouped_endpoints: GroupedData) -> DataFrame:
    """Compute each group's bounding box, count and representative point `x, y` (its first endpoint)."""
    boxes = grouped_endpoints.agg(
        F.min("x").alias("west"),
        F.max("x").alias("east"),
        F.min("y").alias("south"),
        F.max("y").alias("north"),
        F.min(struct("road", "end_no", "x", "y")).alias("first"),
        count("*").alias("ends"),
    )
    return boxes.select("*", "first.x", "first.y")


def _alias_box_columns(side: str) -> list[str]:
    return [f"{column} AS {column}_{side}" for column in _BOX_COLUMNS]


def _compare_boxes(pairs: DataFrame) -> DataFrame:
    """Prune pairs whose bounding boxes are too far apart to snap, and classify the rest in `verdict`."""
    box_distance = geometry.norm(
        expr("greatest(west_a - east_b, west_b - east_a, 0D)"),
        expr("greatest(south_a - north_b, south_b - north_a, 0D)"),
    )
    is_linked = geometry.distance("x_a", "y_a", "x_b", "y_b") <= SNAP_DISTANCE_M
    is_sparse = col("ends_a") <= MAX_COMPARISONS / col("ends_b")
    verdict = (
        when(is_linked, "linked").when(is_sparse, "compare").otherwise("subdivide")
    )
    candidates = pairs.filter(box_distance <= SNAP_DISTANCE_M)
    return candidates.select("a", "b", "square_a", "square_b", verdict.alias("verdict"))


def _subcell_id(depth: int) -> Column:
    """Return the ID of the subcell that contains an endpoint at the given subdivision depth."""
    width = CELL_M / 4**depth
    return array(*(floor(col(axis) / width) if depth else expr("0L") for axis in "xy"))


def _filter_ends_by_pairs(pairs: DataFrame, endpoints: DataFrame) -> DataFrame:
    return endpoints.join(
        broadcast_if_small(pairs.selectExpr("explode(array(a, b)) AS cell")),
        "cell",
        "semi",
    )


def _compare_ends(pairs: DataFrame, endpoints: DataFrame, depth: int) -> DataFrame:
    """Compare all endpoints of sparse subcell pairs and keep the matches within snapping distance."""
    candidates = _filter_ends_by_pairs(pairs, endpoints).select(
        "cell", _subcell_id(depth), "x", "y"
    )
    for side in "ab":
        side_endpoints = candidates.toDF(
            side, f"square_{side}", f"x_{side}", f"y_{side}"
        )
        pairs = pairs.join(side_endpoints.hint("merge"), [side, f"square_{side}"])
    return pairs.filter(
        geometry.distance("x_a", "y_a", "x_b", "y_b") <= SNAP_DISTANCE_M
    )


def _subdivide(pairs: DataFrame, endpoints: DataFrame, depth: int) -> DataFrame:
    """Split dense pairs into subcell pairs at the next depth, skipping cells already linked."""
    dense_pairs = pairs.filter("verdict = 'subdivide'")
    subcells = _filter_ends_by_pairs(dense_pairs, endpoints).groupBy(
        "cell", _subcell_id(depth).alias("whole"), _subcell_id(depth + 1).alias("part")
    )
    subcells = materialize(_bounding_boxes(subcells))
    dense_pairs = dense_pairs.join(
        pairs.filter("verdict = 'linked'"), ["a", "b"], "anti"
    )
    for side in "ab":
        children = subcells.selectExpr(
            f"cell AS {side}",
            "whole",
            f"part AS square_{side}",
            *_alias_box_columns(side),
        )
        dense_pairs = dense_pairs.withColumnRenamed(f"square_{side}", "whole")
        dense_pairs = dense_pairs.join(
            broadcast_if_small(children), [side, "whole"]
        ).drop("whole")
    return _compare_boxes(dense_pairs)


def _linked_cells(cells: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the cell pairs `a, b` that have a pair of endpoints within snapping distance.

    Bounding boxes and representative points resolve nearly all pairs in the first pass. Remaining
    pairs are compared by brute force if sparse, or subdivided and reclassified if dense.
    """
    home = grid.with_cell(cells, BLOCK_M).selectExpr(
        "cell AS a", *_alias_box_columns("a"), *grid.CELL_KEY
    )
    nearby = grid.explode_nearby_cells(cells, BLOCK_M, 3 * CELL_M)
    nearby = nearby.selectExpr("cell AS b", *_alias_box_columns("b"), *grid.CELL_KEY)
    pairs = nearby.join(broadcast_if_small(home), grid.CELL_KEY).filter("a < b")
    pairs = _compare_boxes(
        pairs.withColumns({"square_a": _subcell_id(0), "square_b": _subcell_id(0)})
    )

    links = []
    for depth in range(MAX_DEPTH):
        pairs, dense_count = materialize_counted(pairs, col("verdict") == "subdivide")
        matches = _compare_ends(pairs.filter("verdict = 'compare'"), endpoints, depth)
        links += [pairs.filter("verdict = 'linked'"), matches]
        if not dense_count:
            break
        pairs = _subdivide(pairs, endpoints, depth)
    else:
        links.append(
            _compare_ends(
                pairs, endpoints.select("cell", "x", "y").distinct(), MAX_DEPTH
            )
        )
    return reduce(DataFrame.union, (df.select("a", "b") for df in links))


def junction_cells(endpoints: DataFrame) -> DataFrame:
    """Cluster endpoints `road, end_no, x, y` by single linkage at the snapping distance.

    Returns one row per non-empty `cell` with its `junction`, endpoint count `ends` and `first`
    endpoint. Endpoints are aggregated by cell before any shuffle, so a hotspot collapses to one row.
    """
    endpoints = endpoints.withColumn("cell", cell_id(col("x"), col("y")))
    cells = materialize(_bounding_boxes(endpoints.groupBy("cell")))
    components = connected_components(_linked_cells(cells, endpoints)).toDF(
        "cell", "junction"
    )
    return cells.join(broadcast_if_small(components), "cell", "left").selectExpr(
        "cell", "coalesce(junction, cell) AS junction", "ends", "first"
    )


def close_pairs(endpoints: DataFrame) -> DataFrame:
    """Return every unordered pair of endpoints within snapping distance.

    The join is salted to mitigate skew: one side of a dense cell is hashed into shards and the
    other is replicated to every shard, which spreads the cell's pairs across tasks.
    """
    cell_size = 2 * SNAP_DISTANCE_M
    radius = SNAP_DISTANCE_M + grid.EPSILON_M
    home = grid.with_cell(endpoints, cell_size)
    nearby = grid.explode_nearby_cells(endpoints, cell_size, radius)
    shard_counts = home.groupBy(grid.CELL_KEY).agg(
        ceil(count("*") / ENDS_PER_SHARD).alias("shards")
    )
    dense_cells = broadcast_if_small(materialize(shard_counts.filter("shards > 1")))
    join_keys = [*grid.CELL_KEY, "shard"]

    def salt_join_side(df: DataFrame, side: str, shard_expr: str) -> DataFrame:
        df = df.join(dense_cells, grid.CELL_KEY, "left").fillna(1, "shards")
        aliases = (f"{column} AS {column}_{side}" for column in ("road", "x", "y"))
        df = df.selectExpr(
            *grid.CELL_KEY, f"{shard_expr} AS shard", f"end_no AS end_{side}", *aliases
        )
        return repartition_for_fanout(df, *join_keys)

    left = salt_join_side(home, "a", "pmod(xxhash64(road, end_no), shards)")
    right = salt_join_side(nearby, "b", "explode(sequence(0L, shards - 1))")
    pairs = left.join(right.hint("merge"), join_keys)
    pairs = pairs.filter("road_a < road_b OR (road_a = road_b AND end_a < end_b)")
    distance = geometry.distance("x_a", "y_a", "x_b", "y_b").alias("distance_m")
    pair_distances = pairs.select("road_a", "end_a", "road_b", "end_b", distance)
    return pair_distances.filter(col("distance_m") <= SNAP_DISTANCE_M)
