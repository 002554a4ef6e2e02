"""Build a routable network by splitting ways at shared nodes, including interior nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

from roadtide.functions import lines
from roadtide.runtime import broadcast_if_small


def with_nodes(roads: DataFrame, ways: DataFrame) -> DataFrame:
    """Add node ids, drop consecutive duplicates and keep roads with at least two nodes."""
    roads_with_nodes = roads.join(ways.selectExpr("ogc_fid AS id", "nodes"), "id")
    first_indices_expr = "filter(sequence(0, size(nodes) - 1), i -> NOT get(nodes, i) <=> get(nodes, i - 1))"
    dedup_exprs = (
        f"transform(firsts, i -> {name}[i]) AS {name}" for name in ("nodes", "xs", "ys")
    )
    roads_with_nodes = roads_with_nodes.withColumn(
        "firsts", expr(first_indices_expr)
    ).filter("size(firsts) > 1")
    return roads_with_nodes.selectExpr(
        "id", "osm_id", "highway", "estimated_speed", *dedup_exprs
    )


def _explode_nodes(roads: DataFrame) -> DataFrame:
    return roads.selectExpr("*", "posexplode(nodes) AS (at, node)").selectExpr(
        "id",
        "at",
        "node",
        "xs[at] AS x",
        "ys[at] AS y",
        "at IN (0, size(nodes) - 1) AS is_end",
    )


def find_junctions(roads: DataFrame) -> DataFrame:
    """Return `node, x, y` for nodes that are way endpoints or occur more than once."""
    by_node = _explode_nodes(roads).groupBy("node", "x", "y")
    flagged = by_node.agg(expr("count(*) > 1 OR any(is_end)").alias("is_junction"))
    return flagged.filter("is_junction").drop("is_junction")


def pieces(roads: DataFrame, junction_nodes: DataFrame) -> DataFrame:
    """Split ways at junctions into roads, each with its geometry and travel time in hours."""
    split_points = (
        _explode_nodes(roads)
        .join(broadcast_if_small(junction_nodes), "node", "semi")
        .groupBy("id")
    )
    sections = roads.join(
        split_points.agg(sort_array(collect_list("at")).alias("cuts")), "id"
    )
    sections = sections.selectExpr(
        "*", "explode(sequence(1, size(cuts) - 1)) AS piece_no"
    )
    sections = sections.selectExpr(
        "*", "cuts[piece_no - 1] AS first", "cuts[piece_no] AS last"
    ).selectExpr(
        "osm_id",
        "piece_no",
        "highway",
        "nodes[first] AS source",
        "nodes[last] AS target",
        "last - first + 1 AS n_points",
        "estimated_speed",
        *(
            f"slice({name}, first + 1, last - first + 1) AS {name}"
            for name in ("xs", "ys")
        ),
    )
    with_length = sections.withColumn("length_m", lines.length())
    return with_length.selectExpr("*", "length_m / estimated_speed AS travel_cost")
