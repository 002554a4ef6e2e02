"""Road network topology: vertices, links, connected components and chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    least,
    lit,
    struct,
)

from roadtide.functions import hull
from roadtide.operators import grid, snapping
from roadtide.operators.graphs import connected_components, follow_pointers
from roadtide.operators.nearest import nearest_road
from roadtide.operators.numbering import number_rows
from roadtide.runtime import broadcast_if_small, materialize

# Endpoints of a high-degree vertex are reduced to convex hulls in groups of about this size.
ENDS_PER_HULL = 10_000


def road_endpoints(roads: DataFrame) -> DataFrame:
    """Return `road, end_no, x, y` for the first (0) and last (1) point of each road."""
    return roads.selectExpr(
        "id AS road",
        "stack(2, 0, xs[0], ys[0], 1, element_at(xs, -1), element_at(ys, -1)) AS (end_no, x, y)",
    )


def number_junctions(junction_cells: DataFrame) -> DataFrame:
    """Assign one `vertex` per junction, ordered by and located at its first endpoint."""
    junctions = junction_cells.groupBy("junction").agg(
        F.min("first").alias("first"), F.sum("ends").alias("degree")
    )
    junctions = junctions.select("junction", "first.*", "degree")
    vertices = number_rows(junctions, "vertex", ["road", "end_no"])
    return vertices.selectExpr(
        "vertex", "x", "y", "degree", "road AS first_road", "junction"
    )


def build_topology(
    roads: DataFrame, junction_cells: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Return `id, source, target, travel_cost` and the start point `x, y` for each road.

    Line geometry is dropped first, so the joins shuffle only a few values per road.
    """
    cell_vertices = materialize(
        junction_cells.join(vertices, "junction").select("cell", "vertex")
    )
    topology = roads.selectExpr(
        "id",
        "travel_cost",
        "xs[0] AS x",
        "ys[0] AS y",
        "element_at(xs, -1) AS last_x",
        "element_at(ys, -1) AS last_y",
    )
    for vertex_col, x, y in (("source", "x", "y"), ("target", "last_x", "last_y")):
        topology = topology.withColumn("cell", snapping.cell_id(col(x), col(y)))
        topology = topology.join(
            broadcast_if_small(cell_vertices.toDF("cell", vertex_col)), "cell"
        )
    return topology.select("id", "source", "target", "travel_cost", "x", "y")


def fastest_links(topology: DataFrame) -> DataFrame:
    """Return the fastest road for each vertex pair `a <= b`, breaking ties by lowest id."""
    pairs = topology.groupBy(
        least("source", "target").alias("a"), greatest("source", "target").alias("b")
    )
    fastest = F.min(struct("travel_cost", "id", "x", "y")).alias("fastest")
    links = pairs.agg(fastest, count("*").alias("n_roads"))
    return grid.with_z_order(links.select("a", "b", "fastest.*", "n_roads"))


def bidirectional_edges(links: DataFrame) -> DataFrame:
    return links.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (from_vertex, to_vertex)",
        "id AS road_id",
        "travel_cost",
        "n_roads",
    )


def _vertex_spreads(
    endpoints: DataFrame, junction_cells: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Compute `spread_m` for vertices whose endpoints may differ, using hulls of bounded groups."""
    cell = snapping.cell_id(col("x"), col("y"))
    cell_vertices = materialize(
        junction_cells.join(vertices, "junction").select("cell", "vertex", "degree")
    )
    points = (
        endpoints.select("x", "y")
        .distinct()
        .withColumn("cell", cell)
        .join(broadcast_if_small(cell_vertices), "cell")
    )
    salt = expr(f"pmod(xxhash64(x, y), ceil(degree / {ENDS_PER_HULL}))")
    groups = points.groupBy("vertex", "degree", salt.alias("share"))
    groups = groups.agg(collect_list(array("x", "y")).alias("points"))
    candidates = groups.filter(f"size(points) > 1 OR degree > {ENDS_PER_HULL}")
    partial_hulls = candidates.select(
        "vertex", hull.convex_hull(col("points")).alias("corners")
    )
    hull_points = partial_hulls.groupBy("vertex").agg(
        flatten(collect_list("corners")).alias("corners")
    )
    return hull_points.select("vertex", hull.diameter(col("corners")).alias("spread_m"))


def describe_vertices(
    roads: DataFrame, junction_cells: DataFrame, vertices: DataFrame, links: DataFrame
) -> DataFrame:
    """Add neighbour counts and flag vertices where transitive snapping merged distant endpoints."""
    neighbour_counts = (
        bidirectional_edges(links).groupBy(col("from_vertex").alias("vertex")).count()
    )
    spreads = _vertex_spreads(road_endpoints(roads), junction_cells, vertices)
    vertex_stats = vertices.join(neighbour_counts, "vertex", "left").join(
        spreads, "vertex", "left"
    )
    return vertex_stats.fillna(0, ["count", "spread_m"]).selectExpr(
        "vertex",
        "x",
        "y",
        "degree",
        "count AS neighbours",
        "spread_m",
        f"spread_m > {2 * snapping.SNAP_DISTANCE_M}D AS too_wide",
    )


def dead_end_gaps(vertices: DataFrame, roads: DataFrame) -> DataFrame:
    """Find dead ends within snapping distance of another road's geometry."""
    dead_ends = vertices.filter("degree = 1")
    nearest_roads = nearest_road(
        dead_ends, roads, snapping.SNAP_DISTANCE_M, other_than="first_road"
    )
    return dead_ends.join(nearest_roads, ["x", "y", "first_road"]).selectExpr(
        "vertex",
        "first_road AS road_id",
        "x",
        "y",
        "road_id AS near_road_id",
        "distance_m AS gap_m",
    )


def components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Label each vertex with its connected component, identified by the lowest vertex id."""
    membership = connected_components(links).toDF("vertex", "piece")
    component_stats = membership.join(vertices, "vertex").groupBy("piece")
    component_stats = materialize(
        component_stats.agg(
            F.min("vertex").alias("component"),
            count("*").alias("n_vertices"),
            expr("sum(degree) div 2").alias("n_roads"),
        )
    )
    largest_component = component_stats.selectExpr(
        "min_by(component, struct(-n_vertices, component))"
    ).first()[0]
    labelled = membership.join(broadcast_if_small(component_stats), "piece").drop(
        "piece"
    )
    return labelled.withColumn("is_main", col("component") == lit(largest_component))


def chain_roads(topology: DataFrame, vertices: DataFrame) -> DataFrame:
    """Assign each road to a chain, returning `chain_id, seq, id, node, next_node, is_ring`.

    A chain is a path through degree-2 vertices. An open chain starts at its lower-numbered end
    vertex, and a closed ring starts at the source of the road with the lowest id.
    """
    edges = topology.selectExpr(
        "id",
        "stack(2, false, source, target, true, target, source) AS (back, node, next_node)",
    )
    through_flags = broadcast_if_small(
        vertices.selectExpr("vertex AS node", "degree = 2 AS through")
    )
    edges = materialize(
        edges.join(through_flags, "node").withColumn("drive", struct("id", "back"))
    )
    edge_pairs = edges.filter("through").groupBy("node")
    edge_pairs = materialize(
        edge_pairs.agg(F.min("drive").alias("a"), F.max("drive").alias("b"))
    )

    membership = connected_components(
        edge_pairs.selectExpr("a.id AS a", "b.id AS b")
    ).toDF("id", "chain")
    chains = edges.join(broadcast_if_small(membership), "id", "left").groupBy(
        coalesce("chain", "id")
    )
    heads = chains.agg(
        F.min("id").alias("chain_id"),
        expr("min_by(drive, struct(through, if(through, 0, node), drive))").alias(
            "start"
        ),
        F.min("through").alias("is_ring"),
    )
    heads = materialize(heads.select("chain_id", "start", "is_ring"))

    # A degree-2 vertex has two outgoing edges. Each is the successor of the other's reverse.
    successors = edge_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (against, next)"
    ).selectExpr(
        "named_struct('id', against.id, 'back', NOT against.back) AS node", "next"
    )
    ring_starts = heads.filter("is_ring").selectExpr("start AS next")
    visited = follow_pointers(
        heads, successors.join(broadcast_if_small(ring_starts), "next", "anti")
    )
    ordered = visited.withColumnRenamed("node", "drive").join(
        broadcast_if_small(heads), "start"
    )
    return ordered.join(edges, "drive").selectExpr(
        "chain_id", "position + 1 AS seq", "id", "node", "next_node", "is_ring"
    )


def describe_chains(chained_roads: DataFrame, roads: DataFrame) -> DataFrame:
    chains = chained_roads.join(
        roads.select("id", "length_m", "travel_cost"), "id"
    ).groupBy("chain_id")
    return chains.agg(
        expr("min_by(if(is_ring, NULL, node), seq)").alias("vertex_a"),
        expr("max_by(if(is_ring, NULL, next_node), seq)").alias("vertex_b"),
        count("*").alias("n_roads"),
        F.sum("length_m").alias("length_m"),
        F.sum("travel_cost").alias("travel_cost"),
    )
