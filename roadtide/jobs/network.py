"""Jobs that build and validate the road network."""

from pyspark.sql import DataFrame, SparkSession

from roadtide.operators import network, quality, roads, snapping
from roadtide.plans.extract import JunctionStages
from roadtide.plans.study import Study
from roadtide.runtime import run_concurrently


def projected_road_points(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Decode the binary road geometry and project every point from degrees to metres."""
    return roads.projected_points(
        Study(spark, input_dir, **options).network.loaded_lines
    )


def build_roads(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write the projected lines that intersect the country, with speed and travel time in hours.

    All other lines are quarantined. The job fails on duplicate road ids.
    """
    stages = Study(spark, input_dir, **options).network
    roads_df, _ = run_concurrently(
        spark,
        lambda: quality.require_unique_key(stages.roads, "id"),
        lambda: stages.road_rejects,
    )
    return roads_df.drop("xs", "ys")


def road_rejects(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Write every rejected road line with its rejection reason and raw bytes."""
    rejected_df = Study(spark, input_dir, **options).network.road_rejects
    return rejected_df.select("ogc_fid", "osm_id", "highway", "reason")


def border_roads(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find roads that touch or cross the boundary of the country, its lakes or its islands."""
    study = Study(spark, input_dir, **options)
    return roads.border_roads(study.network.projected_lines, study.country.outline)


def close_endpoint_pairs(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """List all pairs of road endpoints within the snapping tolerance of 150 metres."""
    return snapping.close_pairs(
        network.road_endpoints(Study(spark, input_dir, **options).network.roads)
    )


def build_road_topology(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Build a routable graph by transitively snapping endpoints within 150 metres into vertices.

    Writes the vertices, and the roads with their source and target vertex.
    """
    study = Study(spark, input_dir, **options)
    topology_df = study.network.topology.select("id", "source", "target")
    saved_df = study.warehouse.save(
        "routable_roads", study.network.roads.join(topology_df, "id")
    )
    return saved_df.select("id", "source", "target", "travel_cost")


def network_vertices(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Summarize each vertex, and warn where transitive snapping has merged distant endpoints."""
    stages = Study(spark, input_dir, **options).network
    return network.describe_vertices(
        stages.roads, stages.junction_cells, stages.vertices, stages.links
    )


def undirected_edges(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """List the bidirectional edges used for routing, keeping the fastest of any parallel roads."""
    return network.bidirectional_edges(Study(spark, input_dir, **options).network.links)


def dead_end_gaps(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find dead ends that nearly touch another road, which suggests a missing junction."""
    stages = Study(spark, input_dir, **options).network
    return network.dead_end_gaps(stages.vertices, stages.roads)


def network_components(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Find the connected components of the network. No route exists between components."""
    stages = Study(spark, input_dir, **options).network
    return network.components(stages.vertices, stages.links)


def road_chains(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Contract junction-free chains of roads into single edges, and write their roads in order."""
    study = Study(spark, input_dir, **options)
    stages = study.network
    chains_df = network.chain_roads(stages.topology, stages.vertices)
    return network.describe_chains(
        study.warehouse.save("chain_roads", chains_df), stages.roads
    )


def split_roads_at_junctions(
    spark: SparkSession, input_dir: str, **options
) -> DataFrame:
    """Split the extract's roads at every shared node, connecting side roads at interior nodes."""
    study = Study(spark, input_dir, **options)
    split_roads_df = JunctionStages(study.network.extract, study.country).road_pieces
    return split_roads_df.drop("estimated_speed", "xs", "ys")
