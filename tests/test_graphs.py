import math
import random
from itertools import combinations

import pytest

from roadtide.operators import graphs, network, snapping
from roadtide.operators.numbering import number_rows
from roadtide.runtime import materialize
from tests import plain
from tests.comparing import collect_sorted_tuples


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_of_long_paths_star_and_cycles(spark, links_per_task):
    random_nodes = random.Random(1).sample(range(-(10**15), 10**15), 400)
    edges = [*zip(random_nodes, random_nodes[1:]), *((n, n + 1) for n in range(300))]
    edges += [(1000, n) for n in range(1001, 1400)] + [
        (2000, 2000),
        (3000, 3001),
        (3001, 3000),
    ]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    actual = graphs.connected_components(edges_df, links_per_task).collect()
    assert plain.grouped_by_label(actual) == plain.groups(edges)
    assert len(actual) == len({node for edge in edges for node in edge})


def test_follow_pointers_returns_merging_paths_and_ignores_unreachable_cycle(spark):
    pointers = [*((n, n + 1) for n in range(8)), (50, 4), (70, 71), (71, 70)]
    starts_df = spark.createDataFrame([(0,), (50,), (99,)], "start bigint")
    actual_df = graphs.follow_pointers(
        starts_df, spark.createDataFrame(pointers, "node bigint, next bigint")
    )
    paths = {0: range(9), 50: [50, *range(4, 9)], 99: [99]}
    assert sorted(actual_df.collect()) == sorted(
        (start, node, position)
        for start, path in paths.items()
        for position, node in enumerate(path)
    )


def test_number_rows_handles_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "if(id < 2000, 'hot', string(id)) AS key", "-id AS value"
    )
    actual = number_rows(df, "n", ["value"], within=["key"]).collect()
    assert len(actual) == 3000
    for key, value, row_number, group_size in actual:
        assert (row_number, group_size) == (
            (2000 + value, 2000) if key == "hot" else (1, 1)
        )


@pytest.fixture(scope="module")
def crowded_ends():
    """Return road endpoints and the pairs of them that are within 150 m.

    Includes scattered points, a chain, near misses, coincident points, and dense clusters just
    inside and just outside the snapping tolerance.
    """
    rng = random.Random(2)
    points = [(rng.uniform(-2000, 2000), rng.uniform(-2000, 2000)) for _ in range(500)]
    points += [(10_000.0 + 140 * n, 0.0) for n in range(6)]
    points += [(20_000.0, 0.0), (20_150.0, 0.0), (20_300.5, 0.0)] + [
        (30_000.0, 0.0)
    ] * 600
    for start, gap in ((40_000, 149.99), (50_000, 150.01)):
        for shift in (0, gap / math.sqrt(2)):
            offsets = (rng.uniform(1, 90) for _ in range(150))
            points += [(start + t + shift, 91 - t + shift) for t in offsets]
    rng.shuffle(points)
    endpoints = {divmod(index, 2): point for index, point in enumerate(points)}
    close_pairs = {
        (a, b)
        for a, b in combinations(endpoints, 2)
        if math.dist(endpoints[a], endpoints[b]) <= 150
    }
    return endpoints, close_pairs


def make_endpoints_df(spark, endpoints):
    rows = [(*key, *point) for key, point in endpoints.items()]
    return materialize(
        spark.createDataFrame(rows, "road bigint, end_no int, x double, y double")
    )


def test_junctions_match_connected_components_of_close_endpoints(spark, crowded_ends):
    endpoints, close_pairs = crowded_ends
    endpoints_df = make_endpoints_df(spark, endpoints)
    indexed_df = endpoints_df.withColumn(
        "cell", snapping.cell_id(endpoints_df.x, endpoints_df.y)
    )
    actual = indexed_df.join(snapping.junction_cells(endpoints_df), "cell").collect()
    junctions = plain.grouped_by_label(
        ((row.road, row.end_no), row.junction) for row in actual
    )
    assert junctions == plain.groups([*close_pairs, *zip(endpoints, endpoints)])


def test_close_pairs_are_returned_exactly_once_including_sharded_cells(
    spark, crowded_ends
):
    endpoints, close_pairs = crowded_ends
    actual = (
        snapping.close_pairs(make_endpoints_df(spark, endpoints))
        .drop("distance_m")
        .toArrow()
    )
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        (*a, *b) for a, b in close_pairs
    )


def test_chains_are_ordered_and_rings_have_no_endpoints(spark):
    path = [(5, 2, 1), (3, 2, 3), (4, 4, 3)]
    attached_cycle = [(6, 4, 5), (7, 5, 4)]
    ring = [(12, 7, 8), (10, 9, 8), (11, 9, 7)]
    self_loop = [(20, 30, 30)]
    roads_df = spark.createDataFrame(
        path + attached_cycle + ring + self_loop, "id long, source long, target long"
    )
    endpoints_df = roads_df.selectExpr("explode(array(source, target)) AS vertex")
    vertices_df = materialize(
        endpoints_df.groupBy("vertex").count().toDF("vertex", "degree")
    )
    chained_df = materialize(network.chain_roads(roads_df, vertices_df))
    ordered_ids = [row.id for row in chained_df.orderBy("chain_id", "seq").collect()]
    assert ordered_ids == [5, 3, 4, 6, 7, 10, 12, 11, 20]
    measures_df = roads_df.selectExpr("id", "1D AS length_m", "1D AS travel_cost")
    summary_df = network.describe_chains(chained_df, measures_df)
    assert set(
        collect_sorted_tuples(
            summary_df.select("chain_id", "vertex_a", "vertex_b", "n_roads")
        )
    ) == {
        (3, 1, 4, 3),
        (6, 4, 4, 2),
        (10, None, None, 3),
        (20, None, None, 1),
    }
