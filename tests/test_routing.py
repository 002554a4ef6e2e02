"""Routing on a grid graph with many equal-cost paths gives the same results for any tiling."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from roadtide import runtime
from roadtide.operators import routing, tile_search
from roadtide.runtime import materialize
from tests import plain

SIDE = 7
LATTICE = range(SIDE * SIDE)
ISLAND, LONE = (100, 101), 200
VERTICES = [*LATTICE, *ISLAND, LONE]
DESTINATIONS = [0, 24, 45, ISLAND[0], LONE]


def make_links() -> list[tuple]:
    rng = random.Random(5)
    pairs = [(v, v + 1) for v in LATTICE if v % SIDE < SIDE - 1]
    pairs += [(v, v + SIDE) for v in LATTICE[:-SIDE]]
    edges = [(*pair, rng.choice([1.0, 1.0, 2.0])) for pair in sorted(pairs)]
    edges += [(0, 2, 2.0), (0, 1, 1.0), (3, 45, 6.0), (10, 11, 0.0), (*ISLAND, 0.5)]
    edges += [(LONE, LONE, 0.0), (24, 24, 0.25)]
    road_ids = rng.sample(range(2**40), len(edges))
    return [(a, b, road_id, cost) for road_id, (a, b, cost) in zip(road_ids, edges)]


LINKS = make_links()
EXPECTED_PATHS = {origin: plain.fastest_paths(LINKS, origin) for origin in VERTICES}


@pytest.fixture(
    scope="module", params=[(1000, 100), (12, 3)], ids=["few tiles", "tiled overlay"]
)
def network(spark, request):
    rows = [(*link, curve) for curve, link in enumerate(LINKS)]
    links = spark.createDataFrame(
        rows, "a long, b long, id long, travel_cost double, curve long"
    )
    links_per_tile, factor = request.param
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(routing, "OVERLAY_TILE_FACTOR", factor)
        network = routing.TiledNetwork(materialize(links), len(rows), links_per_tile)
    assert network.tiles.border_count and bool(network.overlay.border_count) == (
        factor == 3
    )
    return network


@pytest.fixture(scope="module")
def trips(spark):
    pairs = [*product(VERTICES, DESTINATIONS), (5, 0), (None, 0), (5, None)]
    return materialize(spark.createDataFrame(pairs, "origin long, destination long"))


def test_travel_hours(network, trips):
    assert sorted(network.travel_hours(trips).collect()) == [
        (a, b, EXPECTED_PATHS[a][b][0])
        for a, b in product(VERTICES, DESTINATIONS)
        if b in EXPECTED_PATHS[a]
    ]


def test_travel_hours_with_one_origin_per_destination(spark, network):
    pairs = sorted({(origin, (origin * 5 + 3) % len(LATTICE)) for origin in LATTICE})
    trips = spark.createDataFrame(pairs, "origin long, destination long")
    actual = network.travel_hours(trips).collect()
    assert sorted(actual) == [(a, b, EXPECTED_PATHS[a][b][0]) for a, b in pairs]


def test_travel_hours_is_empty_for_empty_input(network, trips):
    assert network.travel_hours(trips.limit(0)).collect() == []


def test_search_stops_early_only_for_roots_with_targets():
    road_ids = np.arange(1000)
    links = {"a": road_ids, "b": road_ids + 1, "id": road_ids, "curve": road_ids}
    links |= {"travel_cost": np.ones(1000), "hops": np.ones(1000, np.int64)}
    endpoints = {"root": [0, 0, 0, 1], "vertex": [0, 3, 40, 0]}
    endpoints |= {"hours": [0.0, None, None, 0.0], "tie": [0, None, None, 0]}
    tile = tile_search.Tile(pa.table(links), tile_search.SearchConfig())
    search = tile_search.Search(tile, pa.table(endpoints))
    assert search.describe(search.asked)["hours"].tolist() == [3, 40]
    reached_with_targets, reached_without_targets = (
        np.isfinite(search.labels).reshape(2, -1).sum(axis=1)
    )
    assert reached_with_targets < 60 and reached_without_targets == 1001


def test_fastest_paths_breaks_ties_by_hop_count_then_road_id(network, trips):
    assert sorted(network.fastest_paths(trips).collect()) == [
        (a, b, EXPECTED_PATHS[a][b][0], *EXPECTED_PATHS[a][b][2:])
        for a, b in product(VERTICES, DESTINATIONS)
        if b in EXPECTED_PATHS[a] and a != b
    ]


def test_nearest_source_prefers_the_lowest_rank(spark, network):
    sources = [(0, 4), (48, 2), (48, 3), (6, 1)]
    targets = spark.createDataFrame([(v,) for v in VERTICES], "vertex long")
    actual = network.nearest_source(
        spark.createDataFrame(sources, "vertex long, rank long"), targets
    )
    assert sorted(actual.collect()) == [
        (v, *min((EXPECTED_PATHS[v][source][0], rank) for source, rank in sources))
        for v in LATTICE
    ]


def test_totals_count_each_vertex_once_and_exclude_the_limit(spark, network):
    origins = spark.createDataFrame([(v,) for v in DESTINATIONS], "vertex long")
    weights = spark.createDataFrame(
        [(v, v + 1) for v in VERTICES], "vertex long, weight long"
    )
    assert sorted(network.totals_within(origins, weights, 4.0).collect()) == [
        (
            origin,
            sum(v + 1 for v, path in EXPECTED_PATHS[origin].items() if path[0] < 4),
        )
        for origin in DESTINATIONS
    ]


@pytest.fixture(scope="module")
def two_hubs(spark):
    """Build hubs 1 and 2, with leaves 100-199 and 300-399 and shared neighbors 200-299."""
    links = spark.range(400).selectExpr(
        "1 + id div 200 AS a",
        "if(id < 200, id + 100, id) AS b",
        "id",
        "1D AS travel_cost",
        "id AS curve",
    )
    return routing.TiledNetwork(materialize(links), 400)


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of each intermediate table that routing materializes."""
    row_counts = []

    def materialize_and_count(df):
        table = materialize(df)
        row_counts.append(table.count())
        return table

    for module in (runtime, routing):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


def test_travel_hours_does_not_materialize_root_border_cross_product(
    spark, two_hubs, stored_sizes
):
    trips = spark.range(200, 300).selectExpr("id AS origin", "id + 100 AS destination")
    actual = two_hubs.travel_hours(trips).collect()
    assert sorted(actual) == [(v, v + 100, 2.0) for v in range(200, 300)]
    assert max(stored_sizes) < 1000


def test_travel_hours_with_few_origins_in_multiple_batches(network, trips, monkeypatch):
    monkeypatch.setattr(
        routing, "LABELS_PER_TURN", 3 * network.overlay.border_count + 1
    )
    assert sorted(
        network.travel_hours(trips.toDF("destination", "origin")).collect()
    ) == [
        (a, b, EXPECTED_PATHS[a][b][0])
        for a, b in product(DESTINATIONS, VERTICES)
        if b in EXPECTED_PATHS[a]
    ]


def test_totals_do_not_materialize_root_border_cross_product(
    spark, two_hubs, stored_sizes, monkeypatch
):
    monkeypatch.setattr(routing, "FRINGE_PER_TURN", 60 * two_hubs.tiles.border_count)
    weights = spark.range(1, 400).selectExpr("id AS vertex", "1L AS weight")
    weights = weights.filter("vertex <= 2 OR vertex >= 100")
    actual = two_hubs.totals_within(
        weights.filter("vertex >= 300"), weights, 4.0
    ).collect()
    assert sorted(actual) == [(origin, 202) for origin in range(300, 400)]
    assert max(stored_sizes) < 1000


def test_dense_tile_search_has_bounded_peak_memory():
    (a, b), roots = np.triu_indices(200, 1), np.arange(200)
    links = {"a": a, "b": b, "id": np.arange(len(a)), "curve": a}
    links |= {"travel_cost": np.ones(len(a)), "hops": np.ones_like(a)}
    endpoints = pa.table(
        {"root": roots, "vertex": roots, "hours": 0.0 * roots, "tie": 0 * roots}
    )
    tile = tile_search.Tile(pa.table(links), tile_search.SearchConfig())
    tracemalloc.start()
    try:
        search = tile_search.Search(tile, endpoints)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (search.labels == 1 - np.eye(200).ravel()).all()
    assert peak < 20_000_000


def make_street_grid(side: int) -> tuple[pa.Table, pa.Table]:
    """Return the links and border vertices of a grid in which every eighth street is fast."""
    row, column = np.divmod(np.arange(side * side), side)
    east = np.flatnonzero(column < side - 1)
    north = np.flatnonzero(row < side - 1)
    a = np.r_[east, north]
    b = np.r_[east + 1, north + side]
    cost_factor = np.where(np.r_[row[east], column[north]] % 8 == 4, 1.0, 4.0)
    hours = cost_factor * np.random.default_rng(2).integers(1, 5, len(a))
    links = {"a": a, "b": b, "id": np.arange(len(a)), "travel_cost": hours, "curve": a}
    borders = np.flatnonzero((row % (side - 1) == 0) | (column % (side - 1) == 0))
    return pa.table(links | {"hops": np.ones_like(a)}), pa.table({"vertex": borders})


def search_from(links: pa.Table, roots: np.ndarray) -> tile_search.Search:
    endpoints = pa.table(
        {"root": roots, "vertex": roots, "hours": 0.0 * roots, "tie": 0 * roots}
    )
    return tile_search.Search(
        tile_search.Tile(links, tile_search.SearchConfig(tie_per_road=1)), endpoints
    )


def test_shortcuts_contract_tile_with_many_borders_and_preserve_shortest_paths():
    links, borders = make_street_grid(60)
    shortcuts = tile_search.shortcuts(links, borders)
    assert len(shortcuts) < len(links) / 2
    core_vertices = np.union1d(shortcuts["a"], shortcuts["b"])
    before, after = (
        pa.table(
            tile_search.read_borders(
                search_from(graph, core_vertices), pa.table({"vertex": core_vertices})
            )
        )
        for graph in (links, shortcuts)
    )
    assert np.isin(borders["vertex"], core_vertices).all() and before == after


def test_vertices_have_few_access_nodes_regardless_of_border_count(spark, stored_sizes):
    links, _ = make_street_grid(48)
    links_df = materialize(spark.createDataFrame(links.drop_columns("hops")))
    network = routing.TiledNetwork(links_df, len(links))
    trips = spark.range(48 * 48).selectExpr(
        "id AS origin", "id % 3 * 1000 AS destination"
    )
    stored_sizes.clear()
    actual = network.travel_hours(trips).collect()
    full_search = search_from(links, np.array([0, 1000, 2000]))
    shortest_paths = pa.table(
        full_search.describe(np.arange(len(full_search.labels)))
    ).to_pylist()
    assert sorted(actual) == sorted(
        (path["vertex"], path["root"], path["hours"])
        for path in shortest_paths
        if path["root"] == path["vertex"] % 3 * 1000
    )
    assert max(stored_sizes) < 8 * 48 * 48


def test_read_leg_ends_has_bounded_peak_memory_for_long_legs():
    indices = np.arange(1500)
    links = {"a": indices, "b": indices + 1, "id": indices + 7, "curve": indices}
    links |= {"travel_cost": np.ones(1500), "hops": np.ones(1500, np.int64)}
    endpoints = {"root": [0] * 1501, "vertex": range(1501)}
    endpoints |= {"hours": [0.0] + [None] * 1500, "tie": [0] + [None] * 1500}
    tile = tile_search.Tile(pa.table(links), tile_search.SearchConfig(tie_per_road=1))
    search = tile_search.Search(tile, pa.table(endpoints))
    tracemalloc.start()
    try:
        leg_ends = tile_search.read_leg_ends(search, pa.table({"vertex": [100]}))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pa.table(leg_ends).to_pylist() == [
        {"root": 0, "vertex": v, "first_road": v + 6, "exit": 100 if v > 100 else 0}
        for v in range(1, 1501)
    ]
    assert peak < 2_000_000
