import math
import random
import tracemalloc
from itertools import combinations_with_replacement, product

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from roadtide.functions import geometry, hull, lines, ragged, travel, wkb
from roadtide.operators import grid, nearest, regions, routes
from roadtide.runtime import materialize
from tests import plain
from tests.comparing import collect_sorted_tuples
from tests.tables import encode_linestring_wkb

# A concave polygon with a hole that contains an island. UNIT is half a cell, so vertices fall
# both on and between cell boundaries.
UNIT = int(regions.CELL_M) // 2
RINGS = [
    [(x * UNIT, y * UNIT) for x, y in ring]
    for ring in (
        [(-12, -12), (12, -12), (12, 12), (0, 4), (-12, 12)],
        [(-8, -9), (-8, 1), (2, 1), (2, -9)],
        [(-5, -6), (-1, -6), (-3, -2)],
    )
]


def make_lines_df(spark, polylines: dict):
    rows = [
        (
            line_id,
            [float(x) for x, _ in line],
            [float(y) for _, y in line],
            plain.length(line),
        )
        for line_id, line in polylines.items()
    ]
    schema = "id bigint, xs array<double>, ys array<double>, length_m double"
    return materialize(spark.createDataFrame(rows, schema))


def make_points_df(spark, points):
    rows = [(float(x), float(y)) for x, y in points]
    return spark.createDataFrame(rows, "x double, y double")


@pytest.fixture(scope="module")
def outline(spark):
    vertices = [
        (ring_id, seq, float(x), float(y))
        for ring_id, ring in enumerate(RINGS)
        for seq, (x, y) in enumerate(ring, 1)
    ]
    boundary_df = spark.createDataFrame(
        vertices, "ring_id bigint, seq int, x double, y double"
    )
    return materialize(regions.index_outline(boundary_df))


def test_projection_matches_reference_points(spark):
    expected = {
        (-100, 45): (0, 0),
        (-77, 39): (1958810.746577, -392490.150858),
        (-122.4, 37.8): (-1942796.873891, -536666.211379),
        (80, -45): (0, -geometry.PLANE_RADIUS_M),
    }
    actual = (
        make_points_df(spark, expected)
        .select(*geometry.project(col("x"), col("y")))
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(p, abs=1e-5) for p in expected.values()
    ]


def test_point_in_polygon_is_exact_including_on_edge_and_vertex_aligned_points(
    spark, outline
):
    coords = range(-14 * UNIT, 14 * UNIT, UNIT // 2)
    points = [*product(coords, coords), (10**30, 0), (0, -(10**30))]
    actual = regions.with_placement(make_points_df(spark, points), outline).collect()
    assert len(actual) == len(points)
    assert all(
        p.placement == plain.placement((int(p.x), int(p.y)), RINGS) for p in actual
    )


def test_line_ring_intersections_include_crossing_touching_and_overlapping(
    spark, outline
):
    polylines = {
        1: [(-20, -10), (20, -10)],
        2: [(11, 13), (13, 11)],
        3: [(-3, -12), (3, -12)],
        4: [(13, -12), (20, -12)],
        5: [(5, -5), (6, 0)],
        6: [(2, 0), (2, 0)],
    }
    roads = {
        n: [(x * UNIT, y * UNIT) for x, y in line] for n, line in polylines.items()
    }
    intersections_df = regions.edges_met(make_lines_df(spark, roads), outline).select(
        "id", "ring_id", "seq"
    )
    assert set(collect_sorted_tuples(intersections_df)) == {
        (1, 0, 2),
        (1, 0, 5),
        (2, 0, 2),
        (2, 0, 3),
        (3, 0, 1),
        (6, 1, 3),
    }


def test_zero_margin_cell_cover_is_exact_even_through_cell_corners(spark):
    endpoints = list(product((-8, -4, 0, 8), (-6, -4, 2, 4)))
    segments = [
        (a, b)
        for a, b in product(endpoints, endpoints)
        if abs(a[1] - b[1]) in (0, 2, 8)
    ]
    rows = [
        (segment_id, *map(float, (*a, *b)))
        for segment_id, (a, b) in enumerate(segments)
    ]
    segments_df = spark.createDataFrame(
        rows, "n int, x1 double, y1 double, x2 double, y2 double"
    )
    actual_df = grid.explode_segment_cells(segments_df, 4.0, margin=0).select(
        "n", *grid.CELL_KEY
    )
    assert set(collect_sorted_tuples(actual_df)) == {
        (segment_id, *cell)
        for segment_id, (a, b) in enumerate(segments)
        for cell in plain.cells_of_segment(a, b, 4)
    }


def test_nearest_road_matches_brute_force_in_dense_and_sparse_areas(spark):
    rng = random.Random(2)

    def random_point(scale):
        return rng.gauss(0, scale), rng.gauss(0, scale)

    def random_road(scale):
        x, y = random_point(scale)
        return [
            (x + dx, y + dy) for dx, dy in (random_point(scale / 30) for _ in range(3))
        ]

    roads = {
        road_id: random_road(1_000 if road_id % 4 else 200_000)
        for road_id in range(400)
    }
    roads |= {-1: roads[8], 500: roads[12]}
    points = [
        random_point(scale) for scale in (1_000, 20_000, 400_000) for _ in range(100)
    ]
    points += [roads[8][1], roads[12][0], roads[12][0]]

    expected = {}
    for point in points:
        distances = {
            road_id: plain.distance_to_line(point, line)
            for road_id, line in roads.items()
        }
        if (min_distance := min(distances.values())) <= nearest.SEARCH_RADIUS_M:
            nearest_id = min(
                road_id
                for road_id in distances
                if distances[road_id] <= min_distance + nearest.TIE_TOLERANCE_M
            )
            expected[point] = (nearest_id, pytest.approx(min_distance, abs=1e-6))
    actual = nearest.nearest_road(
        make_points_df(spark, points), make_lines_df(spark, roads)
    ).collect()
    assert {(p.x, p.y): (p.road_id, p.distance_m) for p in actual} == expected
    assert len(actual) == len(expected) < len(set(points))


def test_nearest_road_uses_millimetre_tie_tolerance_and_inclusive_radius(spark):
    roads = {
        1: [(-9, 5.002), (9, 5.002)],
        2: [(-9, -5.0009), (9, -5.0009)],
        3: [(-9, 5), (9, 5)],
    }
    points_df = make_points_df(spark, [(0, 0), (100_009, 5), (100_009.5, 5)])
    actual_df = nearest.nearest_road(points_df, make_lines_df(spark, roads))
    assert collect_sorted_tuples(actual_df.select("x", "road_id", "distance_m")) == [
        (0, 2, 5),
        (100_009, 1, 100_000),
    ]


def test_nearest_road_skips_excluded_road(spark):
    roads = {1: [(0, 0), (0, 20)], 2: [(140, -10), (140, 10)]}
    points_df = make_points_df(spark, [(0, 0)]).withColumn("own", lit(1))
    actual_df = nearest.nearest_road(
        points_df, make_lines_df(spark, roads), 150.0, other_than="own"
    )
    assert collect_sorted_tuples(actual_df.select("road_id", "distance_m")) == [
        (2, 140)
    ]


def test_simplification_matches_recursive_douglas_peucker(spark):
    rng = random.Random(3)
    polylines = {
        line_id: [(i + rng.gauss(0, 9), rng.gauss(0, 9)) for i in range(2 + line_id)]
        for line_id in range(60)
    }
    polylines[60] = [(0, 0), (8, 10), (16, 0)]
    polylines[61] = [(0, 0), (4, 16), (8, 16), (16, 0)]
    polylines[62] = [(0, 0), (40, 0), (0, 0)]
    actual = dict(
        make_lines_df(spark, polylines)
        .select("id", lines.simplified_positions(10))
        .collect()
    )
    assert actual == {
        line_id: [i + 1 for i in plain.simplify(line, 10, 0, len(line) - 1)]
        for line_id, line in polylines.items()
    }


def test_routes_split_into_equal_length_daily_segments(spark):
    route = [(0.0, 0.0), (50.0, 0.0), (50.0, 50.0)]
    rows = [(str(hours), hours, route) for hours in (8.999, 9.0, 18.0, 27.0, 500.0)]
    schema = (
        "trip_id string, agg_cost double, simple array<struct<x: double, y: double>>"
    )
    trips_df = spark.createDataFrame(rows, schema)
    trips_df = trips_df.withColumn(
        "num_days_drivng", travel.driving_days(col("agg_cost"))
    )
    segments_df = routes.segments_by_trip(routes.day_segments(trips_df), trips_df)
    actual = {
        row.agg_cost: [wkt.replace(".0000", "")[10:] for wkt in row.travel_segments]
        for row in segments_df.collect()
    }
    quarters = ["(0 0,25 0)", "(25 0,50 0)", "(50 0,50 25)", "(50 25,50 50)"]
    assert actual == {
        8.999: ["(0 0,50 0,50 50)"],
        9.0: ["(0 0,50 0)", "(50 0,50 50)"],
        18.0: ["(0 0,33 0)", "(33 0,50 0,50 16)", "(50 16,50 50)"],
        27.0: quarters,
        500.0: quarters,
    }


def test_wkb_variants_decode_and_reencode_to_canonical_form(spark):
    points = (-77.0, 39.0), (-77.5, 39.25), (0.0, -0.5)
    valid = [
        encode_linestring_wkb(*points, order=o, srid=s)
        for o in "<>"
        for s in (None, 4326, 3857)
    ]
    # Synthetic corruption: every possible truncation, a trailing byte, a bad byte order and type.
    canonical = valid[1]
    corrupted = [canonical[:size] for size in range(len(canonical))]
    corrupted += [
        None,
        canonical + b"\0",
        b"\2" + canonical[1:],
        b"\1\3" + canonical[2:],
    ]
    blobs_df = spark.createDataFrame(
        [(blob,) for blob in corrupted + valid], "blob binary"
    ).coalesce(1)
    decoded_df = blobs_df.select(wkb.decode_line(col("blob")).alias("line")).dropna()
    encoded_df = decoded_df.select(
        wkb.encode_line(col("line.longitudes"), col("line.latitudes"))
    )
    assert collect_sorted_tuples(encoded_df) == [(canonical,)] * len(valid)


def test_diameter_of_merged_hulls_equals_max_pairwise_distance(spark):
    rng = random.Random(4)
    point_clouds = [
        [[float(rng.randrange(side)), float(rng.randrange(side))] for _ in range(size)]
        for side in (1, 2, 4, 1000)
        for size in range(2, 60)
    ]
    df = spark.createDataFrame(
        [(cloud[::2], cloud[1::2]) for cloud in point_clouds], ["a", "b"]
    )
    merged_hulls = concat(hull.convex_hull(col("a")), hull.convex_hull(col("b")))
    expected = [
        max(math.dist(a, b) for a, b in combinations_with_replacement(cloud, 2))
        for cloud in point_clouds
    ]
    vertices_df = df.select(merged_hulls.alias("corners"))
    assert [
        row[0] for row in vertices_df.select(hull.diameter(col("corners"))).collect()
    ] == expected


def test_simplifying_many_long_lines_uses_bounded_memory():
    num_lines, num_points = 1000, 1200
    x_coords = np.arange(float(num_points))
    corners = np.arange(50, 50 + num_lines)
    xs, ys = (
        ragged.to_arrow(values.ravel(), np.full(num_lines, num_points))
        for values in (np.tile(x_coords, num_lines), abs(x_coords - corners[:, None]))
    )
    tracemalloc.start()
    try:
        retained_positions = lines._simplify_lines(xs, ys, 1.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_positions.to_pylist() == [
        [1, corner + 1, num_points] for corner in corners
    ]
    assert peak_bytes < 20_000_000


def test_wkb_encoding_peak_memory_is_close_to_output_size():
    xs = ragged.to_arrow(np.arange(1e6), np.full(1000, 1000))
    tracemalloc.start()
    try:
        encoded = wkb._encode(xs, xs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert wkb._decode(encoded).flatten() == [xs, xs]
    assert peak_bytes < 1.5 * encoded.nbytes
