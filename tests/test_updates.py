"""Tests for GIS layers and for table updates after new bookings or new clusters."""

import csv
import struct
from collections import Counter
from itertools import groupby, pairwise

import pytest

from roadtide.jobs import sql


def test_ways_are_split_at_every_shared_node(spark, run, output_dir):
    actual = run("split_roads_at_junctions").orderBy("osm_id", "piece_no").collect()
    roads = spark.read.parquet(f"{output_dir}/extract_roads")
    lengths = dict(roads.select("osm_id", "length_m").collect())
    way_rows = (
        spark.read.parquet(f"{output_dir}/extract_ways")
        .select("osm_id", "nodes")
        .collect()
    )
    ways = {
        way_id: [node for node, _ in groupby(nodes)]
        for way_id, nodes in way_rows
        if way_id in lengths
    }
    ways = {way_id: nodes for way_id, nodes in sorted(ways.items()) if len(nodes) > 1}
    node_counts = Counter(
        node for nodes in ways.values() for node in [nodes[0], *nodes, nodes[-1]]
    )
    split_indices = {
        way_id: [i for i, n in enumerate(nodes) if node_counts[n] > 1]
        for way_id, nodes in ways.items()
    }
    expected = [
        (way_id, piece_no, nodes[a], nodes[b], b - a + 1)
        for way_id, nodes in ways.items()
        for piece_no, (a, b) in enumerate(pairwise(split_indices[way_id]), 1)
    ]
    assert [(*row[:2], *row[3:6]) for row in actual] == expected and len(
        expected
    ) > len(ways)
    for way_id, segments in groupby(actual, lambda row: row.osm_id):
        assert sum(segment.length_m for segment in segments) == pytest.approx(
            lengths[way_id]
        )


def test_downstream_stages_use_stored_cluster_tables(run, tmp_path):
    options = {"output_dir": str(tmp_path)}
    cluster_by_zip = dict(
        row[:2] for row in run("cluster_zips", zip_clusters=5, **options).collect()
    )
    for cluster_count in (1, 3):
        run("cluster_facilities", facility_clusters=cluster_count, **options)
        trips = run("unique_trips", stored_clusters=True, **options).dropna().collect()
        assert all(
            trip.zip_k_clusters == cluster_by_zip[trip.customerzip] for trip in trips
        )
        assert len({trip.facil_k_clusters for trip in trips}) == cluster_count
