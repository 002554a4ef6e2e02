"""Tests for the datasets and images that jobs write for users and downstream tools."""

import datetime
import struct
import zlib

import numpy as np

from roadtide.functions import png
from roadtide.operators import maps
from roadtide.sources.schemas import RESERVATION_FIELDS
from tests.comparing import collect_sorted_tuples


def read_chunks(data: bytes) -> list[tuple[bytes, bytes]]:
    assert data.startswith(png.SIGNATURE)
    chunks, offset = [], len(png.SIGNATURE)
    while offset < len(data):
        end = offset + 8 + int.from_bytes(data[offset : offset + 4], "big")
        assert zlib.crc32(data[offset + 4 : end]) == int.from_bytes(
            data[end : end + 4], "big"
        )
        chunks.append((data[offset + 4 : offset + 8], data[offset + 8 : end]))
        offset = end + 4
    return chunks


def read_png(data: bytes) -> np.ndarray:
    chunks = dict(read_chunks(data))
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    return scanlines[:, 1:].reshape(height, width, 3).astype(int)


def test_daily_maps_cover_every_day_and_position_features_correctly(
    spark, run, input_dir, output_dir
):
    manifest_df = run("render_daily_maps")
    frames_df = run("daily_flow_frames").select("flow_date", "frame_no")
    assert collect_sorted_tuples(
        manifest_df.select(frames_df.columns)
    ) == collect_sorted_tuples(frames_df)
    assert (
        len(list((output_dir / "daily_maps/_images").glob("frame_*.png")))
        == frames_df.count()
    )

    busiest_day = manifest_df.orderBy(manifest_df.road_pixels.desc()).first()
    image = read_png(
        (output_dir / "daily_maps/_images" / busiest_day.file_name).read_bytes()
    )
    viewport = maps.Sheet.around(spark.read.parquet(f"{input_dir}/boundary.parquet"))
    features_df = spark.read.parquet(
        f"{output_dir}/frames/flow_date={busiest_day.flow_date}"
    )
    for feature in features_df.filter("people > 0 AND phase != 'origin'").collect():
        y_offset = viewport.north - feature.ys[-1]
        x_offset = feature.xs[-1] - viewport.west
        red, green, blue = colour = image[
            int(y_offset // viewport.pixel_m), int(x_offset // viewport.pixel_m)
        ]
        is_purple = blue > red > green
        assert tuple(colour) == maps.FACILITY_GREEN or (
            feature.phase == "transit" and is_purple
        )


def test_daily_maps_filter_by_home_state(run):
    flows_df = run("home_state_flows").filter(
        "home_state != '' AND phase = 'transit' AND people > 0"
    )
    state = (
        flows_df.groupBy("home_state")
        .count()
        .orderBy("count", ascending=False)
        .first()[0]
    )
    dates_df = (
        flows_df.filter(flows_df.home_state == state).select("flow_date").distinct()
    )
    rendered_df = run("render_daily_maps", home_state=state.lower()).filter(
        "road_pixels > 0"
    )
    assert collect_sorted_tuples(
        rendered_df.select("flow_date")
    ) == collect_sorted_tuples(dates_df)


def test_animation_frames_are_ordered_by_date(spark):
    images = [png.encode(np.full((2, 3, 3), shade, np.uint8)) for shade in (0, 99, 200)]
    daily_images = [
        (datetime.date(2020, 6, day), image) for day, image in enumerate(images, 1)
    ]
    daily_images = spark.createDataFrame(
        daily_images[::-1], "flow_date date, png binary"
    )
    chunks = read_chunks(bytes(maps.monthly_animations(daily_images).first().png))
    chunk_types = b" ".join(chunk_type for chunk_type, _ in chunks)
    assert chunk_types == b"IHDR acTL fcTL IDAT fcTL fdAT fcTL fdAT IEND"
    sequenced_chunks = [
        payload for chunk_type, payload in chunks if chunk_type.startswith(b"f")
    ]
    assert [int.from_bytes(payload[:4], "big") for payload in sequenced_chunks] == [
        0,
        1,
        2,
        3,
        4,
    ]
    frames = [chunks[3][1], chunks[5][1][4:], chunks[7][1][4:]]
    assert [zlib.decompress(frame)[-1] for frame in frames] == [0, 99, 200]


def test_monthly_animations_contain_every_frame(run, output_dir):
    frame_counts = dict(
        run("render_monthly_animations").select("file_name", "frames").collect()
    )
    assert sum(frame_counts.values()) == run("daily_flow_frames").count()
    june_chunks = read_chunks(
        (output_dir / "monthly_animations/_images" / "2020-06.png").read_bytes()
    )
    assert (
        [chunk_type for chunk_type, _ in june_chunks].count(b"fcTL")
        == frame_counts["2020-06.png"]
        == 30
    )


def test_cluster_maps_use_one_colour_per_cluster(run, output_dir):
    manifest_df = run("render_cluster_maps", zip_sweep=[4], facility_sweep=[3])
    place_counts_df = run("trip_places").groupBy("kind").count()
    assert collect_sorted_tuples(
        manifest_df.select("kind", "places")
    ) == collect_sorted_tuples(place_counts_df)
    for fit in manifest_df.collect():
        image = read_png(
            (output_dir / "cluster_maps/_images" / fit.file_name).read_bytes()
        )
        colours = set(map(tuple, image.reshape(-1, 3).tolist()))
        assert len(colours - {maps.BACKGROUND_COLOUR, maps.OUTLINE_GREY}) == fit.k


def test_home_state_flows_are_partitioned_by_state(spark, run, output_dir):
    flows_df = run("home_state_flows")
    partition_dirs = list((output_dir / "home_state_flows").glob("state=*"))
    assert len(partition_dirs) == flows_df.select("home_state").distinct().count()
    unknown_df = spark.read.parquet(f"{output_dir}/home_state_flows/state=unknown")
    assert collect_sorted_tuples(unknown_df) == collect_sorted_tuples(
        flows_df.filter("home_state = ''")
    )


def test_quarantined_rows_preserve_raw_values(spark, run, output_dir):
    run("reservation_rejects")
    malformed_df = spark.read.parquet(
        f"{output_dir}/reservation_rejects/reason=malformed"
    )
    assert set(RESERVATION_FIELDS) < set(malformed_df.columns)
    assert (
        malformed_df.filter("numberofpeople = '2147483648'").first().startdate
        == "2020-02-30"
    )
    run("road_rejects")
    assert (
        spark.read.parquet(f"{output_dir}/road_rejects")
        .filter("_ogr_geometry_ = X'01'")
        .count()
    )


def test_area_partitions_contain_full_road_geometries(spark, run, output_dir):
    road = run("area_roads").first()
    partition_df = spark.read.parquet(f"{output_dir}/area_roads/area_id={road.area_id}")
    line = partition_df.filter(partition_df.id == road.id).first()
    assert np.isclose(np.hypot(np.diff(line.xs), np.diff(line.ys)).sum(), road.length_m)
