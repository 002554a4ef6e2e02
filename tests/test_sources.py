"""Tests for ingesting inputs in their raw download formats. All files are synthetic."""

import zlib
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from roadtide.jobs import cleaning, loading
from roadtide.sources.inputs import InputError, Inputs
from roadtide.sources.schemas import RESERVATION_FIELDS
from tests import tables
from tests.comparing import collect_sorted_tuples
from tests.tables import make_booking, csv_line, encode_linestring_wkb

HEADER = ",".join(RESERVATION_FIELDS)


def test_csv_lines_are_numbered_across_splits_and_malformed_lines_quarantined(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", "3000")
    (tmp_path / "reservation_csv").mkdir()
    line_counts = {"year 1+2.csv": 120, "small.csv": 4}
    for name, count in line_counts.items():
        records = [
            csv_line(make_booking(park=f"{name}:{line_no}"))
            for line_no in range(3, count)
        ]
        text = "\r\n".join([HEADER, "", *records, '"unclosed,'])
        (tmp_path / "reservation_csv" / name).write_text(text)
    for _ in range(2):
        actual = loading.load_reservation_csv(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
    assert sorted(actual.select("file_name", "line_no", "park").collect()) == sorted(
        (name, n, f"{name}:{n}")
        for name, count in line_counts.items()
        for n in range(3, count)
    )
    malformed = spark.read.parquet(f"{tmp_path}/out/broken_export_lines").drop(
        "csv_line"
    )
    assert set(collect_sorted_tuples(malformed)) == {
        (name, n) for name, count in line_counts.items() for n in (2, count)
    }


def test_cleaning_runs_with_only_csv_inputs(spark, tmp_path):
    bookings = [
        make_booking(park='Lake "A", B'),
        make_booking(),
        make_booking(customerzip="0999001"),
    ]
    (tmp_path / "raw_reservations.csv").write_text(
        "\n".join([HEADER, "cut,short", *map(csv_line, bookings)])
    )
    (tmp_path / "raw_zip_points.csv").write_text(
        "ZCTA5CE10,geom\n0999001,POINT (5 6)\n999001.0,POINT(5 -6)\n123XX,POINT (1 1)\n"
    )
    triangle = "ring_id,seq,x,y\n1,1,-3e6,-1e6\n1,2,3e6,-1e6\n1,3,0,1e6"
    (tmp_path / "boundary.csv").write_text(triangle)
    Inputs(spark, str(tmp_path)).check(
        ["raw_reservations", "raw_zip_points", "boundary"]
    )
    options = {"output_dir": f"{tmp_path}/out put", "resume": True}
    points = loading.load_zip_points(spark, str(tmp_path), **options)
    assert collect_sorted_tuples(points) == [("999001", 5, -6, 2)]
    invalid = spark.read.parquet(f"{tmp_path}/out put/invalid_zip_points")
    assert collect_sorted_tuples(invalid) == [("123XX", "POINT (1 1)")]
    cleaned = cleaning.clean_reservations(spark, str(tmp_path), **options)
    assert collect_sorted_tuples(cleaned.select("ogc_fid", "park")) == [
        (1, 'Lake "A", B'),
        (2, ""),
    ]
    malformed = spark.read.parquet(f"{tmp_path}/out put/broken_reservation_lines")
    assert collect_sorted_tuples(malformed) == [
        ("raw_reservations.csv", 2, "cut,short")
    ]


@pytest.mark.parametrize(
    "table, key", [("boundary", "ring_id"), ("focus_areas", "area_id")]
)
@pytest.mark.parametrize("corner", ["1,2,5,north", "1,2,NaN,5"])
def test_invalid_polygon_vertex_fails_before_any_write(
    spark, tmp_path, table, key, corner
):
    (tmp_path / f"{table}.csv").write_text(f"{key},seq,x,y\n1,1,0,0\n{corner}\n1,3,9,0")
    with pytest.raises(InputError, match=f"{table} has a corner"):
        cleaning.clean_reservations(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="raw_lines.parquet"):
        loading.load_road_lines(spark, str(tmp_path))


def encode_varints(*values: int) -> bytes:
    encoded = []
    for value in values:
        while value > 127:
            value, low_bits = divmod(value, 128)
            encoded.append(128 + low_bits)
        encoded.append(value)
    return bytes(encoded)


def encode_zigzag(*values: int) -> list[int]:
    return [2 * value if value >= 0 else -2 * value - 1 for value in values]


def encode_message(*fields: tuple) -> bytes:
    """Encode `(field_number, value)` pairs as protobuf. Values are ints, bytes or lists to pack."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varints(field_number * 8, value % 2**64)
        else:
            payload = encode_varints(*value) if isinstance(value, list) else value
            encoded += encode_varints(field_number * 8 + 2, len(payload)) + payload
    return encoded


def encode_file_block(block_type: bytes, blob: bytes) -> bytes:
    header = encode_message((1, block_type), (3, len(blob)))
    return len(header).to_bytes(4, "big") + header + blob


def make_synthetic_extract() -> bytes:
    dense_nodes = encode_message(
        (1, encode_zigzag(2**40, 1)),
        (8, encode_zigzag(390_000_000, 2_500_000)),
        (9, encode_zigzag(-770_000_000, -5_000_000)),
    )
    single_node = encode_message(
        *zip((1, 8, 9), encode_zigzag(5, 2_000_000, -3_000_000))
    )
    granularity_and_offsets = (17, 1000), (19, 40 * 10**9), (20, -100 * 10**9)
    strings = [
        "",
        "highway",
        "primary",
        "name",
        "Émile Pike",
        "ref",
        'Q "1"',
        "building",
        "yes",
    ]
    ways = [
        encode_message(
            (1, 7),
            (2, [5, 1, 3]),
            (3, [6, 2, 4]),
            (8, encode_zigzag(2**40 + 1, -1, 5 - 2**40)),
        ),
        encode_message((1, 8), (2, [7]), (3, [8]), (8, encode_zigzag(5, 0))),
        encode_message((1, 9), (2, [1]), (3, [2]), (8, encode_zigzag(5, 1, 2**40 - 6))),
        encode_message((1, 10), (8, encode_zigzag(5, 0))),
    ]
    string_table = (1, encode_message(*((1, text.encode()) for text in strings)))
    way_group = encode_message(*((3, way) for way in ways))
    relation_group = encode_message((4, encode_message((1, 1))))
    blocks_to_compress = [
        encode_message(string_table, (2, encode_message((2, dense_nodes)))),
        encode_message(string_table, (2, way_group), (2, relation_group)),
    ]
    raw_block = encode_message(
        string_table, (2, encode_message((1, single_node))), *granularity_and_offsets
    )
    return (
        encode_file_block(
            b"OSMHeader", encode_message((1, encode_message((4, b"OsmSchema-V0.6"))))
        )
        + encode_file_block(b"OSMData", encode_message((1, raw_block)))
        + b"".join(
            encode_file_block(b"OSMData", encode_message((3, zlib.compress(b))))
            for b in blocks_to_compress
        )
    )


@pytest.mark.parametrize(
    "files", [[""], ["east side.pbf", "west.pbf"]], ids=["one", "overlapping"]
)
def test_load_road_extract_builds_lines_from_ways_and_nodes(spark, tmp_path, files):
    for path in (tmp_path / "raw_lines.osm.pbf" / name for name in files):
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(make_synthetic_extract())
    a = (-77.0, 39.0)
    b = (-77.5, 39.25)
    c = (-103.0, 42.0)
    lines = loading.load_road_extract(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(lines) == [
        (
            7,
            encode_linestring_wkb(b, a, c),
            "7",
            "Émile Pike",
            "primary",
            r'"ref"=>"Q \"1\""',
        ),
    ]
    incomplete = spark.read.parquet(f"{tmp_path}/out/incomplete_ways")
    assert collect_sorted_tuples(incomplete.select("osm_id", "nodes", "reason")) == [
        ("9", [5, 6, 2**40], "missing_node")
    ]


def make_data_block(
    *nodes: tuple, ways: dict[int, list[int]] | None = None, cut: int = 0
) -> bytes:
    """Encode an OSMData block of primary roads and `(id, lat, lon)` nodes in whole degrees."""
    node_fields = [
        (1, encode_message(*zip((1, 8, 9), encode_zigzag(*node)))) for node in nodes
    ]
    deltas = {
        way_id: [b - a for a, b in pairwise([0, *node_ids])]
        for way_id, node_ids in (ways or {}).items()
    }
    way_fields = [
        (
            3,
            encode_message(
                (1, way_id), (2, [1]), (3, [2]), (8, encode_zigzag(*deltas[way_id]))
            ),
        )
        for way_id in deltas
    ]
    string_table = encode_message((1, b""), (1, b"highway"), (1, b"primary"))
    payload = encode_message(
        (1, string_table),
        (17, 10**9),
        (2, encode_message(*node_fields)),
        (2, encode_message(*way_fields)),
    )
    return encode_file_block(
        b"OSMData", encode_message((1, payload[: len(payload) - cut]))
    )


def test_later_blocks_take_precedence_and_corrupt_block_is_fully_quarantined(
    spark, tmp_path
):
    blocks = [
        make_data_block(
            (1, 38, -98), (2, 39, -98), ways={1: [1, 2], 2: [2, 3], 3: [], 4: [1, 2]}
        ),
        make_data_block((2, 40, -97), ways={4: [2, 1]}),
        make_data_block((3, 41, -96), ways={5: [1, 2]}, cut=2),
    ]
    rows = [
        {"block_id": n, "file_name": "a.pbf", "block": b} for n, b in enumerate(blocks)
    ]
    input_dir = tables.write(tmp_path / "in", road_extract=rows)
    output_dir = f"{tmp_path}/out"
    lines = loading.load_road_extract(spark, str(input_dir), output_dir=output_dir)
    a, b = (-98, 38), (-97, 40)
    assert [line[:2] for line in collect_sorted_tuples(lines)] == [
        (1, encode_linestring_wkb(a, b)),
        (4, encode_linestring_wkb(b, a)),
    ]
    incomplete = spark.read.parquet(f"{output_dir}/incomplete_ways").select(
        "ogc_fid", "reason"
    )
    assert collect_sorted_tuples(incomplete) == [(2, "missing_node"), (3, "no_nodes")]
    [corrupt_row] = spark.read.parquet(f"{output_dir}/unreadable_blocks").collect()
    assert (corrupt_row.block_id, corrupt_row.block) == (2, blocks[2])


def test_truncated_extract_raises_error(spark, tmp_path):
    (tmp_path / "raw_lines.osm.pbf").write_bytes(make_synthetic_extract()[:-3])
    with pytest.raises(PythonException, match="cut short"):
        loading.load_road_extract(spark, str(tmp_path))
