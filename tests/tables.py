"""Input tables for tests. All bookings, locations and roads here are synthetic."""

import math
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadtide.sources.schemas import RESERVATION_FIELDS, SCHEMAS

_TYPES = {"bigint": "int64", "int": "int32"}


def write(folder: Path, **tables: list[dict]) -> Path:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(column, _TYPES.get(dtype, dtype)) for column, dtype in columns]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def read(folder: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in SCHEMAS
    }


def encode_linestring_wkb(
    *points: tuple[float, float], order: str = "<", srid: int | None = 4326
) -> bytes:
    header = [2, len(points)] if srid is None else [0x20000002, srid, len(points)]
    coordinates = [value for point in points for value in point]
    struct_format = f"{order}B{len(header)}I{len(coordinates)}d"
    return struct.pack(struct_format, order == "<", *header, *coordinates)


def make_booking(**overrides) -> dict:
    """Build a reservation from valid defaults and the given field overrides."""
    defaults = {
        "facilityid": "made-up",
        "facilitylongitude": "-98.5",
        "facilitylatitude": "38.25",
        "customerzip": "999001",
        "startdate": "2020-06-05",
        "enddate": "2020-06-08",
        "orderdate": "2020-03-01 10:00:00",
        "numberofpeople": "2",
    }
    return dict.fromkeys(RESERVATION_FIELDS, "") | defaults | overrides


def csv_line(record: dict) -> str:
    return ",".join(
        '"{}"'.format((record[f] or "").replace('"', '""')) for f in RESERVATION_FIELDS
    )


# Edge cases and deliberately malformed values.
EDGE_CASE_BOOKINGS = [
    make_booking(),
    make_booking(),
    make_booking(park=None),
    make_booking(facilityid=None),
    make_booking(facilityid=""),
    make_booking(facilityid="a_b:1", customerstate=" é/.. "),
    make_booking(facilitylongitude="-98.500", facilitylatitude="+38.25"),
    make_booking(facilitylongitude="-99"),
    make_booking(facilitylongitude="180.1"),
    make_booking(facilitylatitude="1e1"),
    make_booking(startdate="2020-02-30", numberofpeople="2147483648"),
    make_booking(startdate="2020-06-05\n"),
    make_booking(startdate="0000-01-01"),
    make_booking(startdate=" 2020-09-06 23:59:59.999999 ", enddate="2020-01-01"),
    make_booking(startdate=None, enddate=None),
    make_booking(orderdate="2020-09-06 00:30:00"),
    make_booking(orderdate="1582-10-10"),
    make_booking(orderdate="2020-03-01 24:00:00"),
    make_booking(numberofpeople="٣"),
    make_booking(facilityid="nobody", numberofpeople="0"),
    make_booking(facilityid="fewer", numberofpeople="-2147483648"),
    make_booking(facilityid="many", numberofpeople="2147483647"),
    make_booking(facilityid="many", numberofpeople="+2147483647"),
    make_booking(customerzip="999002"),
    make_booking(customerzip="999003"),
    make_booking(customerzip=" 00000-1234 "),
]
EDGE_CASE_ZIP_POINTS = [
    ("999001", "point( -700000.5   -900000 )"),
    ("999000.5", "POINT (-700000.5 -800000)"),
    (" 999002 ", "POINT (1000000000000000000000000 0)"),
    ("999003", "POINT (1e3 0)"),
    ("-0.4", "POINT (0 -600000)"),
    ("2147483647.5", "POINT (0 0)"),
]
EDGE_CASE_GEOMETRIES = [
    b"",
    b"\x01",
    encode_linestring_wkb(),
    encode_linestring_wkb((-98, 38)),
    encode_linestring_wkb((-98, 38), (-98, 38)),
    encode_linestring_wkb((-98, 38), (-97, 38)) + b"\x00",
    encode_linestring_wkb((-98, 38), (math.nan, 38)),
    encode_linestring_wkb((-98, 38), (-97, -math.inf)),
    encode_linestring_wkb(
        (-98.6, 38.2), (-98.6, 38.2), (-98.4, 38.3), order=">", srid=None
    ),
    encode_linestring_wkb((-107.7, 36.5), (-98.6, 38.2)),
    encode_linestring_wkb((-107.7, 36.5), (-98.6, 38.2), order=">"),
    encode_linestring_wkb((-140, 36), (-55, 33)),
]


def write_with_edge_cases(source_dir: Path, output_dir: Path) -> Path:
    tables = read(source_dir)
    first_id = 2**40
    tables["raw_reservations"] += [
        row | {"ogc_fid": row_id}
        for row_id, row in enumerate(EDGE_CASE_BOOKINGS, first_id)
    ]
    tables["raw_zip_points"] += [
        {"zcta5ce10": zip_code, "geom": wkt} for zip_code, wkt in EDGE_CASE_ZIP_POINTS
    ]
    tables["raw_lines"] += [
        {"ogc_fid": row_id, "_ogr_geometry_": wkb, "osm_id": "7", "highway": "motorway"}
        for row_id, wkb in enumerate(EDGE_CASE_GEOMETRIES, first_id)
    ]
    new_booking = make_booking(
        park='a "b", c\\', facilityid="new", startdate="2021-06-01"
    )
    lines = [
        "header",
        "",
        '"open,',
        *map(
            csv_line,
            [make_booking(), new_booking, new_booking, make_booking(nights="3")],
        ),
    ]
    csv_rows = [
        {"file_name": "odd.csv", "line_no": line_no, "csv_line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    tables["reservation_csv"] += csv_rows + csv_rows[2:5]
    return write(output_dir, **tables)
