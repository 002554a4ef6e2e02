"""Demand, flow and area tests with hand-computed results for a synthetic single-road country.

The road runs north as three equal 556 km linestrings and takes two days to drive. Zip code 1 is at
its southern end, zip code 2 is near the last linestring, zip code 3 is far from the road, and the
facility is at the northern end.
"""

from datetime import date

import pytest

from roadtide.jobs.catalog import all_jobs
from tests import tables

MAY, JUNE = date(2020, 5, 1), date(2020, 6, 1)


def make_stay(
    zip_code: str,
    start_date: str,
    end_date: str,
    people: int,
    order_date: str,
    **overrides,
) -> dict:
    fields = {
        "facilityid": "camp",
        "facilitylongitude": "-99.9",
        "facilitylatitude": "45.1",
    }
    dates = {"startdate": start_date, "enddate": end_date, "orderdate": order_date}
    return tables.make_booking(
        customerzip=zip_code, numberofpeople=str(people), **fields | dates | overrides
    )


def make_box(
    id_column: str, box_id: int, south: float, north: float, reach: float = 1e5
) -> list[dict]:
    corners = [(-reach, south), (reach, south), (reach, north), (-reach, north)]
    return [
        {id_column: box_id, "seq": n, "x": x, "y": y}
        for n, (x, y) in enumerate(corners, 1)
    ]


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("by_hand")


@pytest.fixture(scope="module")
def rows(spark, out):
    initial_batch = [
        make_stay("1", "2020-06-05", "2020-06-08", 2, "2020-05-06"),
        make_stay("2", "2020-06-05", "2020-06-06", 5, "2020-05-29"),
        make_stay("1", "2020-05-31", "2020-06-02", 3, "2020-06-01"),
        make_stay("3", "", "", 4, ""),
    ]
    next_batch = [
        initial_batch[0],
        make_stay("1", "2021-06-04", "", 21, ""),
        make_stay("9", "2021-06-04", "", 1, ""),
    ]
    road_wkbs = [
        tables.encode_linestring_wkb((-99.9, south), (-99.9, south + 5))
        for south in (30.1, 35.1, 40.1)
    ]
    zip_points = ["POINT (0 -1600000)", "POINT (0 -500000)", "POINT (900000 0)"]
    input_dir = tables.write(
        out / "in",
        raw_reservations=[
            row | {"ogc_fid": n} for n, row in enumerate(initial_batch, 1)
        ],
        reservation_csv=[
            {"file_name": "next.csv", "line_no": n, "csv_line": tables.csv_line(row)}
            for n, row in enumerate(next_batch, 2)
        ],
        raw_lines=[
            {
                "ogc_fid": n,
                "osm_id": str(n),
                "highway": "motorway",
                "_ogr_geometry_": line,
            }
            for n, line in enumerate(road_wkbs, 1)
        ],
        raw_zip_points=[
            {"zcta5ce10": str(n), "geom": wkt} for n, wkt in enumerate(zip_points, 1)
        ],
        boundary=make_box("ring_id", 1, -2e6, 1e6, reach=1e6),
        focus_areas=make_box("area_id", 1, -9e5, -8e5)
        + make_box("area_id", 2, -5e5, 1e5),
    )

    def run_job(name: str, *columns: str) -> list[tuple]:
        result_df = all_jobs()[name](
            spark, str(input_dir), output_dir=str(out), resume=True
        )
        return sorted(map(tuple, result_df.selectExpr(*columns).collect()))

    return run_job


def test_weekday_pulse(rows):
    people_days = [3, 0, 0, 0, 7, 2, 5]
    arrivals = [0, 0, 0, 0, 7, 0, 3]
    actual = rows(
        "weekday_pulse", "iso_weekday", "people_days", "arriving_people", "pulse"
    )
    assert [row[1:3] for row in actual] == list(zip(people_days, arrivals))
    assert [row[3] for row in actual] == pytest.approx(
        [7 * n / 17 for n in people_days]
    )


def test_booking_curve_and_lead_times(rows):
    curve = rows("booking_curve", "start_month", "days_ahead", "booked_people")
    assert [booked for *_, booked in curve] == [0] * 8 + [7, 7, 7, 2, 2, 0, 0, 0]
    assert rows("booking_lead_times", "*") == [("camp", 3, 1, 12, -1, -1, 7, 30, 30)]
    assert rows(
        "approx_lead_quantiles", "start_month", "reservations", "p10_days", "p99_days"
    ) == [
        (MAY, 1, -1, -1),
        (JUNE, 2, 7, 30),
    ]


def test_catchments_events_and_seasons(rows):
    columns = (
        "people",
        "origin_zips",
        "round(median_distance_m, -5)",
        "top_zip",
        "top_zip_people",
    )
    assert rows("facility_catchments", *columns) == [(10, 2, 1_600_000, "1", 5)]
    events = rows(
        "top_single_day_events", "event_rank", "day(startdate)", "people", "origin_zips"
    )
    assert events == [(1, 5, 7, 2), (2, 31, 3, 1)]
    seasons = rows("peak_and_shoulder_seasons", "stay_month", "people_days", "season")
    assert seasons == [(MAY, 3, "off"), (JUNE, 14, "peak")]


def test_road_traffic_is_attributed_to_entry_date(rows):
    assert rows("road_people", "id", "people") == [(1, 5), (2, 5), (3, 10)]
    daily = rows("road_people_daily", "id", "day(flow_date)", "people")
    assert daily == [
        (1, 3, 2),
        (1, 29, 3),
        (2, 3, 2),
        (2, 29, 3),
        (3, 4, 7),
        (3, 30, 3),
    ]


def test_raster_counts_people_once_per_crossed_cell(rows):
    columns = (
        "day(flow_date)",
        "cell_x",
        "cell_y",
        "transit_people",
        "destination_people",
    )
    cells = rows("daily_flow_raster", *columns)
    last_driving_day = [(4, 0, y, 2 if y < -11 else 7, 0) for y in range(-17, 1)]
    assert [cell for cell in cells if cell[0] in (4, 5)] == [
        *last_driving_day,
        (5, 0, 0, 0, 7),
    ]


def test_area_through_traffic_and_travel_balance(rows):
    assert rows("area_through_traffic", "*") == [(1, 2, 5, 5), (2, 3, 10, 0)]
    assert rows("area_travel_balance", "*") == [
        (2, MAY, 1, 0, 0, 3),
        (2, JUNE, 2, 5, 0, 2),
    ]
