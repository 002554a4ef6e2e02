"""Explicit schemas for the raw inputs. Schemas are never inferred from the data."""

# Columns of a reservation export, in file order. All of them are strings.
RESERVATION_FIELDS = (
    "parentlocation",
    "park",
    "sitetype",
    "usetype",
    "inventorytype",
    "facilityid",
    "facilityzip",
    "facilitystate",
    "facilitylongitude",
    "facilitylatitude",
    "customerzip",
    "customerstate",
    "customercountry",
    "startdate",
    "enddate",
    "orderdate",
    "nights",
    "numberofpeople",
)

SCHEMAS = {
    "raw_reservations": "ogc_fid bigint, "
    + ", ".join(f"{f} string" for f in RESERVATION_FIELDS),
    "reservation_csv": "file_name string, line_no bigint, csv_line string",
    "raw_lines": (
        "ogc_fid bigint, _ogr_geometry_ binary, osm_id string, name string, highway string, "
        "other_tags string"
    ),
    "road_extract": "block_id bigint, file_name string, block binary",
    "raw_zip_points": "zcta5ce10 string, geom string",
    "boundary": "ring_id bigint, seq int, x double, y double",
    "focus_areas": "area_id bigint, seq int, x double, y double",
}

# Key columns that identify a row in each incrementally loaded table.
ROW_KEYS = {
    "raw_reservations": ["ogc_fid"],
    "reservation_csv": ["file_name", "line_no"],
    "raw_lines": ["ogc_fid"],
}
