"""Parse, validate and transform raw string-typed reservations into cleaned rows and stays."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnull,
    lit,
    struct,
    trim,
    trunc,
)

from roadtide.functions import geometry, parsing
from roadtide.operators import regions
from roadtide.operators.numbering import number_rows
from roadtide.runtime import broadcast_if_small, materialize, release
from roadtide.sources.schemas import RESERVATION_FIELDS

# Parser for each typed field. All other fields remain strings.
FIELD_PARSERS = {
    "startdate": parsing.to_date,
    "enddate": parsing.to_date,
    "orderdate": parsing.to_timestamp,
    "numberofpeople": parsing.to_int,
    "facilitylongitude": partial(parsing.to_degrees, limit=180),
    "facilitylatitude": partial(parsing.to_degrees, limit=90),
}
DATE_FIELDS = ("startdate", "enddate", "orderdate")
DEGREE_FIELDS = ("facilitylongitude", "facilitylatitude")
POINT_COLUMNS = ("facil_x", "facil_y", "zip_x", "zip_y")

_TEXT_EXPRESSIONS = [f"coalesce({name}, '')" for name in RESERVATION_FIELDS]


def parse_zip_points(raw_df: DataFrame) -> DataFrame:
    """Add `zip_key`, `zip_x`, `zip_y` and `valid` to the rows of a zip point file."""
    x, y = parsing.to_point(trim("geom"))
    zip_key = parsing.to_zip_key(trim("zcta5ce10"))
    parsed = raw_df.withColumns({"zip_key": zip_key, "zip_x": x, "zip_y": y})
    return parsed.selectExpr("*", "zip_key IS NOT NULL AND zip_x IS NOT NULL AS valid")


def zip_points(raw_df: DataFrame) -> DataFrame:
    """Deduplicate valid points by zip key, keeping the one with the smallest (x, y)."""
    by_zip = parse_zip_points(raw_df).filter("valid").groupBy("zip_key")
    min_point = F.min(struct("zip_x", "zip_y")).alias("point")
    points = by_zip.agg(min_point, count("*").alias("source_rows"))
    return points.select("zip_key", "point.*", "source_rows")


def with_types(raw_df: DataFrame) -> DataFrame:
    """Add a `typed_<field>` column per typed field, and `bad_fields` listing parse failures."""
    typed_df = raw_df.withColumns(
        {f"typed_{f}": parse(trim(f)) for f, parse in FIELD_PARSERS.items()}
    )
    checks_sql = ", ".join(
        f"if(typed_{f} IS NULL AND trim({f}) != '', '{f}', NULL)" for f in FIELD_PARSERS
    )
    return typed_df.selectExpr(
        "*", f"nullif(concat_ws(',', {checks_sql}), '') AS bad_fields"
    )


def _with_facility_point(typed_df: DataFrame) -> DataFrame:
    x, y = geometry.project(*(col(f"typed_{field}") for field in DEGREE_FIELDS))
    return typed_df.withColumns({"facil_x": x, "facil_y": y})


def screen(raw_df: DataFrame, zips: DataFrame, outline: DataFrame) -> DataFrame:
    """Parse, geocode and validate each row, adding a rejection `reason` (null for valid rows).

    Rows are only joined to lookup tables, so there is no shuffle and `raw_df` may be a stream.
    """
    zip_lookup = broadcast_if_small(
        zips.selectExpr("zip_key AS customerzip", "zip_x", "zip_y")
    )
    df = _with_facility_point(with_types(raw_df)).join(
        zip_lookup, "customerzip", "left"
    )
    for prefix in ("facil", "zip"):
        df = regions.with_placement(
            df, outline, f"{prefix}_x", f"{prefix}_y", f"{prefix}_placement"
        )
    reason_sql = """
        CASE WHEN bad_fields IS NOT NULL THEN 'malformed'
             WHEN coalesce(customerzip, '') = '' THEN 'no_zip'
             WHEN zip_x IS NULL THEN 'unknown_zip'
             WHEN facil_x IS NULL THEN 'no_facility_point'
             WHEN facil_placement = 'outside' THEN 'facility_outside'
             WHEN zip_placement = 'outside' THEN 'zip_outside'
        END AS reason"""
    typed_columns = (f"typed_{field}" for field in FIELD_PARSERS)
    return df.selectExpr(
        *raw_df.columns, *typed_columns, *POINT_COLUMNS, "bad_fields", reason_sql
    )


def kept(screened: DataFrame) -> DataFrame:
    """Return valid rows, replacing strings with typed values and degrees with projected points."""
    valid_df = screened.filter("reason IS NULL").withColumns(
        {f: col(f"typed_{f}") for f in FIELD_PARSERS}
    )
    return valid_df.drop(
        "reason", "bad_fields", *DEGREE_FIELDS, *(f"typed_{f}" for f in FIELD_PARSERS)
    )


def rejected(screened: DataFrame) -> DataFrame:
    """Return rejected rows with their raw values, `bad_fields` and `reason`."""
    rejected_df = screened.filter("reason IS NOT NULL")
    return rejected_df.drop(
        *POINT_COLUMNS, *(f"typed_{field}" for field in FIELD_PARSERS)
    )


def respell_zips(raw_df: DataFrame) -> DataFrame:
    """Normalize zip codes to zip keys by stripping spaces, leading zeros and any ZIP+4 suffix."""
    normalized_zip = parsing.to_loose_zip_key(col("customerzip"))
    return raw_df.withColumn("customerzip", coalesce(normalized_zip, "customerzip"))


def recovered_zip_matches(
    raw_df: DataFrame, zips: DataFrame, outline: DataFrame
) -> DataFrame:
    """Return rows whose zip code matches only after normalization, flagging those that become valid."""
    normalized = respell_zips(raw_df.withColumn("as_written", col("customerzip")))
    # Zip keys are already normalized, so a code that changes cannot have matched before.
    screened = screen(normalized.filter("customerzip != as_written"), zips, outline)
    return screened.filter("zip_x IS NOT NULL").selectExpr(
        "ogc_fid",
        "as_written AS customerzip",
        "customerzip AS zip_key",
        "zip_x",
        "zip_y",
        "reason IS NULL AS would_be_kept",
    )


def _booking_digest() -> Column:
    """Build a 32-byte deduplication key: the SHA-256 of all string fields, treating null as empty.

    Field lengths are included so that distinct rows never produce the same hash input. The
    expression is made non-nullable, or a join on it would evaluate it again for the null check.
    """
    parts = ", ".join(
        [
            *(f"string(octet_length({expr}))" for expr in _TEXT_EXPRESSIONS),
            *_TEXT_EXPRESSIONS,
        ]
    )
    return F.expr(f"coalesce(unhex(sha2(concat_ws(',', {parts}), 256)), X'') AS digest")


def with_duplicate_flag(records: DataFrame, history: DataFrame) -> DataFrame:
    """Add `known`, which is true if a row in `history` has the same string in every field.

    `history` is much larger than `records`, so it is joined by digest and its fields are never shuffled.
    """
    digests = materialize(records.select(_booking_digest()).distinct())
    duplicates = history.select(_booking_digest()).join(
        broadcast_if_small(digests), "digest", "semi"
    )
    known_digests = materialize(duplicates.distinct().withColumn("known", lit(True)))
    release(digests)
    flagged = records.select("*", _booking_digest()).join(
        broadcast_if_small(known_digests), "digest", "left"
    )
    return flagged.drop("digest")


def find_duplicate_bookings(raw_df: DataFrame) -> DataFrame:
    group_keys = _booking_digest(), parsing.null_to_empty("facilityid").alias(
        "facilityid"
    )
    bookings = raw_df.groupBy(*group_keys).agg(
        F.min("ogc_fid").alias("first_fid"),
        F.max("ogc_fid").alias("last_fid"),
        count("*").alias("copies"),
    )
    return bookings.filter("copies > 1").select(
        "first_fid", "last_fid", "copies", "facilityid"
    )


def date_coverage(screened: DataFrame) -> DataFrame:
    """Count total and valid rows per date field and month."""
    stack_args = ", ".join(
        f"'{f}', date(typed_{f}), trim({f}) != ''" for f in DATE_FIELDS
    )
    unpivoted = screened.selectExpr(
        f"stack({len(DATE_FIELDS)}, {stack_args}) AS (field_name, day, filled)",
        "reason",
    )
    daily_counts = unpivoted.groupBy("field_name", "day", "filled").agg(
        count("*").alias("n_rows"), count_if(isnull("reason")).alias("n_kept")
    )
    bucket = F.expr(
        "coalesce(left(string(day), 7), if(filled, 'malformed', 'missing'))"
    )
    return daily_counts.groupBy("field_name", bucket.alias("bucket")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_kept").alias("n_kept"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def place_points(raw_df: DataFrame, zips: DataFrame) -> DataFrame:
    """Return all distinct points for each zip code and facility, before any are rejected."""
    coordinates = with_types(raw_df.filter("facilityid != ''")).select(
        "facilityid", *(f"typed_{field}" for field in DEGREE_FIELDS)
    )
    points = _with_facility_point(coordinates.distinct().dropna())
    points = points.selectExpr(
        "facilityid AS place_id", "facil_x AS x", "facil_y AS y"
    ).distinct()
    numbered = number_rows(points, "point_no", ["x", "y"], within=["place_id"])
    facilities = numbered.selectExpr(
        "'facility' AS kind", "place_id", "int(point_no)", "x", "y"
    )
    return facilities.union(zips.selectExpr("'zip'", "zip_key", "1", "zip_x", "zip_y"))


def party_size(numberofpeople: str = "numberofpeople") -> Column:
    """Return the number of people in a booking, defaulting to 1 when null."""
    return coalesce(numberofpeople, lit(1))


def stays(cleaned_df: DataFrame) -> DataFrame:
    """Filter to rows with a facility and a start date, and add party size, duration and distance.

    A stay runs from `startdate` (inclusive) to `stay_end` (exclusive) and lasts at least one day.
    """
    stay_end = greatest("enddate", date_add("startdate", 1))
    return cleaned_df.filter("startdate IS NOT NULL AND facilityid != ''").withColumns(
        {
            "stay_end": stay_end,
            "stay_days": datediff(stay_end, "startdate"),
            "start_month": trunc("startdate", "month"),
            "people": party_size(),
            "lead_days": datediff("startdate", col("orderdate").cast("date")),
            "distance_m": geometry.distance(*POINT_COLUMNS),
        }
    )


def places(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per zip code and facility, using its point with the smallest (x, y)."""
    endpoints = cleaned_df.selectExpr(
        """stack(2, 'zip', customerzip, zip_x, zip_y, 'facility', facilityid, facil_x, facil_y)
           AS (kind, place_id, x, y)"""
    )
    point_counts = (
        endpoints.filter("place_id != ''").groupBy("kind", "place_id", "x", "y").count()
    )
    deduplicated = point_counts.groupBy("kind", "place_id").agg(
        F.min(struct("x", "y")).alias("point"),
        count("*").alias("n_points"),
        F.sum("count").alias("reservations"),
    )
    return deduplicated.select(
        "kind", "place_id", "point.*", "n_points", "reservations"
    )
