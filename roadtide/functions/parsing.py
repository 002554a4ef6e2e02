"""Strict parsers for string columns. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    trim,
    upper,
    when,
)

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = _INTEGER + r"(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = (
    _DATE + r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?"
)
_POINT = rf"(?i)POINT *\( *({_NUMBER}) +({_NUMBER}) *\)"
_LOOSE_ZIP = r"([0-9]{1,5})(?:-[0-9]{4})?"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _read(text: Column, pattern: str, data_type: str) -> Column:
    # A failed try_cast throws and catches an exception internally, so check the format first.
    return when(text.rlike(_anchor_pattern(pattern)), text.try_cast(data_type))


def to_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, discarding an optional time component."""
    return _read(text, _TIMESTAMP, "date")


def to_timestamp(text: Column) -> Column:
    """Parse a valid date with an optional `HH:mm:ss.ffffff` as a timestamp without time zone."""
    return _read(text, _TIMESTAMP, "timestamp_ntz")


def to_int(text: Column) -> Column:
    return _read(text, _INTEGER, "int")


def to_degrees(text: Column, limit: int) -> Column:
    """Parse decimal degrees in the range `[-limit, limit]`."""
    degrees = _read(text, _NUMBER, "double")
    return when(F.abs(degrees) <= limit, degrees)


def to_point(text: Column) -> tuple[Column, Column]:
    """Parse a WKT `POINT (x y)` into x and y columns."""
    x, y = (
        regexp_extract(text, _anchor_pattern(_POINT), group).try_cast("double")
        for group in (1, 2)
    )
    return x, y


def to_zip_key(text: Column) -> Column:
    """Build a zip point's join key by rounding its code to an integer: `01234` becomes `1234`."""
    return _read(text, _NUMBER, "decimal(10, 0)").try_cast("int").cast("string")


def to_loose_zip_key(text: Column) -> Column:
    """Build a customer zip's join key, ignoring outer spaces, leading zeros and a ZIP+4 suffix."""
    digits = regexp_extract(trim(text), _anchor_pattern(_LOOSE_ZIP), 1)
    return nullif(digits, lit("")).cast("int").cast("string")


def to_state(text: Column) -> Column:
    """Trim and uppercase a state code. Null becomes an empty string."""
    return null_to_empty(upper(trim(text)))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_csv_record(line: Column, num_fields: int) -> Column:
    """Check that a line has exactly `num_fields` fields, each unquoted or properly quoted."""
    return line.rlike(
        _anchor_pattern(f"{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}")
    )


def parse_csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields. The line must satisfy `is_csv_record`."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return transform(fields, unquote)
