"""Tests for parsing text fields. The malformed values are synthetic."""

import csv
import datetime
import io
import random
from functools import partial

import pytest
from pyspark.sql.functions import col

from roadtide.functions import parsing

CASES = {
    "date": (
        parsing.to_date,
        {
            "2020-02-29": datetime.date(2020, 2, 29),
            "0001-01-01 23:59:59.123456": datetime.date(1, 1, 1),
        },
        [
            "2021-02-29",
            "2020-2-9",
            "2020-02-29T10:00:00",
            "2020-01-01 10:00",
            "0000-01-01",
            "TBD",
        ],
    ),
    "timestamp": (
        parsing.to_timestamp,
        {
            "2020-09-06": datetime.datetime(2020, 9, 6),
            "2020-09-06 00:30:00.5": datetime.datetime(2020, 9, 6, 0, 30, 0, 500_000),
        },
        ["2020-01-01 23:59:60", "2020-01-01 10:00:00Z", "2020-01-01 10:00:00.1234567"],
    ),
    "int": (
        parsing.to_int,
        {"+007": 7, "-2147483648": -(2**31), "0" * 30 + "5": 5},
        ["2147483648", "4.0", "two", "4\n", "\t4"],
    ),
    "degrees": (
        partial(parsing.to_degrees, limit=90),
        {"-90": -90.0, "+1.50": 1.5},
        ["90.01", "1,5", ".5", "5.", "NaN", "1e1", "1d"],
    ),
    "zip key": (
        parsing.to_zip_key,
        {
            "01234": "1234",
            "1234.5": "1235",
            "-0.5": "-1",
            "-0.4": "0",
            "7.4" + "9" * 60: "7",
        },
        ["123XX", "2147483647.5", "9" * 60],
    ),
    "loose zip key": (
        parsing.to_loose_zip_key,
        {" 01234-5678 ": "1234", "00000": "0"},
        ["123456", "1234-567", "K1A 0B1"],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_parser_accepts_valid_input_and_returns_null_otherwise(spark, case):
    parse, valid_cases, invalid_inputs = CASES[case]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parse(col("text"))).collect()) == expected


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ é#\0', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ] + [['"' * 50_000, "x" * 50_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    line = col("line")
    actual = lines_df.select(
        parsing.is_csv_record(line, 3), parsing.parse_csv_fields(line)
    ).collect()
    assert [tuple(row) for row in actual] == [(True, record) for record in records]


def test_is_csv_record_rejects_malformed_lines(spark):
    malformed = ["", "a,b", "a,b,c,d", 'a,"b,c', 'a,b"b,c', 'a,"b"b,c', 'a, "b",c']
    lines_df = spark.createDataFrame([(line,) for line in malformed], "line string")
    assert lines_df.filter(parsing.is_csv_record(col("line"), 3)).count() == 0
