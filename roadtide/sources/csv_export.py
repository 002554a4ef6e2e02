"""Bulk reservation exports: CSV files with a header and 18 text fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, url_decode, when

from roadtide.functions import parsing
from roadtide.operators.numbering import number_rows, number_runs
from roadtide.sources.schemas import RESERVATION_FIELDS, ROW_KEYS

LINE_KEY = ROW_KEYS["reservation_csv"]


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, validating the header against the schema. Unparseable values become null."""
    return spark.read.csv(path, schema, header=True, escape='"', enforceSchema=False)


def as_reservations(classified: DataFrame) -> DataFrame:
    """Convert export records to raw reservations, assigning each a row ID."""
    reservations = number_rows(records(classified).drop(*LINE_KEY), "ogc_fid")
    return reservations.select("ogc_fid", *RESERVATION_FIELDS)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files or a directory as numbered text lines. Large files are read in splits."""
    lines = spark.read.text(paths).select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("csv_line"),
    )
    return number_runs(lines, "line_no", "split", ["file_name"]).select(
        *LINE_KEY, "csv_line"
    )


def classify(lines: DataFrame) -> DataFrame:
    """Add `line_kind`: header, record or broken."""
    return lines.withColumn(
        "line_kind",
        when(col("line_no") == 1, "header")
        .when(parsing.is_csv_record(col("csv_line"), len(RESERVATION_FIELDS)), "record")
        .otherwise("broken"),
    )


def records(classified: DataFrame) -> DataFrame:
    """Parse valid records into the declared string columns, without trimming or casting."""
    parsed = classified.filter("line_kind = 'record'").select(
        *LINE_KEY, parsing.parse_csv_fields(col("csv_line")).alias("fields")
    )
    columns = (f"fields[{i}] AS {name}" for i, name in enumerate(RESERVATION_FIELDS))
    return parsed.selectExpr(*LINE_KEY, *columns)


def broken_lines(classified: DataFrame) -> DataFrame:
    return classified.filter("line_kind = 'broken'").select(*LINE_KEY, "csv_line")


def load_report(classified: DataFrame) -> DataFrame:
    """Count lines, records and malformed lines per file, and locate the first malformed line."""
    return merge_load_reports(
        classified.selectExpr(
            "file_name",
            "1 AS n_lines",
            "int(line_kind = 'record') AS n_records",
            "int(line_kind = 'broken') AS n_broken",
            "line_no AS last_line_no",
            "if(line_kind = 'broken', line_no, NULL) AS first_broken_line",
        )
    )


def merge_load_reports(reports: DataFrame) -> DataFrame:
    """Merge partial load reports that cover disjoint lines of the same files."""
    return reports.groupBy("file_name").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_lines", "n_records", "n_broken")
        ),
        F.max("last_line_no").alias("last_line_no"),
        F.min("first_broken_line").alias("first_broken_line"),
    )
