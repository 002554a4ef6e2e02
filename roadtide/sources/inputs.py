"""Loading and validation of the raw tables in an input directory."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtide.runtime import parallelism
from roadtide.sources import csv_export, street_map
from roadtide.sources.files import Location
from roadtide.sources.schemas import RESERVATION_FIELDS, ROW_KEYS, SCHEMAS

# Fallback paths, in the original download format, used when `<table>.parquet` does not exist.
DOWNLOAD_PATHS = {
    "raw_reservations": "raw_reservations.csv",
    "reservation_csv": "reservation_csv",
    "raw_lines": "raw_lines.osm.pbf",
    "road_extract": "raw_lines.osm.pbf",
    "raw_zip_points": "raw_zip_points.csv",
    "boundary": "boundary.csv",
    "focus_areas": "focus_areas.csv",
}

OUTLINE_TABLES = ("boundary", "focus_areas")

# Minimum compressed size in bytes that justifies a separate task.
TASK_BYTES = 512 * 1024


class InputError(ValueError):
    """An input table is missing, does not match its declared schema or is otherwise invalid."""


class Inputs:
    """Reads each raw table with its declared schema, from Parquet or its download format."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")

    def _find(self, table: str) -> str | None:
        paths = (
            f"{self.folder}/{name}"
            for name in (f"{table}.parquet", DOWNLOAD_PATHS[table])
        )
        return next(
            (path for path in paths if Location(self.spark, path).exists()), None
        )

    def is_download(self, table: str) -> bool:
        return (self._find(table) or "").endswith(DOWNLOAD_PATHS[table])

    def path(self, table: str) -> str:
        if path := self._find(table):
            return path
        raise InputError(
            f"{self.folder} has neither {table}.parquet nor {DOWNLOAD_PATHS[table]}"
        )

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        if path.endswith(".parquet"):
            return self.spark.read.schema(SCHEMAS[table]).parquet(path)
        if table == "raw_lines":
            raise InputError(
                f"the lines of {path} must first be assembled from its blocks"
            )
        if table == "road_extract":
            return street_map.read_blocks(self.spark, path)
        if table == "reservation_csv":
            return csv_export.read_lines(self.spark, path)
        if table == "raw_reservations":
            return csv_export.as_reservations(self.first_export_lines)
        df = csv_export.read_table(self.spark, path, SCHEMAS[table])
        if table in OUTLINE_TABLES and (errors := self._bad_corners(table, df)):
            raise InputError(*errors)
        return df

    @cached_property
    def first_export_lines(self) -> DataFrame:
        """The classified lines of `raw_reservations.csv`. A Parquet table has none."""
        path = self.path("raw_reservations")
        if path.endswith(".parquet"):
            return csv_export.classify(
                self.spark.read.schema(SCHEMAS["reservation_csv"]).parquet()
            )
        header = self.spark.read.csv(path, header=True).columns
        if tuple(name.lower() for name in header) != RESERVATION_FIELDS:
            raise InputError(
                f"{path} must have the columns {', '.join(RESERVATION_FIELDS)}"
            )
        return csv_export.classify(csv_export.read_lines(self.spark, path))

    @staticmethod
    def _bad_corners(table: str, vertices: DataFrame) -> list[str]:
        """Report the first null or non-finite vertex, as dropping it would reshape its region."""
        is_finite = " AND ".join(
            f"abs({name}) < double('inf')" for name in vertices.columns
        )
        invalid = vertices.filter(f"({is_finite}) IS NOT TRUE").take(1)
        return [
            f"{table} has a corner that cannot be read: {row.asDict()}"
            for row in invalid
        ]

    def files(self, table: str) -> dict[str, list[int]]:
        return Location(self.spark, self.path(table)).files()

    def read_added(self, table: str, files: list[str]) -> DataFrame:
        """Read only the given newly added files of an input table."""
        if self.path(table).endswith(".parquet"):
            return self.spark.read.schema(SCHEMAS[table]).parquet(*files)
        if table == "reservation_csv":
            return csv_export.read_lines(self.spark, files)
        raise InputError(
            f"{self.path(table)} is numbered as a whole, so no file can be added"
        )

    def read_spread(self, table: str) -> DataFrame:
        """Read a table that is expensive to parse, using all cores even if it is not splittable.

        Only a single Parquet file with very few row groups is repartitioned.
        """
        df, path = self.read(table), self.path(table)
        location = Location(self.spark, path)
        if path.endswith(".parquet") and location.is_file():
            num_partitions = min(parallelism(self.spark), location.size() // TASK_BYTES)
            if num_partitions > 2 * location.row_groups():
                return df.repartition(num_partitions, *ROW_KEYS[table])
        return df

    def check(self, tables: Sequence[str]) -> None:
        """Validate table schemas and outline vertices, raising `InputError` with the details."""
        errors = [error for table in tables for error in self._faults(table)]
        if errors:
            raise InputError("; ".join(errors))
        for table in set(tables) & set(OUTLINE_TABLES):
            self.read(table)

    def _faults(self, table: str) -> list[str]:
        path = self.path(table)
        expected = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromDDL(SCHEMAS[table])
        }
        if path.endswith(".parquet"):
            actual = dict(self.spark.read.parquet(path).dtypes)
        elif path.endswith(".csv"):
            header = {
                name.lower() for name in self.spark.read.csv(path, header=True).columns
            }
            actual = {name: expected.get(name) for name in header | {"ogc_fid"}}
        else:
            return []
        return [
            f"{table}.{name} must be {dtype} but is {actual.get(name, 'missing')}"
            for name, dtype in expected.items()
            if actual.get(name) != dtype
        ]

    def fingerprint(self, table: str) -> list:
        """Return the table's URI, size and modification time, used to detect stale stages."""
        if not (path := self._find(table)):
            return []
        location = Location(self.spark, path)
        return [location.uri, location.size(), location.modified()]
