"""The output directory of a study, with one Parquet table per stage."""

import json
import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from roadtide.runtime import scratch_folder
from roadtide.sources.files import Location

log = logging.getLogger(__name__)

# Written to a stage's directory after its data. A stage without a manifest is incomplete.
STAGE_MANIFEST = "_stage.json"


class Warehouse:
    """Writes tables and tracks completed stages so that each is built only once.

    Without a `folder`, tables go to a scratch directory. With `resume`, a stage completed by a
    previous run with the same lineage (inputs and settings) is reused instead of rebuilt.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, resume: bool = False
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else scratch_folder(spark)
        self.row_counts: dict[str, int] = {}
        self._resume = resume
        self._stages: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def fingerprint(self, name: str) -> dict[str, list[int]]:
        """Return a table's file listing, used for change detection."""
        return Location(self.spark, self.path(name)).files()

    def write(
        self,
        name: str,
        rows: DataFrame,
        folder_per: str | None = None,
        mode: str = "overwrite",
    ) -> None:
        """Write a table, partitioned by the `folder_per` column if given. Overwrites by default."""
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        writer = observed_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), mode, folder_per)
        self.row_counts[name] = observation.get["rows"]
        log.info("wrote %s: %d rows", name, self.row_counts[name])

    def save(
        self, name: str, rows: DataFrame, folder_per: str | None = None
    ) -> DataFrame:
        """Write a table and read it back."""
        self.write(name, rows, folder_per)
        return self._read(name, rows.schema)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        lineage: dict,
        folder_per: str | None = None,
    ) -> DataFrame:
        """Return a stage's stored output, building it first if it is not yet complete."""
        with self._locks.setdefault(name, threading.Lock()):
            if not self.finished(name, lineage):
                df = self.save(name, build(), folder_per)
                self._write_receipt(name, df.schema, lineage)
                self._stages[name] = df
            return self._stages[name]

    def finished(self, name: str, lineage: dict) -> bool:
        """Return whether a stage is complete and can be read without building it."""
        if name not in self._stages and self._resume:
            manifest = self._read_receipt(name)
            if manifest and manifest["basis"] == lineage:
                self._stages[name] = self._read(
                    name, StructType.fromJson(manifest["schema"])
                )
                self.row_counts[name] = manifest["rows"]
                log.info("kept %s: %d rows", name, manifest["rows"])
        return name in self._stages

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _write_receipt(self, name: str, schema: StructType, lineage: dict) -> None:
        manifest = {
            "basis": lineage,
            "rows": self.row_counts[name],
            "schema": schema.jsonValue(),
        }
        Location(self.spark, f"{self.path(name)}/{STAGE_MANIFEST}").write_text(
            json.dumps(manifest)
        )

    def _read_receipt(self, name: str) -> dict | None:
        location = Location(self.spark, f"{self.path(name)}/{STAGE_MANIFEST}")
        try:
            return json.loads(location.read_text()) if location.exists() else None
        except json.JSONDecodeError:
            return None
