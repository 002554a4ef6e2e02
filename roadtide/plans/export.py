"""Stages that ingest the CSV files of a reservation export."""

from pyspark.sql import DataFrame

from roadtide.plans.stages import Stages, stage
from roadtide.sources import csv_export


class ExportStages(Stages):
    reads = ("reservation_csv",)

    @stage
    def export_lines(self) -> DataFrame:
        """Classify the lines of all files, deduplicating lines that were downloaded twice."""
        return csv_export.classify(self.inputs.read("reservation_csv").distinct())

    @stage
    def export_records(self) -> DataFrame:
        return csv_export.records(self.export_lines)

    @stage
    def broken_export_lines(self) -> DataFrame:
        return csv_export.broken_lines(self.export_lines)
