"""Pipeline stages that turn the raw export into cleaned reservations and their places."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from roadtide.operators import demand, reservations
from roadtide.operators.numbering import apply_run_offsets
from roadtide.plans.country import CountryStages
from roadtide.plans.stages import Stages, stage
from roadtide.runtime import run_concurrently
from roadtide.sources import csv_export

# Reservation columns used by downstream analyses. Descriptive text columns are excluded.
FACT_COLUMNS = (
    "ogc_fid",
    "facilityid",
    "inventorytype",
    "customerzip",
    "customerstate",
    "startdate",
    "enddate",
    "orderdate",
    "numberofpeople",
    *reservations.POINT_COLUMNS,
)


class BookingStages(Stages):
    reads = ("raw_reservations", "raw_zip_points", "boundary")

    def __init__(self, country: CountryStages, respell_zips: bool):
        super().__init__(country.inputs, country.warehouse, respell_zips=respell_zips)
        self.country = country

    @cached_property
    def raw(self) -> DataFrame:
        """The initial export. Malformed lines are quarantined when it is read from CSV."""
        if self.inputs.is_download("raw_reservations"):
            self.build("broken_reservation_lines")
        return self.inputs.read_spread("raw_reservations")

    @stage
    def zip_points(self) -> DataFrame:
        return reservations.zip_points(self.inputs.read("raw_zip_points"))

    @property
    def lookups(self) -> list[DataFrame]:
        """The lookup tables needed for cleaning: zip points and the country outline."""
        return run_concurrently(
            self.spark, lambda: self.zip_points, lambda: self.country.outline
        )

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Apply the cleaning rules to a batch or streaming DataFrame of raw reservations."""
        if self.settings["respell_zips"]:
            raw_df = reservations.respell_zips(raw_df)
        return reservations.screen(raw_df, *self.lookups)

    @cached_property
    def screened(self) -> DataFrame:
        return self.screen(self.raw)

    @stage
    def screened_rows(self) -> DataFrame:
        """Parse all rows once, add the partition ID and number the valid rows within each partition.

        The ID counter only increments when its `when` branch is evaluated, so no sort is needed.
        """
        row_id = when(isnull("reason"), monotonically_increasing_id())
        return self.screened.withColumns(
            {"task": spark_partition_id(), "row_number": row_id}
        )

    @stage
    def broken_reservation_lines(self) -> DataFrame:
        return csv_export.broken_lines(self.inputs.first_export_lines)

    @stage
    def clean_reservations(self) -> DataFrame:
        """The cleaned reservations with all their columns and a `row_number`."""
        numbered = apply_run_offsets(
            reservations.kept(self.screened_rows), "row_number", "task"
        )
        other_columns = numbered.drop("ogc_fid", "row_number", "task", "out_of").columns
        return numbered.select("ogc_fid", "row_number", *other_columns)

    @stage
    def reservation_facts(self) -> DataFrame:
        return reservations.kept(self.screened).select(*FACT_COLUMNS)

    @partial(stage, folder_per="reason")
    def reservation_rejects(self) -> DataFrame:
        return reservations.rejected(self.screened_rows).drop("task", "row_number")

    @property
    def cleaned(self) -> DataFrame:
        """The fact columns of the cleaned reservations, backed by a persisted table for reuse."""
        if self.finished("clean_reservations"):
            return self.clean_reservations.select(*FACT_COLUMNS)
        return self.reservation_facts

    @property
    def stays(self) -> DataFrame:
        """Stays derived from persisted cleaned reservations if available, otherwise from the export."""
        is_persisted = self.finished("clean_reservations") or self.finished(
            "reservation_facts"
        )
        return reservations.stays(
            self.cleaned if is_persisted else reservations.kept(self.screened)
        )

    @property
    def facility_days(self) -> DataFrame:
        return demand.daily_presence(self.stays, ["facilityid"])

    @stage
    def places(self) -> DataFrame:
        return reservations.places(self.cleaned)
