"""Pipeline stages that spatially join roads and places to the focus areas."""

from pyspark.sql import DataFrame

from roadtide.operators import areas, regions
from roadtide.plans.bookings import BookingStages
from roadtide.plans.network import NetworkStages
from roadtide.plans.stages import Stages, stage
from roadtide.runtime import run_concurrently


class AreaStages(Stages):
    reads = ("focus_areas", "raw_lines", *BookingStages.reads)

    def __init__(self, bookings: BookingStages, network: NetworkStages):
        super().__init__(bookings.inputs, bookings.warehouse, **bookings.settings)
        self.bookings = bookings
        self.network = network

    @stage
    def area_index(self) -> DataFrame:
        return regions.index_areas(self.inputs.read("focus_areas"))

    @stage
    def roads_by_area(self) -> DataFrame:
        roads, index = run_concurrently(
            self.spark, lambda: self.network.roads, lambda: self.area_index
        )
        return areas.roads_by_area(roads, index)

    @stage
    def point_areas(self) -> DataFrame:
        reservations, index = run_concurrently(
            self.spark, lambda: self.bookings.cleaned, lambda: self.area_index
        )
        return areas.areas_of_points(reservations, index)
