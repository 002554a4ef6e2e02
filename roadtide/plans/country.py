"""The country boundary stage, used to spatially filter both reservations and roads."""

from pyspark.sql import DataFrame

from roadtide.operators import regions
from roadtide.plans.stages import Stages, stage


class CountryStages(Stages):
    reads = ("boundary",)

    @stage
    def outline(self) -> DataFrame:
        """Index all boundary rings as a single region."""
        return regions.index_outline(self.inputs.read("boundary"))
