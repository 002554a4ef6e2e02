"""Stages that convert an OpenStreetMap PBF extract into tagged lines and a road network."""

from pyspark.sql import DataFrame

from roadtide.operators import junctions, roads
from roadtide.plans.country import CountryStages
from roadtide.plans.stages import Stages, stage
from roadtide.runtime import run_concurrently, materialize
from roadtide.sources import street_map


class ExtractStages(Stages):
    reads = ("road_extract",)

    @stage
    def extract_elements(self) -> DataFrame:
        return street_map.decode(self.inputs.read("road_extract"))

    @stage
    def unreadable_blocks(self) -> DataFrame:
        return street_map.unreadable_blocks(
            self.extract_elements, self.inputs.read("road_extract")
        )

    @stage
    def extract_ways(self) -> DataFrame:
        return street_map.assemble_ways(self.extract_elements)

    @stage
    def incomplete_ways(self) -> DataFrame:
        return self.extract_ways.filter("reason IS NOT NULL").drop("_ogr_geometry_")

    @stage
    def extract_lines(self) -> DataFrame:
        """Return complete lines. Written last, so success implies both quarantine tables exist."""
        ways, *_ = self.build("extract_ways", "incomplete_ways", "unreadable_blocks")
        return street_map.to_raw_lines(ways)


class JunctionStages(Stages):
    reads = ("road_extract", "boundary")

    def __init__(self, extract: ExtractStages, country: CountryStages):
        super().__init__(extract.inputs, extract.warehouse)
        self.extract = extract
        self.country = country

    @stage
    def extract_roads(self) -> DataFrame:
        lines, outline = run_concurrently(
            self.spark, lambda: self.extract.extract_lines, lambda: self.country.outline
        )
        projected = materialize(
            roads.project_lines(roads.filter_major_roads(lines), outline)
        )
        return roads.build_roads(projected, outline)

    @stage
    def noded_roads(self) -> DataFrame:
        return junctions.with_nodes(self.extract_roads, self.extract.extract_ways)

    @stage
    def junction_nodes(self) -> DataFrame:
        return junctions.find_junctions(self.noded_roads)

    @stage
    def road_pieces(self) -> DataFrame:
        return junctions.pieces(self.noded_roads, self.junction_nodes)
