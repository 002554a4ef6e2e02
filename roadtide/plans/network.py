"""Stages that build a routable road network from OpenStreetMap lines."""

import threading

from pyspark.sql import DataFrame

from roadtide.operators import network, roads, snapping
from roadtide.operators.routing import TiledNetwork
from roadtide.plans.country import CountryStages
from roadtide.plans.extract import ExtractStages
from roadtide.plans.stages import Stages, stage


class NetworkStages(Stages):
    reads = ("raw_lines", "boundary")

    def __init__(self, country: CountryStages, links_per_tile: int):
        super().__init__(country.inputs, country.warehouse)
        self.country = country
        self.extract = ExtractStages(self.inputs, self.warehouse)
        self.links_per_tile = links_per_tile
        self._tiled, self._tiling = None, threading.Lock()

    @property
    def loaded_lines(self) -> DataFrame:
        if self.inputs.is_download("raw_lines"):
            return roads.filter_major_roads(self.extract.extract_lines)
        return roads.filter_major_roads(self.inputs.read_spread("raw_lines"))

    @stage
    def projected_lines(self) -> DataFrame:
        return roads.project_lines(self.loaded_lines, self.country.outline)

    @stage
    def roads(self) -> DataFrame:
        return roads.build_roads(self.projected_lines, self.country.outline)

    @stage
    def road_rejects(self) -> DataFrame:
        return roads.rejected_lines(self.projected_lines, self.roads)

    @stage
    def junction_cells(self) -> DataFrame:
        return snapping.junction_cells(network.road_endpoints(self.roads))

    @stage
    def vertices(self) -> DataFrame:
        return network.number_junctions(self.junction_cells)

    @stage
    def topology(self) -> DataFrame:
        return network.build_topology(self.roads, self.junction_cells, self.vertices)

    @stage
    def links(self) -> DataFrame:
        return network.fastest_links(self.topology)

    @property
    def tiled(self) -> TiledNetwork:
        """The tiled network and its overlay graph, built once for all path searches in a study."""
        with self._tiling:
            if self._tiled is None:
                links = self.links
                row_counts = self.warehouse.row_counts
                self._tiled = TiledNetwork(
                    links, row_counts["links"], self.links_per_tile
                )
            return self._tiled
