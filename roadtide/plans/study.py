"""The study pipeline: all stages between one input directory and one output directory."""

from pyspark.sql import SparkSession

from roadtide.operators.routing import LINKS_PER_TILE
from roadtide.plans.areas import AreaStages
from roadtide.plans.bookings import BookingStages
from roadtide.plans.clustering import ClusteringConfig, ClusterStages
from roadtide.plans.country import CountryStages
from roadtide.plans.export import ExportStages
from roadtide.plans.network import NetworkStages
from roadtide.plans.travel import TravelStages
from roadtide.sources.inputs import OUTLINE_TABLES, Inputs
from roadtide.sources.warehouse import Warehouse


class Study:
    """Exposes each stage as a DataFrame, building it and its dependencies on first access.

    Every job also accepts these options:

    :param output_dir: where tables are written. If omitted, they are deleted on application exit.
    :param resume: reuse completed stages in `output_dir` that were built from the same inputs.
    :param respell_zips: also accept zip codes with spaces, leading zeros or a suffix.
    :param links_per_tile: maximum number of road links per network tile.
    :param clustering: any field of `ClusteringConfig`.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        resume: bool = False,
        respell_zips: bool = False,
        links_per_tile: int = LINKS_PER_TILE,
        **clustering,
    ):
        self.spark = spark
        self.clustering = ClusteringConfig(**clustering)
        self.inputs = Inputs(spark, input_dir)
        self.inputs.check([t for t in OUTLINE_TABLES if self.inputs.is_download(t)])
        self.warehouse = Warehouse(spark, output_dir, resume)
        self.country = CountryStages(self.inputs, self.warehouse)
        self.export = ExportStages(self.inputs, self.warehouse)
        self.bookings = BookingStages(self.country, respell_zips)
        self.network = NetworkStages(self.country, links_per_tile)
        self.clusters = ClusterStages(self.bookings, self.clustering)
        self.travel = TravelStages(self.clusters, self.network)
        self.areas = AreaStages(self.bookings, self.network)
