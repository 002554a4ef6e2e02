"""Stages: results that are built on first use and then read from their stored table."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame

from roadtide.runtime import run_concurrently
from roadtide.sources.inputs import Inputs
from roadtide.sources.warehouse import Warehouse


class Stages:
    """A group of stages that follow from the same input tables and settings."""

    reads: tuple[str, ...] = ()

    def __init__(self, inputs: Inputs, warehouse: Warehouse, **settings):
        self.spark = inputs.spark
        self.inputs = inputs
        self.warehouse = warehouse
        self.settings = settings

    @cached_property
    def basis(self) -> dict:
        """What a stored stage of this group must have been built from to be used again."""
        return {
            table: self.inputs.fingerprint(table) for table in self.reads
        } | self.settings

    def build(self, *names: str) -> list[DataFrame]:
        """The named stages, of which the missing ones are built side by side."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def finished(self, name: str) -> bool:
        return self.warehouse.finished(name, self.basis)


def stage(
    build: Callable[[Stages], DataFrame], folder_per: str | None = None
) -> property:
    """Turn a method into a property whose rows are stored as a table of the method's name."""

    def stored(self: Stages) -> DataFrame:
        return self.warehouse.stage(
            build.__name__, partial(build, self), self.basis, folder_per
        )

    return property(stored, doc=build.__doc__)
