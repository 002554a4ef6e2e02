"""Runtime utilities shared by all jobs: scratch tables, join hints and parallelism."""

import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from roadtide.sources.files import Location, TemporaryFolder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Every job can also run in a caller-provided session."""
    defaults = {
        "spark.ui.enabled": "false",
        # A study runs a few hundred small query plans, so reduce planning and codegen overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("roadtide").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_master(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadtide-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    return TemporaryFolder(spark, shared_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss, and it gives downstream
    joins actual size statistics instead of estimates.
    """
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, shared_folder(spark))
    rows.write.mode("append").parquet(temp_dir.path)
    table = spark.read.schema(rows.schema).parquet(temp_dir.path)
    _SCRATCH_TABLES[table] = temp_dir
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if temp_dir := _SCRATCH_TABLES.pop(table, None):
            temp_dir.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as it completes.

    Steps that materialize their result never reread these files, which would otherwise fill the
    disks until the next garbage collection. The setting is session-wide: a DataFrame that another
    thread evaluates twice in the meantime recomputes its shuffles, with the same result.
    """
    if spark.conf.get(SHUFFLE_CLEANUP).lower() == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, "false")


def materialize_observed(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize rows and compute one small aggregate in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, agg_expr.alias("value")))
    return materialized, observation.get["value"]


def materialize_counted(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize rows and count them, counting only those that match `where` if given."""
    return materialize_observed(rows, count("*") if where is None else count_if(where))


def _broadcast_limit(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a join hint to a materialized lookup table, or to a selection from one.

    It is broadcast if its files are within the session's broadcast threshold. Otherwise a
    sort-merge join is used, where adaptive query execution handles skewed keys. Either way the
    other side, often an exploded DataFrame whose size Spark underestimates, is never broadcast.
    """
    spark = table.sparkSession
    input_dirs = {file.rpartition("/")[0] for file in table.inputFiles()}
    if not input_dirs:
        return table
    size_bytes = sum(
        Location(spark, unquote(input_dir)).size() for input_dir in input_dirs
    )
    return table.hint("broadcast" if size_bytes <= _broadcast_limit(spark) else "merge")


def parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even before all executors register."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local_master(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame before a fan-out that Spark would otherwise run in one task."""
    return rows.repartition(parallelism(rows.sparkSession), *keys)


def repartition_by_range(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition like `repartition_for_fanout`, but into evenly sized ranges.

    Later keys split a skewed first key. The input is scanned twice.
    """
    return rows.repartitionByRange(parallelism(rows.sparkSession), *keys)


def compact(rows: DataFrame) -> DataFrame:
    """Repartition a small shuffle output to write one file per core, not per shuffle partition."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
