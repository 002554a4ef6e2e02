"""Backfill a streaming table by replaying a stored input as a stream."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from roadtide.runtime import parallelism
from roadtide.sources.files import Location
from roadtide.sources.inputs import Inputs
from roadtide.sources.ledger import StaleTableError, require_same_lineage
from roadtide.sources.schemas import SCHEMAS
from roadtide.streaming.tables import StreamingTable

DELIVERIES = 2
MIN_BATCHES = 4
# Maximum files per core in a micro-batch, regardless of the size of the backfill.
MAX_FILES_PER_CORE = 4


def backfill(
    inputs: Inputs,
    table: str,
    folder: str,
    build_table: Callable[[DataFrame, str], StreamingTable],
    lineage: dict | None = None,
) -> DataFrame:
    """Replay all rows of an input into a streaming table under `folder`, and return that table.

    Input files not yet ingested are split into staged deliveries, which are moved to
    `<folder>/landing` one at a time. For each delivery the query restarts from its checkpoint,
    processes the available data and stops, as a scheduled job would. A later run resumes pending
    work and ingests new files. A stream cannot retract rows, so the run fails if an ingested file
    has been modified or deleted, or if `lineage` (the table's other dependencies) has changed.
    """
    spark = _stream_session(inputs.spark)
    landing_dir = f"{folder}/landing"
    require_same_lineage(spark, folder, lineage or {})
    num_loads = _stage_new_files(inputs, table, folder)
    Location(spark, landing_dir).make_folder()
    partitions = [
        (n, f"delivery={k}") for n in range(num_loads) for k in range(DELIVERIES)
    ]
    deliveries = {
        f"{n}-{name}": Location(spark, f"{folder}/waiting/{n}/{name}")
        for n, name in partitions
    }
    deliveries = {
        name: delivery for name, delivery in deliveries.items() if delivery.exists()
    }
    num_files = sum(delivery.file_count() for delivery in deliveries.values())
    streaming_table = build_table(
        _read_stream(spark, table, landing_dir, num_files), f"{folder}/table"
    )

    def process_available() -> None:
        streaming_table.writer.trigger(availableNow=True).start().awaitTermination()

    for name, delivery in deliveries.items():
        delivery.move_to(f"{landing_dir}/{name}")
        process_available()
    if not deliveries:
        process_available()
    return streaming_table.read()


def _stage_new_files(inputs: Inputs, table: str, folder: str) -> int:
    """Stage new input files as one load, split into deliveries, and return the total load count.

    A load is committed once its manifest, which lists all files seen so far, is written.
    """
    spark = inputs.spark
    current_files = inputs.files(table)
    manifests = Location(spark, f"{folder}/intakes")
    num_loads = manifests.file_count() if manifests.exists() else 0
    known_files = (
        json.loads(Location(spark, f"{manifests.uri}/{num_loads - 1}").read_text())
        if num_loads
        else {}
    )
    if changed_files := [
        path
        for path, metadata in known_files.items()
        if current_files.get(path) != metadata
    ]:
        raise StaleTableError(folder, changed_files)
    new_files = sorted(current_files.keys() - known_files.keys())
    if not new_files:
        return num_loads
    df = (
        inputs.read_added(table, new_files)
        if known_files
        else inputs.read_spread(table)
    )
    bucket = pmod(xxhash64(*df.columns), lit(MIN_BATCHES))
    bucketed_df = df.withColumns({"delivery": bucket % DELIVERIES, "batch": bucket})
    bucketed_df.write.parquet(
        f"{folder}/waiting/{num_loads}", "overwrite", ["delivery", "batch"]
    )
    Location(spark, f"{manifests.uri}/{num_loads}").write_text(
        json.dumps(current_files)
    )
    return num_loads + 1


def _stream_session(spark: SparkSession) -> SparkSession:
    """Clone the session, sizing state partitions to the cluster since they are never coalesced."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", parallelism(spark))
    return session


def _read_stream(
    spark: SparkSession, table: str, folder: str, num_files: int
) -> DataFrame:
    files_per_trigger = min(
        max(num_files // MIN_BATCHES, 1), MAX_FILES_PER_CORE * parallelism(spark)
    )
    # Moved files keep their original modification time, so files of any age must be accepted.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[table]).parquet(folder, recursiveFileLookup=True)
