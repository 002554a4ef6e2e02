"""Sinks for users and downstream tools: tables partitioned by day or state, and image files."""

import datetime
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, when

from roadtide.runtime import repartition_by_range
from roadtide.sources.files import Location, task_file_system
from roadtide.sources.warehouse import Warehouse


def _repartition_by_day(counts: DataFrame) -> DataFrame:
    return repartition_by_range(counts, "flow_date", F.hash(*counts.columns))


def write_daily_partitions(warehouse: Warehouse, name: str, counts: DataFrame) -> None:
    """Write materialized counts partitioned by `flow_date`, splitting skewed days across tasks."""
    warehouse.write(name, _repartition_by_day(counts), folder_per="flow_date")


def overwrite_daily_partitions(
    warehouse: Warehouse, name: str, counts: DataFrame
) -> None:
    """Overwrite only the `flow_date` partitions present in `counts`."""
    writer = _repartition_by_day(counts).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(warehouse.path(name), "overwrite", "flow_date")


def overwrite_day_partition(
    warehouse: Warehouse, name: str, counts: DataFrame, day: datetime.date
) -> None:
    """Overwrite only the partition for `day`, even if `counts` has no rows for it."""
    day_counts = counts.filter(col("flow_date") == day).drop("flow_date")
    warehouse.write(f"{name}/flow_date={day.isoformat()}", day_counts)


def safe_folder_name(text: Column) -> Column:
    """Return a name safe on any file system: keep plain codes and hash other non-empty values."""
    return (
        when(text == "", "unknown")
        .when(text.rlike(r"\A[A-Z0-9]{1,32}\z"), text)
        .otherwise(concat(lit("other-"), md5(text)))
    )


def write_images(images: DataFrame, folder: str) -> None:
    """Write each row's `png` to its `file_name` on the executors. Task retries are idempotent."""
    location = Location(images.sparkSession, folder)
    location.make_folder()
    uri = location.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = task_file_system(uri)
        for batch in batches:
            for image in batch.to_pylist():
                with file_system.open_output_stream(
                    f"{path}/{image['file_name']}"
                ) as file:
                    file.write(image["png"])
            yield batch.select(["file_name"])

    written_files = images.select("file_name", "png").mapInArrow(
        write_partition, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
