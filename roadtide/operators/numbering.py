"""Consecutive row numbering without moving a table or large group into one window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from roadtide.runtime import broadcast_if_small, materialize


def number_rows(
    df: DataFrame,
    number_col: str,
    order_by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in each `within` group and add the group's row count as `out_of`.

    Without `order_by` or `within`, rows are numbered in their existing order, with no shuffle.
    """
    if sort_cols := [*within, *order_by]:
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    with_partition_id = df.withColumn("task", spark_partition_id())
    return number_runs(with_partition_id, number_col, "task", within).drop("task")


def number_runs(
    df: DataFrame, number_col: str, run_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows across runs, where each run is a contiguous block produced by one task.

    Runs are ordered by `run_col`. Rows are first materialized with their position in the partition,
    so task retries cannot change the numbering. The window processes only the run sizes: one row
    per task or file split.
    """
    materialized = materialize(df.withColumn(number_col, monotonically_increasing_id()))
    return apply_run_offsets(materialized, number_col, run_col, within)


def apply_run_offsets(
    df: DataFrame, number_col: str, run_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Offset the materialized `number_col`, consecutive within each run, into a sequence from 1."""
    run_stats = df.groupBy(*within, run_col).agg(
        count("*").alias("size"), F.min(number_col).alias("first")
    )
    window = Window.partitionBy(*within)
    preceding_count = F.sum("size").over(window.orderBy(run_col)) - col("size")
    offset = preceding_count + 1 - col("first")
    total = F.sum("size").over(window)
    offsets = materialize(
        run_stats.select(*within, run_col, offset.alias("shift"), total.alias("out_of"))
    )
    with_offsets = df.join(broadcast_if_small(offsets), [*within, run_col])
    other_cols = [column for column in df.columns if column != number_col]
    return with_offsets.select(
        *other_cols, (col(number_col) + col("shift")).alias(number_col), "out_of"
    )
