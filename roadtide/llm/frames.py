"""DataFrame helpers shared by the corpus operators."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
    zeroifnull,
)

from roadtide.runtime import SHUFFLE_CLEANUP as SHUFFLE_CLEANUP
from roadtide.runtime import short_lived_shuffles as short_lived_shuffles

# Match the partition number and the per-partition file number in a Spark output file name.
_FILE_NUMBER_PATTERNS = r"^part-(\d+)", r"-c(\d+)\."


def _column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def nest_columns(df: DataFrame, **temp_cols: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary columns."""
    columns = (
        _column(value) if isinstance(value, str) else value
        for value in temp_cols.values()
    )
    aliased_cols = (column.alias(name) for name, column in zip(temp_cols, columns))
    return df.select(struct("*").alias("row"), *aliased_cols)


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing columns of the same name."""
    replaced = {name.lower() for name in result_cols}
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    nested_df = nest_columns(df, result=struct_col).select("row", "result.*")
    return unnest_columns(nested_df, *nested_df.columns[1:])


def with_stored_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a [partition, file, row] sort key that restores a Parquet table's write order.

    Spark orders input files by size, so a sorted table is not read back in order. Computing the
    key needs no shuffle. Rows not read from a single Parquet table use their current order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        key_parts = (
            regexp_extract(metadata["file_name"], pattern, 1)
            for pattern in _FILE_NUMBER_PATTERNS
        )
        key_parts = (zeroifnull(part.try_cast("long")) for part in key_parts)
        return df.withColumn(output_col, array(*key_parts, metadata["row_index"]))
    except AnalysisException:
        fallback_key = array(
            spark_partition_id(), lit(0), monotonically_increasing_id()
        )
        return df.withColumn(output_col, fallback_key)


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count` from a materialized table.

    The cutoff comes from a histogram with eight bins per doubling, which avoids sorting the table.
    """
    bin_col = floor(8 * log2("count"))
    min_bin, total_rows = float("inf"), 0
    for bin_id, row_count in sorted(
        counts_df.groupBy(bin_col).count().collect(), reverse=True
    ):
        total_rows += row_count
        if total_rows <= limit:
            min_bin = bin_id
    return counts_df.filter(bin_col >= min_bin)
