"""Helpers for comparing results with reference SQL queries and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadtide.jobs import sql
from roadtide.sources.schemas import SCHEMAS


class DuckDBRunner:
    """Runs the library's SQL statements in DuckDB, materializing each step once."""

    def __init__(self, input_dir: Path):
        self.connection = duckdb.connect()
        for table in SCHEMAS:
            self.connection.sql(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )

    def rows(self, name: str) -> pa.Table:
        for step, query in sql.steps(name).items():
            self.connection.sql(f"CREATE TABLE IF NOT EXISTS {step} AS {query}")
        return self.connection.table(name).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats must match to nine digits."""
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in expected.column_names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    assert actual_df.columns == expected.column_names
    actual, expected = actual_df.toArrow().sort_by(sort_keys), expected.sort_by(
        sort_keys
    )
    assert actual.schema.types == expected.schema.types
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-7, err_msg=name
        )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under `folder`, to detect rewrites."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
