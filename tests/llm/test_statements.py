"""Compare the dedup reports with their reference SQL on the small corpus plus edge-case rows."""

import duckdb
import pyarrow.parquet as pq
import pytest

from roadtide.llm import jobs, statements
from tests.comparing import assert_same_rows
from tests.llm import corpus


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(
            jobs.repeated_passages, statements.REPEATED_PASSAGES, id="passages"
        ),
        pytest.param(
            jobs.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS, id="groups"
        ),
    ],
)
def test_report_matches_reference_sql(
    spark, small_dir, tables, tmp_path, report, statement
):
    source_table = pq.read_table(
        small_dir / "documents.parquet", columns=corpus.DOCUMENT_SCHEMA.names
    )
    docs = [tuple(row.values()) for row in source_table.to_pylist()] + tables[0]
    folder = corpus.write_corpus(tmp_path, docs, [])
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    assert_same_rows(report(spark, folder), connection.sql(statement).to_arrow_table())
