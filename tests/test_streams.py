"""Streaming table tests for batch replay, retried downloads and late data. Rows are synthetic."""

import datetime
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from roadtide.jobs import streams
from roadtide.sources.ledger import CommitLog, StaleTableError
from roadtide.sources.schemas import SCHEMAS
from roadtide.streaming import tables as live_tables
from tests.comparing import collect_sorted_tuples
from tests.tables import make_booking, csv_line


def make_stream_runner(spark, base_dir, table: str, build_live_table):
    """Return a function that appends input rows, restarts the stream and reads its output table."""

    def ingest(rows: list):
        batch_df = spark.createDataFrame(rows, SCHEMAS[table]).repartition(1)
        batch_df.write.parquet(f"{base_dir}/landing", "append")
        stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(
            f"{base_dir}/landing"
        )
        live_table = build_live_table(stream_df, f"{base_dir}/table")
        live_table.writer.trigger(availableNow=True).start().awaitTermination()
        return live_table.read()

    return ingest


def test_batch_replay_is_idempotent_and_late_rows_update_windows(
    spark, tmp_path, monkeypatch
):
    ingest = make_stream_runner(
        spark, tmp_path, "raw_reservations", live_tables.order_windows
    )
    original_commit = CommitLog.commit

    def commit_then_fail(commit_log, **kwargs):
        original_commit(commit_log, **kwargs)
        raise RuntimeError("stopped before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "commit", commit_then_fail)
        ingest(
            [make_booking(ogc_fid=1), make_booking(ogc_fid=2, orderdate="2021-03-01")]
        )
    late_booking = make_booking(
        ogc_fid=3, orderdate="2020-03-07 23:59:59", numberofpeople=""
    )
    windows = {
        start: tuple(counts) for _, start, *counts in ingest([late_booking]).collect()
    }
    assert len(windows) == 13 + 7
    assert windows[datetime.date(2020, 2, 29)] == (1, 2)
    assert windows[datetime.date(2020, 3, 1)] == (2, 3)
    assert windows[datetime.date(2020, 3, 2)] == (1, 1)


def test_redelivered_lines_are_deduplicated_after_restart(spark, tmp_path):
    ingest = make_stream_runner(
        spark, tmp_path, "reservation_csv", live_tables.export_files
    )
    valid = ("a.csv", 2, csv_line(make_booking()))
    malformed = ("a.csv", 9, "cut,short")
    assert collect_sorted_tuples(ingest([malformed, valid])) == [
        ("a.csv", 2, 1, 1, 9, 9)
    ]
    retry_batch = [valid, malformed, ("a.csv", 1, "header"), ("a.csv", 3, "")]
    assert collect_sorted_tuples(ingest(retry_batch)) == [("a.csv", 4, 1, 2, 9, 3)]
    assert spark.read.parquet(f"{tmp_path}/table/records").count() == 1
    assert spark.read.parquet(f"{tmp_path}/table/broken_lines").count() == 2


def test_new_files_are_streamed_and_trips_are_emitted_once(spark, input_dir, tmp_path):
    for table in ("raw_zip_points", "boundary"):
        shutil.copy(input_dir / f"{table}.parquet", tmp_path)
    snapshots = []
    for batch_index, facilities in enumerate((["a", "a", "b"], ["b", "c"])):
        rows = [
            make_booking(ogc_fid=10 * batch_index + n, facilityid=f)
            for n, f in enumerate(facilities)
        ]
        batch_df = spark.createDataFrame(rows, SCHEMAS["raw_reservations"]).repartition(
            1
        )
        batch_df.write.parquet(f"{tmp_path}/raw_reservations.parquet", "append")
        trips = streams.stream_new_trips(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        snapshots.append(sorted(trip.facilityid for trip in trips.collect()))
    assert snapshots == [["a", "b"], ["a", "b", "c"]]


def test_single_file_input_is_split_into_batches_and_overwritten_file_is_rejected(
    spark, tmp_path
):
    def overwrite_and_stream(row_count: int):
        rows = [make_booking(ogc_fid=row_id) for row_id in range(row_count)]
        input_df = spark.createDataFrame(rows, SCHEMAS["raw_reservations"]).repartition(
            1
        )
        input_df.write.parquet(f"{tmp_path}/raw_reservations.parquet", "overwrite")
        return streams.stream_order_windows(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )

    assert {row.reservations for row in overwrite_and_stream(60).collect()} == {60}
    stream_dir = tmp_path / "out" / "live_order_windows"
    assert CommitLog(spark, f"{stream_dir}/table").commit_count() == 4
    assert len(list((stream_dir / "landing").iterdir())) == 2
    with pytest.raises(StaleTableError, match="raw_reservations.parquet"):
        overwrite_and_stream(70)
