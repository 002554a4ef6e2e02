"""Check that interrupted or repeated runs do not lose or duplicate rows."""

import datetime
import shutil

import pytest
from pyspark.sql.functions import lit
from roadtide.jobs import end_to_end
from roadtide.operators import quality
from roadtide.sources import ledger
from roadtide.sources.files import Location
from roadtide.sources.inputs import InputError
from roadtide.sources.warehouse import Warehouse
from tests import tables
from tests.comparing import get_file_mtimes, collect_sorted_tuples


class SimulatedCrash(Exception):
    pass


def crash_before_marker(monkeypatch, marker_suffix: str) -> None:
    """Simulate one crash between writing the data and the marker ending in `marker_suffix`."""
    original_write_text = Location.write_text
    crashes = []

    def write_or_crash(location, text):
        if location.uri.endswith(marker_suffix) and not crashes:
            crashes.append(marker_suffix)
            raise SimulatedCrash(marker_suffix)
        original_write_text(location, text)

    monkeypatch.setattr(Location, "write_text", write_or_crash)


def test_full_run_writes_nothing_if_input_schema_is_invalid(spark, tmp_path):
    input_dir = tables.write(tmp_path / "in")
    shutil.copyfile(input_dir / "focus_areas.parquet", input_dir / "boundary.parquet")
    with pytest.raises(
        InputError, match="boundary.ring_id must be bigint but is missing"
    ):
        end_to_end.full_run(spark, str(input_dir), output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_duplicate_or_null_key_raises(spark, ids):
    with pytest.raises(quality.DataQualityError):
        quality.require_unique_key(
            spark.createDataFrame([(n,) for n in ids], "id bigint"), "id"
        )


def test_stage_is_reused_only_when_resuming_with_same_parameters(spark, tmp_path):
    def run_stage(num_rows: int, k: int, resume: bool) -> int:
        warehouse = Warehouse(spark, str(tmp_path), resume)
        return warehouse.stage(
            "numbers", lambda: spark.range(num_rows), {"k": k}
        ).count()

    runs = [(1, 7, True), (2, 7, True), (3, 8, True), (4, 8, False)]
    assert [run_stage(*args) for args in runs] == [1, 1, 3, 4]


def test_committed_upserts_survive_crash_and_snapshot(spark, tmp_path, monkeypatch):
    table = ledger.KeyedCommitLog(
        spark, str(tmp_path), ["id"], rows="id bigint, version int"
    )
    expected = {}
    crash_before_marker(monkeypatch, "_commits/3")
    for version in range(ledger.SNAPSHOT_EVERY + 3):
        changes_df = spark.range(version, version + 2, 1, 1).withColumn(
            "version", lit(version)
        )
        try:
            table.commit(rows=changes_df)
            expected |= {version: version, version + 1: version}
        except SimulatedCrash:
            assert dict(table.read().collect()) == expected
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert not any("commit=0" in file for file in table.read().inputFiles())


def test_overwriting_one_date_partition_leaves_others_unchanged(spark, run, output_dir):
    frame_index = collect_sorted_tuples(run("daily_flow_frames"))
    frames_dir = output_dir / "frames"
    day = datetime.date(2020, 6, 5)
    partition_dir = frames_dir / f"flow_date={day}"
    rows = collect_sorted_tuples(spark.read.parquet(str(partition_dir)))
    partition_mtimes = get_file_mtimes(partition_dir)
    other_mtimes = get_file_mtimes(frames_dir).items() - partition_mtimes.items()
    assert collect_sorted_tuples(run("daily_flow_frames", only_day=day)) == frame_index
    assert (
        get_file_mtimes(frames_dir).items() - get_file_mtimes(partition_dir).items()
        == other_mtimes
    )
    assert (
        get_file_mtimes(partition_dir) != partition_mtimes
        and collect_sorted_tuples(spark.read.parquet(str(partition_dir))) == rows
    )
    assert {row[0] for row in rows} == {"origin", "transit", "destination"}
