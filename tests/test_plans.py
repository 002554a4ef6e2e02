"""Tests for physical plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from roadtide import runtime
from roadtide.operators import nearest, reservations, roads, trips
from roadtide.plans.study import Study
from roadtide.sources import sinks
from roadtide.sources.files import Location
from roadtide.sources.inputs import Inputs
from roadtide.sources.schemas import RESERVATION_FIELDS
from roadtide.sources.warehouse import Warehouse
from tests import tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def study(spark, input_dir, output_dir):
    return Study(spark, str(input_dir), str(output_dir), resume=True)


def test_cleaning_prunes_columns_and_avoids_shuffles_and_python_udfs(study, plan_of):
    plan = plan_of(
        reservations.kept(study.bookings.screened).select("facilityid", "startdate")
    )
    for forbidden in ("hashpartitioning", "Python", "NestedLoop", "parentlocation"):
        assert forbidden not in plan


def test_reservations_join_routes_without_a_shuffle(study, plan_of):
    assert "hashpartitioning" not in plan_of(study.travel.routed)


def test_road_class_filter_is_pushed_down(study, plan_of):
    plan = plan_of(roads.filter_major_roads(study.inputs.read("raw_lines")))
    assert "PushedFilters: [In(highway" in plan


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = runtime.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_unsplittable_files_are_repartitioned(spark, small_dir, plan_of, tmp_path):
    table = pq.read_table(small_dir.parent / "sf0.1" / "raw_reservations.parquet")
    for row_groups, expect_shuffle in (
        (1, runtime.parallelism(spark) > 2),
        (20, False),
    ):
        pq.write_table(
            table, tmp_path / "raw_reservations.parquet", len(table) // row_groups
        )
        plan = plan_of(Inputs(spark, str(tmp_path)).read_spread("raw_reservations"))
        assert ("hashpartitioning" in plan) == expect_shuffle


def test_nearest_facility_search_is_partitioned_by_tile(study, plan_of):
    places_df = study.network.vertices.selectExpr("vertex", "vertex AS rank")
    plan = plan_of(study.network.tiled.nearest_source(places_df, places_df))
    assert "FlatMapCoGroupsInArrow" in plan and "SinglePartition" not in plan


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(900).selectExpr(
        "date_from_unix_date(int(id > 800)) AS flow_date", "id"
    )
    sinks.write_daily_partitions(Warehouse(spark, str(tmp_path)), "days", skewed_df)
    assert len(list(tmp_path.glob("days/flow_date=1970-01-01/*.parquet"))) > 1
    assert spark.read.parquet(f"{tmp_path}/days").count() == 900


def test_skewed_cell_is_joined_by_multiple_tasks(spark):
    cell_exprs = "64 AS cell_m", "0 AS cell_x", "0 AS cell_y"
    points_df = runtime.materialize(
        spark.range(3000).selectExpr(*cell_exprs, "id / 100 AS x", "0D AS y")
    )
    segments_df = runtime.materialize(spark.range(3).selectExpr(*cell_exprs, "id"))
    pairs_df = nearest._join_on_cells(segments_df, points_df)
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 9000


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = runtime.materialize(spark.range(3))
    saved_df = Warehouse(spark, str(tmp_path)).save("numbers", scratch_df)
    files = [Location(spark, df.inputFiles()[0]) for df in (scratch_df, saved_df)]
    runtime.release(scratch_df, saved_df)
    assert [file.exists() for file in files] == [False, True]


def test_duplicate_check_does_not_shuffle_raw_fields_of_existing_bookings(
    spark, setting, plan_of, monkeypatch
):
    def make_bookings_df(start: int, end: int):
        field_exprs = (f"string(id) AS {name}" for name in RESERVATION_FIELDS)
        return spark.range(start, end).selectExpr(*field_exprs)

    def materialize_spy(df):
        shuffle_inputs.extend(re.findall(r"\) Exchange\nInput.*", plan_of(df)))
        return runtime.materialize(df)

    shuffle_inputs = []
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(reservations, "materialize", materialize_spy)
    flagged_df = reservations.with_duplicate_flag(
        make_bookings_df(3, 7), make_bookings_df(0, 5).union(make_bookings_df(4, 5))
    )
    actual = sorted(flagged_df.select("park", "known").collect())
    assert actual == [("3", True), ("4", True), ("5", None), ("6", None)]
    assert shuffle_inputs and not any("park" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("compiled", ["true", "false"])
def test_valid_rows_are_numbered_without_a_sort(
    spark, tmp_path, setting, plan_of, compiled
):
    setting("spark.sql.codegen.wholeStage", compiled)
    study = Study(spark, str(tables.write(tmp_path / "in")))
    input_df = spark.range(0, 60, 1, 2).selectExpr(
        "if(id % 3 = 0, 'no_zip', NULL) AS reason"
    )
    study.bookings.screened = input_df
    study.warehouse.stage = lambda _name, build, *_: build()
    screened_df = study.bookings.screened_rows
    assert "Sort" not in plan_of(screened_df)
    valid_rows = runtime.materialize(screened_df).filter("reason IS NULL").collect()
    for partition_id in (0, 1):
        row_numbers = sorted(
            row.row_number for row in valid_rows if row.task == partition_id
        )
        assert row_numbers == list(range(row_numbers[0], row_numbers[0] + 20))
