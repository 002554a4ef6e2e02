import os
from pathlib import Path

import pytest

from roadtide.jobs.catalog import all_jobs
from roadtide.runtime import build_session
from tests import tables
from tests.comparing import DuckDBRunner


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Far from UTC and with daylight saving, to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def input_dir(small_dir, tmp_path_factory) -> Path:
    """Return a directory containing the small dataset with edge-case rows added."""
    return tables.write_with_edge_cases(small_dir, tmp_path_factory.mktemp("input"))


@pytest.fixture(scope="session")
def output_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="session")
def run(spark, input_dir, output_dir):
    """Run a job by name, reusing completed stages across runs."""

    def run_job(name: str, **options):
        defaults = {"output_dir": str(output_dir), "resume": True}
        return all_jobs()[name](spark, str(input_dir), **defaults | options)

    return run_job


@pytest.fixture(scope="session")
def statements(input_dir) -> DuckDBRunner:
    return DuckDBRunner(input_dir)


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
