"""Shared fixtures for the SparkSession and input table directories."""

import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.building import write_rows
from tillflow.plans.inputs import TABLES
from tillflow.session import get_local_session
from tillflow.sources.scratch import clear_scratch


@pytest.fixture(scope="session")
def spark():
    session = get_local_session("tillflow tests", cores=4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    yield session
    clear_scratch()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return odd_tables.generate_tables()


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, odd_rows) -> str:
    return _write_tables(tmp_path_factory.mktemp("awkward"), odd_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return _write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLES}
    )


@pytest.fixture
def path(tmp_path):
    """Return a function that resolves a name to a path under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def _write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", TABLES[name], rows)
    return str(data_dir)
