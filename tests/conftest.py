"""Shared fixtures: the Spark session and the input datasets that queries are tested against."""

import os
from functools import partial

import pytest

from glossmill.plans.workspace import Workspace
from glossmill.session import build_session
from tests.helpers import InputTables, write_tables
from tests.odd_tables import generate_edge_case_tables

ODD_ROWS, NO_ROWS = "odd-rows", "no-rows"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"check queries on this folder of TEST_DATA_DIR, or on {ODD_ROWS} or {NO_ROWS}",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables", None) or [
            "sf0.001",
            ODD_ROWS,
        ]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> InputTables:
    if request.param in (ODD_ROWS, NO_ROWS):
        rows_by_table = generate_edge_case_tables() if request.param == ODD_ROWS else {}
        return write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    return InputTables(
        os.path.join(request.getfixturevalue("sample_data"), request.param)
    )


@pytest.fixture
def make_workspace(spark, tmp_path):
    """Return a factory that builds a workspace from input rows; unspecified tables are empty."""

    def make(name="state", **rows_by_table) -> Workspace:
        inputs = write_tables(tmp_path / f"{name}-input", rows_by_table)
        return Workspace(spark, inputs.folder, str(tmp_path / name))

    return make


@pytest.fixture
def set_conf(spark, request):
    """Override a Spark session config for the duration of one test."""

    def override(key: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return override
