"""Fixtures for all tests. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from riskweave.session import build_session, override_sql_settings
from tests.support.datasets import (
    STRESS_SETTINGS,
    DataSet,
    make_edge_case_tables,
    without_transfers,
    write_tables,
)

# Datasets used for query comparisons: "awkward" (edge cases) or directories under TEST_DATA_DIR.
DATA_SETS = os.environ.get("TEST_DATA_SETS", "sf0.001,awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", settings)


@pytest.fixture
def strained(spark):
    """Force large-scale code paths on small inputs: salted joins, no broadcasts, many blocks."""
    with override_sql_settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture(scope="session")
def given():
    """Return a function that opens a dataset under TEST_DATA_DIR by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return lambda name: DataSet(str(Path(os.environ["TEST_DATA_DIR"]) / name))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def idle(tmp_path_factory):
    """Return a dataset with saved features and reference tables but no transfers."""
    return write_tables(
        tmp_path_factory.mktemp("idle"), without_transfers(make_edge_case_tables())
    )


@pytest.fixture(params=DATA_SETS)
def data(request, given):
    if request.param != "awkward":
        return given(request.param)
    request.getfixturevalue("strained")
    return request.getfixturevalue("awkward")
