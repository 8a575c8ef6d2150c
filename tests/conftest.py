"""Shared pytest fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from tillhouse import Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/London",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


def given_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"TEST_DATA_DIR has to name the folder that holds {scale}")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small():
    return given_tables("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return given_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "awkward", "empty"])
def tables(request):
    """Parametrize a test over the realistic, edge-case and empty input directories."""
    return request.getfixturevalue(request.param)
