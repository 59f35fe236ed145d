"""Shared fixtures for the Spark session and the datasets used in query tests."""

import os

import pytest

from fieldcheck.runtime.session import build_session
from fieldcheck.storage.warehouse import Warehouse
from tests import awkward

DERIVED_FOLDERS = {"awkward": awkward.write_awkward, "empty": awkward.write_empty}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="check the queries on awkward (default), empty or a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("data") or ["awkward"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Query planning dominates test time, so the optimizing JIT would only add overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            # Results must not depend on the session time zone, so use one with DST transitions.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, small_dir, tmp_path_factory):
    if request.param not in DERIVED_FOLDERS:
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    output_dir = str(tmp_path_factory.mktemp(request.param))
    DERIVED_FOLDERS[request.param](small_dir, output_dir)
    return output_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
