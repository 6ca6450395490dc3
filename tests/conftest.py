"""Shared pytest fixtures for the Spark session and test datasets."""

import os

import pytest

from pitchledger.session import create_session
from tests import made_up
from tests.support import TINY_LIMITS, configured


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR with the sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "4",
            # A large UTC offset exposes accidental dependencies on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark):
    """Yield each dataset. The edge-case dataset runs with hot-key splitting and no broadcasts."""
    with configured(spark, TINY_LIMITS if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def tiny_limits(spark):
    with configured(spark, TINY_LIMITS):
        yield
