"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from heatledger.session import build_session
from tests.support.awkward import NO_COALESCE_SETTINGS, write_edge_case_tables


def start_session():
    """Start a session in a time zone far from UTC, since results must not depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # The tests run many tiny jobs, where the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for one test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    settings(NO_COALESCE_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Run a test on the sample tables, then on small tables with edge cases and hot keys."""
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")
