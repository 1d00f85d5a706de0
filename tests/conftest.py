"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from creaseline.runtime.session import build_session
from tests import awkward_league, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            # Use a time zone with a half-hour offset to catch code that assumes a UTC session.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn700m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return builders.write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward_league.tables()
    )


@pytest.fixture(scope="session")
def barren_dir(spark, tmp_path_factory) -> str:
    """Return a data folder with only the policies and one malformed match file."""
    tables = {
        "team_policy": builders.TEAMS,
        "venue_policy": builders.VENUES,
        "match_files": builders.file_rows({"1.json": "{"}),
    }
    return builders.write_data_folder(tmp_path_factory.mktemp("barren"), tables)


@pytest.fixture
def data_dir(request) -> str:
    """Resolve the data folder fixture named by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def make(spark) -> builders.DataFrameFactory:
    return builders.DataFrameFactory(spark)
