from __future__ import annotations

import os
from pathlib import Path

import pytest

from shopweave.session import build_session
from tests.support.awkward import generate_edge_case_shop
from tests.support.shops import write_shop


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving exposes any expression that shifts TIMESTAMP_NTZ values.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic shop dataset with about 7,000 orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a dataset ten times the size of ``sample``, for detecting small statistical effects."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_shop(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), {})
