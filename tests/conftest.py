"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from meterline.session import build_session


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1; named by TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="meterline-tests-", dir="/tmp")
    session = build_session(master="local[4]", app_name="meterline-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Tables with NULLs and repeated rows and keys, where the data folder has them."""
    if not (data_root() / "odd").exists():
        pytest.skip("no folder of odd rows")
    return str(data_root() / "odd")


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder under the session's shared root for one test."""
    from meterline.session import fresh_location
    return fresh_location(spark, "test")
