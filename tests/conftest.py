"""Shared Spark session and table folders for the test suite.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from refinery.session import build_session


def tables_dir(scale: str) -> str:
    """Folder of one table set: a scale such as ``0.01``, or ``odd``."""
    name = scale if scale == "odd" else f"sf{scale}"
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="refinery-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="refinery-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables_dir("0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return tables_dir("0.001")
