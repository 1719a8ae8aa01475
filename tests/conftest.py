"""Shared fixtures: one local Spark session and the folder of generated tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from keyfold.session import local_session


@pytest.fixture(scope="session")
def spark():
    options = {"app_name": "keyfold-tests", "cores": "4", "shuffle_partitions": 4}
    session = local_session(**options)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()  # it can only be set before a session starts
        folder = tempfile.mkdtemp(prefix="keyfold-tests-")
        session = local_session(**options, settings={"spark.checkpoint.dir": folder})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The smallest generated scale: fast enough for every comparison test."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
