"""Shared fixtures: one local Spark session and the folder holding the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ticketlens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlens-tests-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A new folder for one test's files."""
    return str(tmp_path)
