"""Shared fixtures: one local Spark session and the test-data folder, which
comes from the TEST_DATA_DIR environment variable (the folder holding the
sf0.001, sf0.01 and sf0.1 table folders)."""

from __future__ import annotations

import os
import tempfile

import pytest

from nextword.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app="nextword-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nextword-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")
