"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from moneytrail.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    # A storage root of this run alone: results stored by earlier code are never read.
    session = build_session("local[4]", app_name="moneytrail-tests", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="moneytrail-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
