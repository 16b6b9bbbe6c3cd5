"""Shared fixtures: one local session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.session import build_session, ensure_shared_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    ensure_shared_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder below the shared folder for tables a test writes."""
    from strata.session import shared_dir

    return tempfile.mkdtemp(prefix="t-", dir=shared_dir(spark))
