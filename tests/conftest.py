"""Shared fixtures: one local Spark session and the recorded test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rillet.session import build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", shuffle_partitions=4, app_name="rillet-tests",
                        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="rillet-ckpt-")})


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rillet-test-")
