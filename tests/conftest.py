"""Shared fixtures: one local Spark session and the table folders under test.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable; the small copy with nulls and repeated
keys sits beside them as ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from adcast.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="adcast-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adcast-test-ckpt-"))
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_root(request) -> str:
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
