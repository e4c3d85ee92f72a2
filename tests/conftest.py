"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from careatlas.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="careatlas-test-")
    s = build_session(
        "careatlas-tests", master="local[8]", shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    s.sparkContext.setLogLevel("ERROR")
    # Keep this session's stored stages apart from other runs in the shared folder.
    s.conf.set("careatlas.namespace", f"tests-{uuid.uuid4().hex[:8]}")
    yield s


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="careatlas-run-")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
