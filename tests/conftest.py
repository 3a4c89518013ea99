"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from folio.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf* table sets")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def tables() -> dict[str, str]:
    root = data_root()
    return {name: f"{root}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="folio-tests-")
    session = build_session(
        "local[4]",
        app_name="folio-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
