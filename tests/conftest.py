"""Shared fixtures: one local Spark session and the folders of input tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the odd
folder (nulls, repeated rows, repeated keys) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from compare import data_root
from skyledger.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session("skyledger-tests", cores=4, partitions=8)
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
