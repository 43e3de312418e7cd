"""Shared fixtures: one local Spark session and the bundled sheet folders."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from shearline.session import local_session

AS_OF = dt.date(2026, 1, 14)


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="shearline-tests", cores="4", partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd-rows folder next to the scale folders")
    return str(odd)
