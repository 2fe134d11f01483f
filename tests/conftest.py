"""The local Spark session that all tests share."""

from __future__ import annotations

import pytest

from velostat.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
