"""Shared fixtures for the Spark session and the test data lakes."""

import os

import pytest

from tests.odd_lake import write_edge_case_lake
from tests.support import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def small_lake():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_lake():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(small_lake, tmp_path_factory):
    return write_edge_case_lake(small_lake, tmp_path_factory.mktemp("odd-lake"))


@pytest.fixture(scope="session", params=["small_lake", "odd_lake"])
def lake(request):
    return request.getfixturevalue(request.param)
