import os
import tempfile

import pytest

from starmart.session import build_session
from tests.helpers import data_dir, duck


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


@pytest.fixture(scope="session")
def small_duck(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starmart-scratch-")


def pytest_configure(config):
    os.environ.setdefault("PYSPARK_PYTHON", "python")
