import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from clickfold.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=4, app_name="clickfold-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    """The smallest scale's tables."""
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_dir):
    return os.path.join(data_dir, "sf0.01")
