import os

import pytest

from tessera.session import local_session

# Folder holding sf0.001, sf0.01, sf0.1 and odd; there is deliberately no default.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tessera-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return DATA_ROOT
