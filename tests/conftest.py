import os
import tempfile

import pytest

from partsflow.session import local_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="partsflow-tests",
                            checkpoint=tempfile.mkdtemp(prefix="partsflow-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="partsflow-out-")
