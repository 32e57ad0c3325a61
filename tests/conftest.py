import os
import tempfile

import pytest

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[2]", "shelfwise-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir(spark):
    from shelfwise.session import new_workspace
    return new_workspace(spark, "test")
