import os
import tempfile

import pytest

from feedworks.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app="feedworks-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="feedworks-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"
