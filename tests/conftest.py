import os
import tempfile

import pytest

from postledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="postledger-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        **{"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)
