import os
import tempfile

import pytest

from paxflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "paxflow-tests",
        "local[*]",
        **{"spark.sql.shuffle.partitions": "8", "spark.sql.session.timeZone": "UTC"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="paxflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="paxflow-test-")
