import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ratewise.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="ratewise-test-")
    session = build_session(
        "local[4]",
        app_name="ratewise-tests",
        conf={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": checkpoints, "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ratewise-case-")
