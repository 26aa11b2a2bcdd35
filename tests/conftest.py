import os
import tempfile

import pytest

from gridsight.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", shuffle_partitions=4, conf={"spark.checkpoint.dir": scratch}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
