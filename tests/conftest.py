import os
import tempfile
import time

import pytest

from marquee.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    session = build_session("local[4]", 4, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="marquee-run-")
