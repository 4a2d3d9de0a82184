import os
import tempfile

import pytest

from stockcast.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("*", 8)
    s.conf.set("spark.stockcast.outputDir", tempfile.mkdtemp(prefix="stockcast-test-out-"))
    yield s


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
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
