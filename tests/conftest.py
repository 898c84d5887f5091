import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from handsetiq.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="handsetiq-tests")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
