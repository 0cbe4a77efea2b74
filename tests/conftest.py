import os

import pytest

from tickerlens.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tickerlens-tests", shuffle_partitions=8)
    yield session
    session.stop()
