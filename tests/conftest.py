import os
import tempfile

import pytest

from casaflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[4]", app_name="casaflow-tests", extra_conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="casaflow-ck-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return folder("odd")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
