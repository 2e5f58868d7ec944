import os
import tempfile

import pytest

from tessera.config import build_session


TESTS = os.path.dirname(os.path.abspath(__file__))
REPO = os.path.dirname(TESTS)


@pytest.fixture(scope="session")
def spark():
    # Python workers (data sources, pandas functions) import the package and
    # the test modules that define made-up sources.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [REPO, TESTS] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])
    session = build_session("local[4]", app_name="tessera-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tessera-test-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")
