import os

import hypothesis
import pytest

from eigenmill import settings
from eigenmill.session import build_session
from eigenmill.sources.storage import CHECKPOINT_DIR_KEY
from tests import made_up
from tests.support import configured

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="run the job tests on the tables in this folder instead"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session(
        "local[*]",
        {**options, CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    """Return a directory of small synthetic tables with many edge cases."""
    return request.config.getoption("--tables") or made_up.write_all(
        tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def sample_data(request):
    """Return a directory of tables large enough to measure model accuracy on held-out rows."""
    return request.config.getoption("--tables") or os.path.join(
        os.environ["TEST_DATA_DIR"], "sf0.01"
    )


@pytest.fixture(params=["tables", "sample_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request, spark):
    """Run with default limits, then with limits so low that a few hundred rows hit the large-table and skew paths."""
    low_limits = {
        settings.BLOCK_ROWS_KEY: "120",
        settings.BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, low_limits if request.param == "tiny limits" else {}):
        yield
