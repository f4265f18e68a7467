import os

import pytest

from tallyflow.session import CHECKPOINT_DIR_CONF, MIN_SLICE_ROWS, build_session
from tests.support import settings


def pytest_collection_modifyitems(items):
    """Run the tests that simulate shuffle file loss last.

    After such a loss, a local session drops its only block manager. It can then neither collect
    large results nor clean up shuffle files.
    """
    items.sort(key=lambda item: item.path.name == "test_lost_work.py")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # A DST transition within the sample data exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.local.dir": str(tmp_path_factory.mktemp("executor")),
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that a few rows trigger long-series and hot-key handling."""
    with settings(spark, {MIN_SLICE_ROWS.key: 2}):
        yield
