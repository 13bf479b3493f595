import itertools
import os
from pathlib import Path

import pytest

from blotter import settings
from blotter.session import build_session
from tests.awkward import write_edge_case_tables
from tests.tables import write_tables

# Thresholds low enough that a few hundred rows exercise the code paths for large and skewed tables.
LARGE_DATA_LIMITS = {
    settings.BROADCAST_BYTES.key: "-1",
    settings.SMALL_INPUT_BYTES.key: "-1",
    settings.MIN_HOT_KEY_ROWS.key: "8",
    settings.INLINE_CODES.key: "0",
    settings.INLINE_SITES.key: "0",
    settings.LINES_PER_FILE.key: "16",
    settings.MAX_PAIRWISE_CELL_EVENTS.key: "4",
    settings.DENSE_BLOCK_THRESHOLD.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "blotter-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_data_spark(spark):
    """Return a session that treats every table as too large to broadcast and many keys as hot."""
    session = spark.newSession()
    for key, value in LARGE_DATA_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "large_data_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_folder(tmp_path):
    """Return a factory that writes the given tables to a new data directory; the rest are empty."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"data{next(counter)}", **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
