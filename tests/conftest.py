import os
from pathlib import Path

import pytest

from lakeweir.lake import Lake
from lakeweir.session import build_session, session_settings
from lakeweir.sinks import committed
from tests.support import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time to expose session time zone dependencies.

    Failed tasks are retried, as they are on a cluster.
    """
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark):
    return Lake.fresh(spark)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths by disabling auto-broadcast, partition coalescing and small-table handling."""
    monkeypatch.setattr(committed, "SMALL_TABLE_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return a directory of input tables: the smallest sample, or handcrafted edge cases treated as large data."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_root") / "sf0.001")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
