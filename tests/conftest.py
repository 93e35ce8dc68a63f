import os
from pathlib import Path

import pytest

from arenamart.operators.ordered import SLICE_ROWS_SETTING
from arenamart.session import get_session, temporary_settings
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with a large, fractional UTC offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # The default heap is small, so retain as little execution history as possible.
            "spark.sql.ui.retainedExecutions": "1",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(sample_root, tmp_path_factory) -> str:
    """Return a data directory containing the smallest sample tables plus generated edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(sample_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def sliced(spark):
    """Force even small groups to be treated as hot keys, exercising the skew handling."""
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "1"}):
        yield
