from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from dockcast.session import CHECKPOINT_SETTING, build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import configured, write_tables

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, hand-built edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def filled_dir(request) -> str:
    """Like ``data_dir``, without the empty dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as large ones do."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
