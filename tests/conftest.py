import os
from pathlib import Path

import pytest

from ampatlas.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with the default thresholds, then with low ones that force the shuffle joins used for large inputs."""
    if request.param == "shuffled":
        monkeypatch.setattr("ampatlas.operators.joins.MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr("ampatlas.operators.nearest.MAX_BROADCAST_TARGETS", 0)
        monkeypatch.setattr("ampatlas.operators.nearest.TILE_TARGETS", 25)
        monkeypatch.setattr("ampatlas.operators.nearest.TASK_POINTS", 40)
    return request.param
