import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from kpiforge.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "kpiforge-tests",
        master="local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": f"{checkpoints}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    """A new folder below the session's checkpoint folder."""
    from kpiforge.session import work_folder

    return work_folder(spark, "test")
