import os
from pathlib import Path

import pytest

from sporeprint.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01.",
            returncode=1,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root):
    """Return each dataset directory used to compare the jobs with their reference SQL."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip(
            "the data folder has no copy of the tables with extra nulls and repeats"
        )
    return str(dataset_dir)
