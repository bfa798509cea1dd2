import os

import pytest

from creditloom.session import session_builder
from creditloom.sources.filesystem import SharedPath
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # TCP latency dominates Python task time on tiny inputs.
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = session_builder().master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return a directory of sample tables with a few hundred applicants."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a directory of sample tables with a few thousand applicants, enough for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables made up mostly of edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    """Return an output path that does not exist yet."""
    return SharedPath(spark, str(tmp_path / "output"))
