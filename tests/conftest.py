import os
from pathlib import Path

import pytest

from pitwall import build_session
from pitwall.operators.timeline import MIN_HOT_ROWS_SETTING
from tests.archives import inject_edge_cases, read_archive, write_archive
from tests.helpers import KEEP_SMALL_PARTITIONS, session_settings

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        MIN_HOT_ROWS_SETTING: "0",
        "spark.driver.memory": "4g",
        # Hundreds of short queries run faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(small_archive, tmp_path_factory) -> str:
    """Return a copy of the small archive with dirty data and skewed keys.

    One driver, one constructor and one race each account for about a third of the results.
    """
    return write_archive(
        tmp_path_factory.mktemp("awkward"),
        **inject_edge_cases(read_archive(small_archive)),
    )


@pytest.fixture
def small_partitions(spark):
    """Disable AQE partition coalescing, so small inputs span partitions as large ones would."""
    with session_settings(spark, KEEP_SMALL_PARTITIONS):
        yield


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
