import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchledger.session import build_session
from tests.builders import write_tables
from tests.unruly import generate_fuzzed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            # Tests only read task events, and query plans would bloat the event log.
            "spark.eventLog.excludedPatterns": ",".join(
                f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
                for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
            ),
            # Use a half-hour offset with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small fuzzed tables with ties, nulls, duplicates and malformed JSON."""
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **generate_fuzzed_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deliver(tmp_path: Path) -> Callable[..., str]:
    """Provide a function that appends rows to per-test source tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "sources", **tables)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")
