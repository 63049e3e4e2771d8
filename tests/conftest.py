import os
import re
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from meterflow.session import build_session
from tests.builders import Inbox

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a non-UTC time zone with DST, to expose zone-dependent results."""
    session = build_session(
        "meterflow-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary output path for a job."""
    return str(tmp_path / "output")


@pytest.fixture
def tables_left(spark) -> Callable[[], int]:
    """Return a function counting the test's leftover intermediate tables in the checkpoint dir."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("pass-*"))
    return lambda: len(set(checkpoint_dir.glob("pass-*")) - existing_tables)


@pytest.fixture
def shuffled_rows(capsys) -> Callable[[DataFrame], float]:
    """Return a function that runs a DataFrame and sums the shuffle row counts in its final plan."""

    def count_shuffled_rows(df: DataFrame) -> float:
        df.collect()
        df.explain("formatted")
        counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        assert counts
        return sum(map(float, counts))

    return count_shuffled_rows


@pytest.fixture
def topics(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "topics", "topic_records")


@pytest.fixture
def messages(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "messages", "feed_messages")
