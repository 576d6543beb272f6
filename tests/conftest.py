import os
from pathlib import Path

import pytest

from tallyhouse.operators import ordering
from tallyhouse.plans import parallelism
from tallyhouse.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Checksum files and a second commit phase would double the write time for tiny tables.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, as on a cluster that loses an executor.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def generated_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the generated tables sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a generated dataset with about 1,300 accounts."""
    return generated_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a dataset ten times the size of `sample`, large enough to evaluate a model."""
    return generated_data_path("sf0.1")


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small inputs through the large-table code paths: sliced groups and shuffle joins."""
    monkeypatch.setattr(ordering, "SLICE_ROWS", 3)
    monkeypatch.setattr(parallelism, "BROADCAST_ROWS", 0)
