from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lexharvest.session import build_session
from tests.support import awkward
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with a DST time zone and Turkish locale (dotless i); neither should affect results.

    Tasks are retried once, so that tests can inject a failure into the first attempt.
    """
    session = build_session(
        "lexharvest-tests",
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": (
                "-Duser.language=tr -Duser.timezone=America/Santiago -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small data directory of edge cases: nulls, duplicates, ties and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over all data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def on_every_folder(awkward_dir, sample_dir, empty_dir):
    """Run a check on all data directories concurrently, since small jobs leave most cores idle."""

    def run_check(check) -> None:
        data_dirs = (awkward_dir, sample_dir, empty_dir)
        with ThreadPoolExecutor() as pool:
            futures = {path: pool.submit(check, path) for path in data_dirs}
        for path, future in futures.items():
            if error := future.exception():
                error.add_note(f"data folder: {path}")
                raise error

    return run_check
