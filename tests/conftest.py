"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from sillon.session import session_builder
from tests.builders import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to verify that local timestamps are never shifted.
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """The small dataset, extended with edge-case rows and heavily skewed groups of duplicates."""
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def side_by_side():
    """Run a check concurrently for every selected ``job`` of a test, reporting each in its own test case.

    Jobs on small tables spend most of their time waiting, so one machine can run several at once.
    """
    futures = {}

    def run(request, check):
        if request.node not in futures:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            with ThreadPoolExecutor(max_workers=4) as pool:
                futures.update(
                    {
                        case: pool.submit(check, case.callspec.params["job"])
                        for case in cases
                    }
                )
        futures[request.node].result()

    return run
