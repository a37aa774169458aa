import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rillworks.session import build_session
from tests import untidy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the shared sample tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    """Write small tables with many edge-case rows and return their directory."""
    data_dir = tmp_path_factory.mktemp("untidy")
    untidy.write_tables(data_dir, untidy.generate_tables())
    return str(data_dir)


@pytest.fixture(scope="module")
def side_by_side(spark):
    """Run all selected cases of a parametrized test concurrently, each in its own Spark session.

    Small queries are dominated by single-threaded planning. When called from a test case, the returned
    function runs `check(session, **parameters)` once for every case and reports the calling case's outcome.
    """
    futures = {}

    def run(request, check) -> None:
        if request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for case in cases:
                    futures[case] = pool.submit(
                        check, spark.newSession(), **case.callspec.params
                    )
        futures[request.node].result()

    return run
