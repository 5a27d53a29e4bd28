import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from bankstrata.lake import Lake
from bankstrata.session import build_session
from tests.snapshots import EdgeCaseDataGenerator, write_snapshot

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "bankstrata-tests",
        {
            # Allow two attempts per task so tests can inject a task failure.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write an edge-case snapshot with ties, nulls and boundary values."""
    return EdgeCaseDataGenerator(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def snapshots(awkward, data_dir, tmp_path_factory) -> dict[str, str]:
    empty_snapshot = write_snapshot(tmp_path_factory.mktemp("empty"))
    return {
        "awkward": awkward,
        "empty": empty_snapshot,
        "sample": str(data_dir / "sf0.001"),
    }


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run the jobs for all selected test cases concurrently, since small jobs leave cores idle.

    `side_by_side(fixture_name, run_case)` calls `run_case` with the parameters of each selected
    test that uses the fixture, and returns a function that waits for one parameter set's result.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(fixture_name: str, run_case: Callable) -> Callable:
        module_items = (
            item for item in request.session.items if item.module is request.module
        )
        cases = [
            item.callspec.params
            for item in module_items
            if fixture_name in item.fixturenames
        ]
        futures = {
            frozenset(case.items()): pool.submit(run_case, **case) for case in cases
        }
        return lambda **case: futures[frozenset(case.items())].result()

    yield submit_cases
    pool.shutdown(cancel_futures=True)
