import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from bidloom.session import build_session
from bidloom.sources.mart import Mart
from tests.odd_rows import generate_edge_case_rows
from tests.support import write_inputs

OUTCOMES = {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("bidloom tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample inputs in three sizes: sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def locations(sample_data, tmp_path_factory) -> dict[str, str]:
    """Return input locations for two sample sizes, edge-case rows and empty tables."""
    return {
        "sample": str(sample_data / "sf0.01"),
        "large": str(sample_data / "sf0.1"),
        "odd": write_inputs(tmp_path_factory.mktemp("odd"), generate_edge_case_rows()),
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def batched(request):
    """Run a check concurrently for all selected cases of a parametrized test, and report this case's result.

    Query planning dominates the runtime on small inputs, so several queries can share the session.
    """

    def run_check(check):
        if request.node not in OUTCOMES:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(max_workers=6) as pool:
                OUTCOMES.update(
                    {case: pool.submit(check, **case.callspec.params) for case in cases}
                )
        OUTCOMES.pop(request.node).result()

    return run_check


@pytest.fixture
def mart(spark, tmp_path) -> Mart:
    return Mart(spark, str(tmp_path / "mart"))
