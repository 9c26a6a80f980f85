import os
from pathlib import Path

import pytest

from barloom.operators.ranges import PAIR_BUDGET_SETTING
from barloom.operators.slicing import SLICE_ROWS_SETTING
from barloom.session import build_session
from barloom.sources.warehouse import Warehouse
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("barloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_market() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(settings):
    """Lower the size thresholds so small inputs exercise the code paths for very long series."""
    settings(SLICE_ROWS_SETTING, 25)
    settings(PAIR_BUDGET_SETTING, 5_000)


@pytest.fixture(params=["sample", "awkward"])
def market(request) -> str:
    """Return the path to the sample dataset (default settings) or the edge-case dataset (tiny slices)."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_market")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
